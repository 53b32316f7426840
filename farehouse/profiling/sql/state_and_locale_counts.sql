-- Records per driver state and per user locale.
SELECT 'driver_state' AS attribute, state AS value, count(*) AS num_rows
FROM driver_versions
GROUP BY state
UNION ALL
SELECT 'user_locale', locale, count(*) FROM user_versions GROUP BY locale
