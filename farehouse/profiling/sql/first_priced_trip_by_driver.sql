-- Each driver's first paid fare with every record of its rider.
SELECT
    driver, fare.id AS trip_id, price,
    rider.load_seq AS user_load_seq,
    string_split(locale || '-', '-')[2] AS locale_country
FROM (
    SELECT DISTINCT ON (driver) *
    FROM trip_events
    WHERE price > 0 AND NOT isnan(price) AND regexp_matches(reason, '[^ ]')
    ORDER BY updated_at NULLS LAST, load_seq
) AS fare
LEFT JOIN user_versions AS rider ON rider.id = fare.user_id
