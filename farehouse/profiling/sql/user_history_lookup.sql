-- All versions of the user with the most different locales.
SELECT row_number() OVER (ORDER BY updated_at NULLS LAST, load_seq) AS event_number, *
FROM user_versions
WHERE id = (
    SELECT id FROM user_versions WHERE id NOTNULL
    GROUP BY id ORDER BY count(DISTINCT locale) DESC, id LIMIT 1
)
