-- All versions of the driver with the most different states.
SELECT row_number() OVER (ORDER BY updated_at NULLS LAST, load_seq) AS event_number, *
FROM driver_versions
WHERE id = (
    SELECT id FROM driver_versions WHERE id NOTNULL
    GROUP BY id ORDER BY count(DISTINCT state) DESC, id LIMIT 1
)
