-- All events of the trip with the most different drivers.
SELECT row_number() OVER (ORDER BY updated_at NULLS LAST, load_seq) AS event_number, *
FROM trip_events
WHERE id = (
    SELECT id FROM trip_events WHERE id NOTNULL
    GROUP BY id ORDER BY count(DISTINCT driver) DESC, id LIMIT 1
)
