-- Trips per number of stops in their latest update.
SELECT
    coalesce(json_array_length(try_cast(latest AS JSON)), 0)::INT AS num_stops,
    count(*) AS trips_count
FROM (
    SELECT first(stops ORDER BY updated_at DESC NULLS LAST, load_seq) AS latest
    FROM trip_events
    WHERE id NOTNULL
    GROUP BY id
)
GROUP BY ALL
