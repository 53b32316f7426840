-- The reasons of trips without any price.
SELECT *, (trips_count * 100000 // sum(trips_count) OVER () * 0.001)::DECIMAL(5, 2) AS pct
FROM (
    SELECT reason, count(DISTINCT id) AS trips_count
    FROM trip_events
    ANTI JOIN (SELECT id FROM trip_events WHERE NOT isnan(price)) USING (id)
    WHERE id NOTNULL AND reason != ''
    GROUP BY reason
)
