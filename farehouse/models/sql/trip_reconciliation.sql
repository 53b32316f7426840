-- What is left of each received trip after every step towards the revenue reports.
-- uses: raw_trips, reduced_trips, staging_trips
SELECT
    trip_id,
    count(*) FILTER (step = 'received') AS received_rows,
    count(*) FILTER (step = 'raw') AS raw_rows,
    count(*) FILTER (step = 'reduced') AS reduced_rows,
    count(*) FILTER (step = 'staged') AS staged_rows,
    count(*) FILTER (step = 'staged' AND ended AND billed) AS revenue_rows,
    CASE
        WHEN revenue_rows > 1 THEN 'counted_repeatedly'
        WHEN revenue_rows = 1 THEN 'counted'
        WHEN raw_rows = 0 THEN 'missing_key'
        WHEN count(*) FILTER (step = 'raw' AND ended) = 0 THEN 'never_ended'
        WHEN count(*) FILTER (step = 'raw' AND ended AND billed) = 0 THEN 'never_priced'
        ELSE 'bad_stops'
    END AS outcome
FROM (
    SELECT step, trip_id, regexp_matches(reason, '[^ ]') AS ended, NOT isnan(price) AS billed
    FROM (
        SELECT 'received' AS step, id AS trip_id, reason, price FROM trip_events
        UNION ALL SELECT 'raw', id, reason, price FROM raw_trips
        UNION ALL SELECT 'reduced', trip_id, reason, price FROM reduced_trips
        UNION ALL SELECT 'staged', trip_id, reason, price FROM staging_trips
    )
)
GROUP BY trip_id
