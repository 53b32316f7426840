-- The ids that trips name, and those of them that have a record.
-- uses: received_records
SELECT
    dimension,
    count(named) AS distinct_in_trips,
    count(id) AS with_record,
    (with_record * 100000 // nullif(distinct_in_trips, 0) * 0.001)::DECIMAL(5, 2) AS pct_with_record
FROM (
    SELECT DISTINCT
        unnest(['drivers', 'cars', 'users']) AS dimension,
        unnest([driver, car, user_id]) AS named
    FROM trip_events
)
LEFT JOIN (SELECT DISTINCT table_name, id FROM received_records)
    ON table_name = dimension AND id = named
GROUP BY dimension
