-- How many different drivers a trip has.
-- uses: staging_trips
SELECT
    (sum(drivers) * 1000 // count(*) * 0.001)::DECIMAL(18, 2) AS avg_driver_changes,
    min(drivers) AS min_driver_changes,
    max(drivers) AS max_driver_changes
FROM (SELECT len(list_distinct(list(driver_id))) AS drivers FROM staging_trips GROUP BY trip_id)
