-- The drivers of trips that have no record.
SELECT driver, count(*) OVER () AS total_missing
FROM (SELECT driver FROM trip_events EXCEPT SELECT id FROM driver_versions WHERE id NOTNULL)
