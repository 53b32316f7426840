-- Trips per reason as sent, with the lowest id as the example of each failure.
SELECT
    reason,
    count(DISTINCT id) AS num_trips,
    min(id) FILTER (reason IN ('rider_cancel', 'not_shown', 'not_found', 'system_cancel'))
        AS example_trip_id
FROM trip_events
GROUP BY reason
