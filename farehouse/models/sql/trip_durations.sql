-- Each trip's minutes. Six microseconds are a ten-millionth of a minute, one digit more than kept.
-- uses: staging_trips
SELECT
    trip_id, kept_events,
    (whole // 6 * 0.0000001)::DECIMAL(20, 6) AS trip_duration_minutes,
    (ride // 6 * 0.0000001)::DECIMAL(20, 6) AS effective_trip_duration_minutes,
    (if(whole > ride, whole - ride, 0) // 6 * 0.0000001)::DECIMAL(20, 6) AS waiting_time_minutes
FROM (
    SELECT
        trip_id,
        count(*) AS kept_events,
        max(epoch_us(updated_at), 2) AS last_two,
        last_two[1] - min(epoch_us(created_at)) AS whole,
        coalesce(last_two[1] - last_two[2], whole) AS ride
    FROM staging_trips
    GROUP BY trip_id
)
