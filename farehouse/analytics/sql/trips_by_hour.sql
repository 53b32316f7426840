-- Demand per local hour.
-- uses: priced_rows
SELECT
    start_hour,
    count(DISTINCT trip_id) AS num_trips,
    (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2) AS avg_price_eur,
    (sum(ride) // count(ride) * 0.000001)::DECIMAL(18, 2) AS avg_effective_trip_duration_min,
    (sum(wait) // count(wait) * 0.000001)::DECIMAL(18, 2) AS avg_waiting_time_min
FROM priced_rows
GROUP BY ALL
