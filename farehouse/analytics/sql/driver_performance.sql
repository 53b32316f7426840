-- Trips and revenue per driver and state.
-- uses: priced_rows
SELECT
    driver_id, driver_state,
    count(DISTINCT trip_id) AS num_trips,
    (sum(fare) * 0.000001)::DECIMAL(28, 2) AS total_revenue_eur,
    (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2) AS avg_trip_price_eur,
    (sum(ride) // count(ride) * 0.000001)::DECIMAL(18, 2) AS avg_effective_trip_duration_min,
    (sum(fare) * 1000 // nullif(sum(ride), 0) * 0.001)::DECIMAL(28, 2) AS revenue_per_minute_eur
FROM priced_rows
GROUP BY ALL
