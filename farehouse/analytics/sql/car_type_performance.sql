-- Trips and revenue per car type.
-- uses: priced_rows
SELECT
    car_type,
    count(DISTINCT trip_id) AS num_trips,
    (sum(fare) * 0.000001)::DECIMAL(28, 2) AS total_revenue_eur,
    (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2) AS avg_price_eur,
    (sum(ride) // count(ride) * 0.000001)::DECIMAL(18, 2) AS avg_effective_trip_duration_min
FROM priced_rows
GROUP BY ALL
