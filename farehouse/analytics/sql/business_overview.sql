-- The headline figures.
-- uses: ended_rows
SELECT
    count(DISTINCT trip_id) AS total_trips,
    count(DISTINCT trip_id) FILTER (NOT isnan(price)) AS valid_trips,
    (sum(fare) * 0.000001)::DECIMAL(28, 2) AS total_revenue_eur,
    (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2) AS avg_trip_price_eur,
    (sum(ride) // count(ride) * 0.000001)::DECIMAL(18, 2) AS avg_effective_trip_duration_min,
    (sum(wait) // count(wait) * 0.000001)::DECIMAL(18, 2) AS avg_waiting_time_min,
    (sum(fare) * 1000 // nullif(sum(ride), 0) * 0.001)::DECIMAL(28, 2) AS revenue_per_minute_eur,
    count(DISTINCT user_country) AS num_countries
FROM ended_rows
