-- People and trips per country.
-- uses: priced_rows
SELECT
    user_country AS country,
    (SELECT count(DISTINCT user_id) FROM dim_users WHERE locale_country = user_country)
        AS num_users,
    (SELECT count(DISTINCT driver_id) FROM dim_drivers WHERE state = user_country) AS num_drivers,
    count(DISTINCT trip_id) AS num_trips,
    (sum(fare) * 0.000001)::DECIMAL(28, 2) AS total_revenue_eur,
    (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2) AS avg_trip_price_eur,
    (sum(ride) // count(ride) * 0.000001)::DECIMAL(18, 2) AS avg_effective_trip_duration_min,
    (sum(wait) // count(wait) * 0.000001)::DECIMAL(18, 2) AS avg_waiting_time_min
FROM priced_rows
GROUP BY user_country
