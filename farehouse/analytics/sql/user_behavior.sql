-- Trips, spending and activity per user and country.
-- uses: priced_rows
SELECT
    user_id, user_country,
    count(DISTINCT trip_id) AS total_trips,
    (sum(fare) * 0.000001)::DECIMAL(28, 2) AS total_spent_eur,
    (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2) AS avg_spent_per_trip_eur,
    min(created_at) AS first_trip_date,
    max(updated_at) AS last_trip_date
FROM priced_rows
GROUP BY ALL
