-- Users per country. Every version of a user meets every priced row of that user.
-- uses: priced_rows
SELECT
    locale_country,
    count(DISTINCT user_id) AS num_users,
    (
        count(DISTINCT (user_id, trip_id)) FILTER (trip_id NOTNULL) * 1000 // num_users * 0.001
    )::DECIMAL(18, 2) AS avg_trips_per_user,
    (
        sum(fare) // count(DISTINCT user_id) FILTER (fare NOTNULL) * 0.000001
    )::DECIMAL(28, 2) AS avg_spent_per_user_eur
FROM dim_users
LEFT JOIN priced_rows USING (user_id)
GROUP BY locale_country
