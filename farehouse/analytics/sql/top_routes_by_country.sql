-- The 19 busiest routes of each country, on a grid of two decimal places.
-- uses: priced_rows
SELECT *, (row_number() OVER busiest_first)::INT AS route_rank
FROM (
    SELECT
        user_country,
        try_cast(COLUMNS('_(lat|lon)$')::TEXT AS DECIMAL(18, 2)),
        count(*) AS num_trips,
        (sum(ride) // count(ride) * 0.000001)::DECIMAL(18, 2) AS avg_effective_trip_duration_min,
        (sum(wait) // count(wait) * 0.000001)::DECIMAL(18, 2) AS avg_waiting_time_min
    FROM priced_rows
    GROUP BY ALL
)
WINDOW busiest_first AS (
    PARTITION BY user_country ORDER BY -num_trips, start_lat, start_lon, end_lat, end_lon
)
QUALIFY route_rank <= 19
