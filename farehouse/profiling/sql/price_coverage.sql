-- Trips with and without any price.
SELECT
    count(DISTINCT id) AS total_trips,
    count(DISTINCT id) FILTER (NOT isnan(price)) AS trips_with_price,
    total_trips - trips_with_price AS trips_without_price,
    (trips_with_price * 100000 // nullif(total_trips, 0) * 0.001)::DECIMAL(5, 2) AS pct_with_price
FROM trip_events
