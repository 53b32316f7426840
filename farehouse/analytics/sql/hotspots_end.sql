-- Destinations per country on a grid of three decimal places.
-- uses: priced_rows
SELECT
    user_country,
    try_cast(end_lat::TEXT AS DECIMAL(18, 3)) AS lat,
    try_cast(end_lon::TEXT AS DECIMAL(18, 3)) AS lon,
    count(*) AS num_trips
FROM priced_rows
GROUP BY ALL
