-- Trips and mean price per band of ride time.
-- uses: priced_rows
SELECT
    coalesce(label, '40+ min') AS duration_bucket,
    count(DISTINCT trip_id) AS num_trips,
    (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2) AS avg_price_eur
FROM priced_rows
ASOF LEFT JOIN (
    VALUES ('<5 min', 5), ('5-10 min', 10), ('10-20 min', 20), ('20-40 min', 40)
) AS band(label, below) ON effective_trip_duration_minutes < below
GROUP BY ALL
