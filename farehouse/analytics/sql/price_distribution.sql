-- Priced and free trips per country, and the spread of positive fares.
-- uses: ended_rows
SELECT
    user_country,
    count(DISTINCT trip_id) AS total_trips,
    count(DISTINCT trip_id) FILTER (NOT isnan(price)) AS trips_with_price,
    count(DISTINCT trip_id) FILTER (fare = 0) AS trips_with_price_zero,
    count(DISTINCT trip_id) FILTER (fare > 0) AS trips_with_price_positive,
    (sum(paid) // count(paid) * 0.000001)::DECIMAL(18, 2) AS avg_price_eur,
    min(price_eur) FILTER (fare > 0) AS min_price_eur,
    max(price_eur) FILTER (fare > 0) AS max_price_eur,
    (median(paid)::HUGEINT * 0.000001)::DECIMAL(18, 2) AS median_price_eur,
    (stddev_samp(paid)::HUGEINT * 0.000001)::DECIMAL(18, 2) AS stddev_price_eur
FROM (SELECT *, if(fare > 0, fare, NULL) AS paid FROM ended_rows)
GROUP BY ALL
