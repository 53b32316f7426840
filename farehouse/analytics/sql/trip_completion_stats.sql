-- Trips, mean price and share of rows per closing reason.
-- uses: ended_rows
SELECT
    reason,
    count(DISTINCT trip_id) AS num_trips,
    if(
        isnan(max(price)),
        'NaN'::DOUBLE,
        (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2)::DOUBLE
    ) AS avg_price_eur,
    (count(*) * 100000 // (SELECT count(price) FROM ended_rows) * 0.001)::DECIMAL(5, 2) AS pct_total
FROM ended_rows
WHERE price NOTNULL
GROUP BY reason
