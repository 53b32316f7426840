-- Trips and revenue overall and per year, month and day.
-- uses: priced_rows
SELECT
    (3 - bit_count(grouping(trip_year, trip_month, trip_date)))::INT AS depth,
    trip_year, trip_month, trip_date,
    count(DISTINCT trip_id) AS num_trips,
    (sum(fare) * 0.000001)::DECIMAL(28, 2) AS total_revenue_eur,
    (sum(fare) // count(fare) * 0.000001)::DECIMAL(18, 2) AS avg_trip_price_eur,
    ['total', 'yearly', 'monthly', 'daily'][1 + list_count([trip_year, trip_month, trip_date])]
        AS aggregation_level
FROM (
    SELECT
        *,
        make_date(start_year, 1, 1) AS trip_year,
        make_date(start_year, start_month, 1) AS trip_month,
        start_day AS trip_date
    FROM priced_rows
)
GROUP BY ROLLUP (trip_year, trip_month, trip_date)
