-- The closing rows with their amounts in whole millionths. DuckDB divides decimals as doubles, so
-- the statements built on this one divide these integers, and round by casting to two places.
-- uses: trips_with_reason
SELECT
    *,
    (price_eur::DECIMAL(28, 2) * 1000000)::HUGEINT AS fare,
    (effective_trip_duration_minutes * 1000000)::HUGEINT AS ride,
    (waiting_time_minutes * 1000000)::HUGEINT AS wait
FROM trips_with_reason
