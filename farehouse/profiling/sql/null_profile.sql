-- Null cells per table and column; a price that is NaN counts as null.
UNPIVOT (
    SELECT 'trips' AS table_name, count(*) - count(COLUMNS(* EXCLUDE load_seq))
    FROM (SELECT * REPLACE (if(isnan(price), NULL, price) AS price) FROM trip_events)
    UNION ALL BY NAME
    SELECT 'users' AS table_name, count(*) - count(COLUMNS(* EXCLUDE load_seq)) FROM user_versions
    UNION ALL BY NAME
    SELECT 'drivers' AS table_name, count(*) - count(COLUMNS(* EXCLUDE load_seq))
    FROM driver_versions
    UNION ALL BY NAME
    SELECT 'cars' AS table_name, count(*) - count(COLUMNS(* EXCLUDE load_seq)) FROM car_versions
)
ON COLUMNS(* EXCLUDE table_name) INTO NAME column_name VALUE null_count
