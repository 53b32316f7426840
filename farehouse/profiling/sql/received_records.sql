-- The records of all four tables in one, with the columns of the other tables null.
SELECT 'trips' AS table_name, * FROM trip_events
UNION ALL BY NAME SELECT 'users' AS table_name, * FROM user_versions
UNION ALL BY NAME SELECT 'drivers' AS table_name, * FROM driver_versions
UNION ALL BY NAME SELECT 'cars' AS table_name, _id AS id, * FROM car_versions
