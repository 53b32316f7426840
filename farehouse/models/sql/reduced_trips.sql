-- The updates that open, reassign or close a trip.
-- uses: raw_trips
SELECT
    id AS trip_id, user_id, reason, driver AS driver_id, car AS car_id, stops, price,
    created_at, updated_at, start_at
FROM (
    SELECT
        *,
        coalesce(regexp_matches(reason, '[^ ]'), false) AS ended,
        coalesce(NOT isnan(price), false) AS billed
    FROM raw_trips
)
WINDOW
    in_time AS (PARTITION BY id ORDER BY updated_at),
    best_closing_first AS (PARTITION BY id ORDER BY ended DESC, billed DESC, updated_at)
QUALIFY
    (driver = lag(driver) OVER in_time) IS NOT TRUE
    OR car IS DISTINCT FROM lag(car) OVER in_time
    OR (ended AND row_number() OVER best_closing_first = 1)
