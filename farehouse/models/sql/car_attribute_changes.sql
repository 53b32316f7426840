-- The attributes in which a car version differs from the one before.
-- uses: dim_cars
SELECT car_id, updated_at, attribute, lag(value) OVER history AS old_value, value AS new_value
FROM (
    SELECT
        car_id, updated_at,
        unnest(['licensed', 'disabled', 'icon', 'reg_plate', 'product_ids']) AS attribute,
        unnest([licensed::TEXT, disabled::TEXT, icon, reg_plate, product_ids]) AS value
    FROM dim_cars
)
WINDOW history AS (PARTITION BY car_id, attribute ORDER BY updated_at)
QUALIFY row_number() OVER history > 1 AND old_value IS DISTINCT FROM new_value
