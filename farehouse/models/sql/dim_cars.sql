-- Every car version, valid for the time before its own update.
SELECT
    _id AS car_id, licensed, disabled, icon, reg_plate, product_ids,
    coalesce(json_array_length(try_cast(product_ids AS JSON)), 0)::INT AS num_products,
    created_at, updated_at,
    lag(updated_at, 1, created_at) OVER history AS valid_from,
    nullif(updated_at, max(updated_at) OVER (PARTITION BY _id)) AS valid_to,
    updated_at = max(updated_at) OVER (PARTITION BY _id) AS is_valid
FROM car_versions
WHERE _id IS NOT NULL AND updated_at IS NOT NULL
    AND load_seq IN (SELECT min(load_seq) FROM car_versions GROUP BY _id, updated_at)
WINDOW history AS (PARTITION BY _id ORDER BY updated_at)
