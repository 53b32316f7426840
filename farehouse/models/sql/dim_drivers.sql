-- Every driver version, valid for the time before its own update.
SELECT
    id AS driver_id, name, state, created_at, updated_at,
    lag(updated_at, 1, created_at) OVER history AS valid_from,
    nullif(updated_at, max(updated_at) OVER (PARTITION BY id)) AS valid_to,
    updated_at = max(updated_at) OVER (PARTITION BY id) AS is_valid
FROM driver_versions
WHERE id IS NOT NULL AND updated_at IS NOT NULL
    AND load_seq IN (SELECT min(load_seq) FROM driver_versions GROUP BY id, updated_at)
WINDOW history AS (PARTITION BY id ORDER BY updated_at)
