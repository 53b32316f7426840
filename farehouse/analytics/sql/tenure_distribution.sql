-- Versions by whole years since registration, on 28 February 2025.
-- uses: dim_users, dim_drivers, dim_cars
SELECT
    entity_type,
    year(age(TIMESTAMP '2025-02-28', created_at))::INT AS years_registered,
    count(*) AS num_entities
FROM (
    SELECT 'user', created_at FROM dim_users
    UNION ALL SELECT 'driver', created_at FROM dim_drivers
    UNION ALL SELECT 'car', created_at FROM dim_cars
) AS registration(entity_type, created_at)
GROUP BY ALL
