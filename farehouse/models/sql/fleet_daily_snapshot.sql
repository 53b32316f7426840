-- The car versions that hold at the start of each day, by type.
-- uses: dim_cars
SELECT
    midnight::DATE AS snapshot_date,
    icon AS car_type,
    count(*) AS num_cars,
    count(*) FILTER (licensed) AS licensed_cars,
    count(*) FILTER (disabled) AS disabled_cars
FROM generate_series(TIMESTAMP '2023-12-11', TIMESTAMP '2024-02-25', INTERVAL 1 DAY) AS d(midnight)
JOIN dim_cars ON valid_from <= midnight AND midnight < coalesce(valid_to, 'infinity')
GROUP BY ALL
