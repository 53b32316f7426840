-- The runs of a trip's updates that have the same driver.
-- uses: raw_trips
SELECT
    id AS trip_id,
    (row_number() OVER spells)::INT AS spell_number,
    driver AS driver_id,
    coalesce(driver = 'AAAAAAAAAAAAAAAAAAAAAA==', true) AS unassigned,
    min(updated_at) AS began_at,
    lead(min(updated_at)) OVER spells AS ended_at,
    count(*) AS num_events
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY id ORDER BY updated_at)
            - row_number() OVER (PARTITION BY id, driver ORDER BY updated_at) AS run
    FROM raw_trips
)
GROUP BY id, driver, run
WINDOW spells AS (PARTITION BY id ORDER BY min(updated_at))
