-- What becomes of the accepted lines of each entity.
-- uses: accepted_lines, received_records
WITH
    stored AS (
        SELECT DISTINCT table_name AS entity, id, updated_at
        FROM received_records
        WHERE id NOTNULL AND updated_at NOTNULL
    ),
    offered AS (
        SELECT
            entity, line.id, line.updated_at, arrival,
            bool_or(stored.updated_at = line.updated_at) IS TRUE AS known,
            bool_or(stored.updated_at > line.updated_at) IS TRUE AS late
        FROM (
            VALUES
                ('trips', 'trip.json'),
                ('users', 'users.json'),
                ('drivers', 'drivers.json'),
                ('cars', 'cars.json')
        ) AS export(entity, file_name)
        LEFT JOIN accepted_lines AS line USING (file_name)
        LEFT JOIN stored USING (entity, id)
        GROUP BY ALL
    )
SELECT
    entity,
    (SELECT count(*) FROM stored WHERE stored.entity = offered.entity) AS rows_before,
    count(arrival) AS accepted,
    count(DISTINCT (id, updated_at)) FILTER (id NOTNULL AND NOT known) AS inserted,
    count(*) FILTER (known) AS ignored_stored,
    accepted - inserted - ignored_stored AS ignored_repeated,
    count(DISTINCT (id, updated_at)) FILTER (late AND NOT known) AS late_inserted,
    (SELECT count(*) FROM stored WHERE stored.entity = offered.entity) + inserted AS rows_after
FROM offered
GROUP BY entity
