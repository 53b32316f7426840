-- Distinct, missing and duplicated ids of each table.
-- uses: received_records
SELECT
    table_name,
    if(table_name = 'cars', '_id', 'id') AS id_column,
    count(*) AS total_rows,
    count(DISTINCT id) AS distinct_ids,
    count(*) - count(id) AS null_ids,
    count(id) - count(DISTINCT id) AS duplicated_ids,
    count(*) - count(DISTINCT [id]) AS rows_beyond_first
FROM received_records
GROUP BY table_name
