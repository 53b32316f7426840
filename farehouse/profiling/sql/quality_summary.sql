-- Size, missing cells and date range of each table.
-- uses: received_records, null_profile
SELECT
    table_name, count(*) AS num_rows, num_columns, nulls_total,
    min(created_at) AS date_min,
    max(created_at) AS date_max
FROM received_records
JOIN (
    SELECT table_name, count(*)::INT AS num_columns, sum(null_count)::BIGINT AS nulls_total
    FROM null_profile
    GROUP BY ALL
) USING (table_name)
GROUP BY ALL
