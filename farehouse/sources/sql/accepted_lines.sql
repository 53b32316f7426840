-- The valid lines of known files that are not refused, with their keys and their arrival order.
-- uses: refused_records
SELECT
    file_name, record,
    row_number() OVER (ORDER BY delivery, line_number) AS arrival,
    coalesce(record ->> 'id', record ->> '_id') AS id,
    try_cast(record ->> 'created_at' AS TIMESTAMP) AS created_at,
    try_cast(record ->> 'updated_at' AS TIMESTAMP) AS updated_at
FROM parsed_lines
SEMI JOIN export_fields USING (file_name)
ANTI JOIN refused_records USING (delivery, file_name, line_number)
WHERE record NOTNULL
