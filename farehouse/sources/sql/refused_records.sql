-- The valid lines with an unknown field, an unfit value or no key.
-- uses: parsed_lines, export_fields
WITH members AS (
    SELECT
        delivery, file_name, line_number,
        key AS field,
        nullif(type, 'NULL') AS json_type,
        value ->> '$' AS content,
        CASE
            WHEN field IN ('stops', 'product_ids') THEN true
            WHEN field IN ('licensed', 'disabled') THEN json_type = 'BOOLEAN'
            WHEN field = 'price' THEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            WHEN suffix(field, '_at') AND json_type = 'VARCHAR' THEN
                regexp_full_match(content, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?( UTC)?')
                AND try_strptime(content[:19], '%Y-%m-%d %H:%M:%S') NOTNULL
            ELSE json_type = 'VARCHAR'
        END AS fits
    FROM (FROM parsed_lines SEMI JOIN export_fields USING (file_name) WHERE record NOTNULL)
    LEFT JOIN LATERAL json_each(record) ON true
)
SELECT
    delivery, file_name, line_number,
    CASE
        WHEN count(members.field) > count(export_fields.field) THEN 'unknown_field'
        WHEN NOT bool_and(fits) THEN 'bad_value'
        WHEN count(json_type) FILTER (members.field IN ('id', '_id', 'updated_at')) < 2
            THEN 'missing_key'
    END AS cause
FROM members
LEFT JOIN export_fields USING (file_name, field)
GROUP BY delivery, file_name, line_number
HAVING cause NOTNULL
