-- Each export line with its stripped text and, if it is valid as sent or repaired, its record.
SELECT
    delivery, file_name, line_number,
    regexp_replace(line_text, '^[\s\v\x1c-\x1f\x85\pZ]+|[\s\v\x1c-\x1f\x85\pZ]+$', '', 'g')
        AS stripped,
    try_cast(if(stripped LIKE '{%', stripped, NULL) AS JSON) AS as_sent,
    coalesce(
        as_sent,
        try_cast(if(stripped LIKE '{%', replace(stripped, ']}}]}', ']}]}'), NULL) AS JSON)
    ) AS record
FROM export_lines
