-- Lines per file by what became of them.
-- uses: parsed_lines
SELECT
    delivery, file_name,
    count(record) AS valid_lines,
    count(record) - count(as_sent) AS repaired_lines,
    count(*) FILTER (record IS NULL AND stripped != '') AS invalid_lines,
    count(*) FILTER (stripped = '') AS blank_lines
FROM parsed_lines
GROUP BY ALL
