-- The lines that are neither blank nor valid.
-- uses: parsed_lines
SELECT delivery, file_name AS file, line_number, stripped[:500] AS raw_text
FROM parsed_lines
WHERE record IS NULL AND stripped != ''
