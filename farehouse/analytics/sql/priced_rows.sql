-- The closing rows with a known fare.
-- uses: ended_rows
FROM ended_rows WHERE NOT isnan(price)
