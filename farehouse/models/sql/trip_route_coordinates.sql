-- The coordinates of each kept event's two stops.
-- uses: staging_trips
SELECT
    trip_id, updated_at,
    try_cast(json_extract_string(stops, '$[0].loc[0]') AS DOUBLE) AS start_lat,
    try_cast(json_extract_string(stops, '$[0].loc[1]') AS DOUBLE) AS start_lon,
    try_cast(json_extract_string(stops, '$[1].loc[0]') AS DOUBLE) AS end_lat,
    try_cast(json_extract_string(stops, '$[1].loc[1]') AS DOUBLE) AS end_lon
FROM staging_trips
