-- Busy pickup cells, grouped by the lowest cell that they can reach through touching ones.
-- uses: hotspots_start
WITH RECURSIVE
    busy AS (
        SELECT *, row_number() OVER (ORDER BY user_country, lat, lon) AS cell
        FROM hotspots_start
        WHERE lat NOTNULL AND lon NOTNULL
        WINDOW country AS (PARTITION BY user_country)
        QUALIFY num_trips * count(*) OVER country >= sum(num_trips) OVER country
    ),
    touching AS (
        SELECT a.cell, b.cell AS neighbour
        FROM busy AS a
        JOIN busy AS b ON a.user_country IS NOT DISTINCT FROM b.user_country
            AND abs(a.lat - b.lat) <= 0.001 AND abs(a.lon - b.lon) <= 0.001
    ),
    reach AS (
        SELECT cell, cell AS origin FROM busy
        UNION
        SELECT neighbour, origin FROM reach JOIN touching USING (cell) WHERE origin < neighbour
    )
SELECT
    user_country,
    arg_min(lat, cell) AS zone_lat,
    arg_min(lon, cell) AS zone_lon,
    count(*) AS num_cells,
    sum(num_trips)::BIGINT AS num_trips,
    max(num_trips) AS peak_trips
FROM busy
JOIN (SELECT cell, min(origin) AS lowest FROM reach GROUP BY cell) USING (cell)
GROUP BY user_country, lowest
