-- Each kept event's fare in euros. Going through text reads a double as its shortest decimal.
-- uses: trips_user_asof, markets
SELECT
    *,
    try_cast(
        try_cast(price::TEXT AS DECIMAL(36, 12)) * exchange_rate * 0.01 AS DECIMAL(18, 2)
    ) AS price_eur
FROM (
    SELECT
        trip_id, updated_at, user_country,
        if(regexp_matches(reason, '[^ ]'), price, NULL) AS price,
        coalesce(rate, 1)::DECIMAL(6, 5) AS exchange_rate
    FROM staging_trips
    JOIN trips_user_asof USING (trip_id, updated_at)
    LEFT JOIN markets USING (user_country)
)
