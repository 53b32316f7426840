-- Each kept event in its user's local time.
-- uses: trips_user_asof, markets
SELECT
    *,
    isodow(start_at)::INT AS week_day,
    start_at::DATE AS start_day,
    day(start_at)::INT AS start_date,
    month(start_at)::INT AS start_month,
    year(start_at)::INT AS start_year,
    hour(start_at)::INT AS start_hour
FROM (
    SELECT
        trip_id, event.updated_at AS updated_at_utc, user_country,
        coalesce(hours_ahead, 0) AS offset_hours,
        event.created_at + to_hours(offset_hours) AS created_at,
        event.updated_at + to_hours(offset_hours) AS updated_at,
        event.start_at + to_hours(offset_hours) AS start_at
    FROM staging_trips AS event
    JOIN trips_user_asof USING (trip_id, updated_at)
    LEFT JOIN markets USING (user_country)
)
