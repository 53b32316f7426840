-- Each kept event with the user version that holds at its UTC start.
-- uses: staging_trips, dim_users
SELECT
    trip_id, event.updated_at, event.user_id, start_at,
    rider.updated_at AS user_version_at,
    rider.locale_country AS user_country
FROM staging_trips AS event
LEFT JOIN dim_users AS rider ON rider.user_id = event.user_id
    AND valid_from <= start_at AND start_at < coalesce(valid_to, 'infinity')
