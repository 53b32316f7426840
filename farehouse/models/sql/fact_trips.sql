-- The steps towards the fact, side by side.
-- uses: trips_fleet_asof, trips_price_eur, trip_route_coordinates, trip_durations
SELECT
    event.trip_id,
    shifted.* EXCLUDE (trip_id, updated_at_utc, user_country, offset_hours),
    event.driver_id, event.car_id, event.user_id,
    nullif(trim(event.reason, ' '), '') AS reason,
    route.* EXCLUDE (trip_id, updated_at),
    minutes.* EXCLUDE (trip_id, kept_events),
    fare.price, fare.exchange_rate, fare.price_eur, fare.user_country,
    fleet.driver_state, fleet.car_type
FROM staging_trips AS event
JOIN trip_route_coordinates AS route USING (trip_id, updated_at)
JOIN trips_price_eur AS fare USING (trip_id, updated_at)
JOIN trips_fleet_asof AS fleet USING (trip_id, updated_at)
JOIN trips_local_time AS shifted
    ON shifted.trip_id = event.trip_id AND shifted.updated_at_utc = event.updated_at
LEFT JOIN trip_durations AS minutes
    ON minutes.trip_id = if(event.reason IS NULL, NULL, event.trip_id)
