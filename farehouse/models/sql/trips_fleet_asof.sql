-- Each kept event with the driver and car versions that hold at its local start.
-- uses: trips_local_time, dim_drivers, dim_cars
SELECT
    event.trip_id, event.updated_at, event.driver_id, event.car_id,
    shifted.start_at AS start_at_local,
    driver.updated_at AS driver_version_at,
    driver.state AS driver_state,
    car.updated_at AS car_version_at,
    car.icon AS car_type
FROM staging_trips AS event
JOIN trips_local_time AS shifted
    ON shifted.trip_id = event.trip_id AND shifted.updated_at_utc = event.updated_at
LEFT JOIN dim_drivers AS driver ON driver.driver_id = event.driver_id
    AND driver.valid_from <= shifted.start_at
    AND shifted.start_at < coalesce(driver.valid_to, 'infinity')
LEFT JOIN dim_cars AS car ON car.car_id = event.car_id
    AND car.valid_from <= shifted.start_at
    AND shifted.start_at < coalesce(car.valid_to, 'infinity')
