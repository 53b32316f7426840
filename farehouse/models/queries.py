"""Compute the models and the fact table's intermediate steps from a folder of received tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.entities import CARS, DRIVERS, TRIPS, USERS, Entity
from farehouse.models import dimensions, fact, fleet, trips
from farehouse.operators.timeline import Timeline
from farehouse.sources.received import read_received


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return every user version with its validity interval, language and country."""
    return dimensions.build_dimension(read_received(spark, folder, USERS), USERS)


def dim_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return every driver version with its validity interval."""
    return dimensions.build_dimension(read_received(spark, folder, DRIVERS), DRIVERS)


def dim_cars(spark: SparkSession, folder: str) -> DataFrame:
    """Return every car version with its validity interval and number of products."""
    return dimensions.build_dimension(read_received(spark, folder, CARS), CARS)


def dim_cars_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SCD Type 2 car history, where each version is valid from its update to the next."""
    return dimensions.build_scd2_history(read_received(spark, folder, CARS), CARS)


def fleet_daily_snapshot(
    spark: SparkSession,
    folder: str,
    first_day: date = date(2023, 12, 11),
    last_day: date = date(2024, 2, 25),
) -> DataFrame:
    """Return fleet counts by car type at the start of each day."""
    return fleet.daily_snapshot(dim_cars(spark, folder), first_day, last_day)


def car_attribute_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attribute changes between consecutive versions of each car."""
    return fleet.attribute_changes(read_received(spark, folder, CARS), CARS)


def staging_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Reduce each trip to its first update, its driver or car changes, and its closing update."""
    return trips.stage_trips(read_received(spark, folder, TRIPS))


def driver_assignment_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's driver assignment intervals, including unassigned intervals."""
    return trips.build_assignment_intervals(read_received(spark, folder, TRIPS))


def trip_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each received trip is counted in revenue once, repeatedly or never, and why."""
    return trips.reconcile_trips(read_received(spark, folder, TRIPS))


def trip_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trip's total, effective and waiting time in minutes."""
    return trips.summarize_durations(_read_reduced_events(spark, folder))


def trip_route_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the start and end coordinates of each reduced event."""
    events = fact.with_route_coordinates(staging_trips(spark, folder))
    return events.select(*TRIPS.model_key, *fact.ROUTE_COLUMNS)


def trips_user_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reduced event with the user version as of the trip's start time."""
    events = _join_user_version(
        _read_reduced_events(spark, folder), dim_users(spark, folder)
    )
    return events.select(
        *TRIPS.model_key, "user_id", "start_at", "user_version_at", "user_country"
    )


def trips_local_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reduced event in the user's local time, with calendar columns for the trip start."""
    events = _join_user_version(
        _read_reduced_events(spark, folder), dim_users(spark, folder)
    )
    return fact.with_local_time(events).select(
        "trip_id",
        "updated_at_utc",
        "user_country",
        "offset_hours",
        *fact.TIME_COLUMNS,
        *fact.CALENDAR_COLUMNS,
    )


def trips_fleet_asof(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reduced event with the driver state and car type as of the local start time."""
    reduced_events = _read_reduced_events(spark, folder)
    drivers = dim_drivers(spark, folder)
    cars = dim_cars(spark, folder)
    events = fact.with_local_time(
        _join_user_version(reduced_events, dim_users(spark, folder))
    )
    events = fact.join_dimension_as_of(
        events, DRIVERS, drivers, reduced_events.census, "driver_version_at"
    )
    events = fact.join_dimension_as_of(
        events, CARS, cars, reduced_events.census, "car_version_at"
    )
    return events.select(
        "trip_id",
        F.col("updated_at_utc").alias("updated_at"),
        "driver_id",
        "car_id",
        F.col("start_at").alias("start_at_local"),
        "driver_version_at",
        "driver_state",
        "car_version_at",
        "car_type",
    )


def trips_price_eur(spark: SparkSession, folder: str) -> DataFrame:
    """Return each reduced event's fare in euros, at the fixed exchange rate for the user's country."""
    events = fact.with_euro_price(
        _join_user_version(
            _read_reduced_events(spark, folder), dim_users(spark, folder)
        )
    )
    return events.select(*TRIPS.model_key, "user_country", *fact.PRICE_COLUMNS)


def trip_fact(spark: SparkSession, folder: str, *fleet_entities: Entity) -> DataFrame:
    """Build the trip fact table without persisting it, joining drivers or cars only if requested."""
    versions = {
        entity: dimensions.build_dimension(read_received(spark, folder, entity), entity)
        for entity in (USERS, *fleet_entities)
    }
    return fact.build_fact(_read_reduced_events(spark, folder), versions)


def _read_reduced_events(spark: SparkSession, folder: str) -> Timeline:
    return trips.reduce_events(read_received(spark, folder, TRIPS))


def _join_user_version(reduced_events: Timeline, users: DataFrame) -> DataFrame:
    return fact.join_dimension_as_of(
        reduced_events.rows, USERS, users, reduced_events.census, "user_version_at"
    )
