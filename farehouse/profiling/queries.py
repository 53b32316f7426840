"""Profiling queries over a folder of received tables."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.entities import CARS, DRIVERS, TRIPS, USERS, Entity
from farehouse.profiling import arrivals, history, tables, trips
from farehouse.sources.received import (
    read_all_received,
    read_arrival_log,
    read_received,
)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each table's size, missing values and date range."""
    return tables.quality_summary(read_all_received(spark, folder))


def key_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Count the distinct, null and duplicate ids in each table."""
    return tables.key_quality(read_all_received(spark, folder))


def null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count the missing values in each column."""
    return tables.null_profile(read_all_received(spark, folder))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the lag between update and arrival for each entity's records."""
    return arrivals.late_arrival_profile(read_arrival_log(spark, folder))


def reference_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many drivers, cars and users referenced by trips have a matching record."""
    return tables.reference_coverage(read_all_received(spark, folder))


def missing_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the driver ids referenced by trips but missing from the drivers table."""
    return tables.missing_drivers(
        read_received(spark, folder, TRIPS), read_received(spark, folder, DRIVERS)
    )


def state_and_locale_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each driver state and user locale."""
    return tables.state_and_locale_counts(
        read_received(spark, folder, DRIVERS), read_received(spark, folder, USERS)
    )


def trip_history_lookup(
    spark: SparkSession, folder: str, trip_id: str | None = None
) -> DataFrame:
    """Return a trip's received events. Defaults to the trip with the most distinct drivers."""
    return _lookup_history(spark, folder, TRIPS, trip_id, most_varied="driver")


def user_history_lookup(
    spark: SparkSession, folder: str, user_id: str | None = None
) -> DataFrame:
    """Return a user's received versions. Defaults to the user with the most distinct locales."""
    return _lookup_history(spark, folder, USERS, user_id, most_varied="locale")


def driver_history_lookup(
    spark: SparkSession, folder: str, driver_id: str | None = None
) -> DataFrame:
    """Return a driver's received versions. Defaults to the driver with the most distinct states."""
    return _lookup_history(spark, folder, DRIVERS, driver_id, most_varied="state")


def car_history_lookup(
    spark: SparkSession, folder: str, car_id: str | None = None
) -> DataFrame:
    """Return a car's received versions. Defaults to the car with the most distinct product lists."""
    return _lookup_history(spark, folder, CARS, car_id, most_varied="product_ids")


def reason_examples(spark: SparkSession, folder: str) -> DataFrame:
    """List every closing reason, with an example trip for each failure reason."""
    return trips.reason_examples(read_received(spark, folder, TRIPS))


def price_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of trips with a price on at least one event."""
    return trips.price_coverage(read_received(spark, folder, TRIPS))


def unpriced_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Count the trips that were never priced, by closing reason."""
    return trips.unpriced_reasons(read_received(spark, folder, TRIPS))


def stop_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by the number of stops in their latest update."""
    return trips.stop_count_distribution(read_received(spark, folder, TRIPS))


def first_priced_trip_by_driver(spark: SparkSession, folder: str) -> DataFrame:
    """Return each driver's first paid fare with the rider's country."""
    return trips.first_priced_trip_by_driver(
        read_received(spark, folder, TRIPS), read_received(spark, folder, USERS)
    )


def _lookup_history(
    spark: SparkSession,
    folder: str,
    entity: Entity,
    wanted_id: str | None,
    most_varied: str,
) -> DataFrame:
    records = read_received(spark, folder, entity)
    if wanted_id is None:
        wanted_id = history.find_most_varied_id(records, entity, most_varied)
    return history.get_record_history(records, entity, wanted_id)
