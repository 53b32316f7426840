"""Standalone analytics queries, computed directly from a folder of received tables.

Intended for ad hoc use. To run many, materialize the star schema once (see `farehouse.plans`).
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from farehouse.analytics import business, demand, geography, operations, sketches
from farehouse.entities import CARS, DRIVERS, TRIPS
from farehouse.models import fact
from farehouse.models.queries import (
    dim_cars,
    dim_drivers,
    dim_users,
    staging_trips,
    trip_fact,
)
from farehouse.models.trips import DURATION_COLUMNS
from farehouse.sources.received import read_received
from farehouse.storage.scratch import materialize

TENURE_AS_OF = datetime(2025, 2, 28)


def trips_with_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Return the closing events from the fact table, with all columns."""
    return business.trips_with_reason(trip_fact(spark, folder, DRIVERS, CARS))


def business_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip, revenue, duration and country KPIs in one row."""
    return business.business_overview(trip_fact(spark, folder))


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips, revenue and revenue per minute by user country."""
    return business.revenue_by_country(trip_fact(spark, folder))


def revenue_over_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips and revenue by local day, month and year, and overall."""
    return business.revenue_over_time(trip_fact(spark, folder))


def price_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return priced and free trip counts and summary statistics of positive fares by country."""
    closing_events_df = _materialize_ended_trips(
        spark, folder, "trip_id", "user_country", "price_eur"
    )
    return business.price_distribution(closing_events_df)


def country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return user, driver and trip counts, revenue and durations by country."""
    dimensions = dim_users(spark, folder), dim_drivers(spark, folder)
    return business.country_summary(trip_fact(spark, folder), *dimensions)


def driver_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips, revenue and revenue per minute by driver and state."""
    return operations.driver_performance(trip_fact(spark, folder, DRIVERS))


def driver_changes_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics of the number of distinct drivers per trip."""
    return operations.driver_changes_summary(staging_trips(spark, folder))


def car_type_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips, revenue and trip duration by car type."""
    return operations.car_type_performance(trip_fact(spark, folder, CARS))


def trip_completion_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip count, mean price and percentage of rows for each closing reason."""
    return operations.trip_completion_stats(
        _materialize_ended_trips(spark, folder, "trip_id", "price_eur")
    )


def effective_duration_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return trip counts and mean prices across five duration buckets."""
    return operations.effective_duration_distribution(trip_fact(spark, folder))


def user_behavior(spark: SparkSession, folder: str) -> DataFrame:
    """Return each user's trip count, spending, and first and last activity."""
    return demand.user_behavior(trip_fact(spark, folder))


def user_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return user counts and mean trips and spending by country."""
    return demand.user_distribution(trip_fact(spark, folder), dim_users(spark, folder))


def trips_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand, price, trip duration and waiting time by local hour."""
    return demand.trips_by_hour(trip_fact(spark, folder))


def trips_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Return demand, price, trip duration and waiting time by local weekday."""
    return demand.trips_by_weekday(trip_fact(spark, folder))


def tenure_distribution(
    spark: SparkSession, folder: str, as_of: datetime = TENURE_AS_OF
) -> DataFrame:
    """Return the distribution of user, driver and car tenure in whole years."""
    dimensions = (
        dim_users(spark, folder),
        dim_drivers(spark, folder),
        dim_cars(spark, folder),
    )
    return demand.tenure_distribution(*dimensions, as_of)


def top_routes_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Return each country's busiest routes."""
    return geography.top_routes_by_country(trip_fact(spark, folder))


def hotspots_start(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups by country and grid cell (about 100 metres)."""
    return geography.hotspots(trip_fact(spark, folder), "start")


def hotspots_end(spark: SparkSession, folder: str) -> DataFrame:
    """Count destinations by country and grid cell (about 100 metres)."""
    return geography.hotspots(trip_fact(spark, folder), "end")


def hotspot_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster adjacent busy pickup cells into zones."""
    return geography.build_hotspot_zones(hotspots_start(spark, folder))


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of euro fares by country."""
    return sketches.estimate_price_quantiles(trip_fact(spark, folder))


def approx_active_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct trips, users, drivers and cars per day, per month and overall."""
    return sketches.estimate_active_counts(read_received(spark, folder, TRIPS))


def approx_heavy_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find pickup cells that account for roughly 1% or more of their country's trips."""
    return sketches.find_heavy_hitter_cells(trip_fact(spark, folder))


def _materialize_ended_trips(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    """Materialize selected columns of the closing events for views that scan them repeatedly."""
    closing_events_df = fact.filter_closing_events(trip_fact(spark, folder))
    return materialize(closing_events_df.select("reason", "price", *columns))
