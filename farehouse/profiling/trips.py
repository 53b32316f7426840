"""Profiles of closing reasons, prices and stops in received trip events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.functions.decimals import percentage
from farehouse.functions.locales import locale_country
from farehouse.functions.stops import stop_count
from farehouse.functions.trips import has_price, has_reason
from farehouse.operators.dedupe import first_per_key
from farehouse.operators.joins import salted_left_join
from farehouse.storage.scratch import materialize

# Closing reasons that indicate a failed trip.
FAILURE_REASONS = ("rider_cancel", "not_shown", "not_found", "system_cancel")


def reason_examples(events: DataFrame) -> DataFrame:
    """Count trips per unnormalized reason, with an example trip id for each failure reason."""
    example_id = F.when(F.col("reason").isin(*FAILURE_REASONS), F.min("id"))
    return (
        events.select("reason", "id")
        .distinct()
        .groupBy("reason")
        .agg(F.count("id").alias("num_trips"), example_id.alias("example_trip_id"))
    )


def price_coverage(events: DataFrame) -> DataFrame:
    """Report how many trips have a price on at least one event."""
    priced_count = F.count_if("priced")
    return _flag_priced_trips(events).agg(
        F.count("*").alias("total_trips"),
        priced_count.alias("trips_with_price"),
        (F.count("*") - priced_count).alias("trips_without_price"),
        percentage(priced_count, F.count("*")).alias("pct_with_price"),
    )


def unpriced_reasons(events: DataFrame) -> DataFrame:
    """Count the trips that were never priced, by reason. A trip counts once per reason it has."""
    unpriced_trips = _flag_priced_trips(events).where("NOT priced")
    reasons = events.where(F.col("reason") != "").select("id", "reason").distinct()
    counts = materialize(
        reasons.join(unpriced_trips, "id", "semi")
        .groupBy("reason")
        .agg(F.count("*").alias("trips_count"))
    )
    total_count = counts.agg(F.sum("trips_count")).scalar()
    return counts.withColumn("pct", percentage(F.col("trips_count"), total_count))


def stop_count_distribution(
    events: DataFrame, arrival: Sequence[str] = ("load_seq",)
) -> DataFrame:
    """Count trips by the number of stops in their latest update, breaking ties by first arrival."""
    latest_first = [F.desc_nulls_last("updated_at"), *arrival]
    latest_events = first_per_key(
        events.where(F.col("id").isNotNull()), ["id"], latest_first
    )
    by_stop_count = latest_events.groupBy(stop_count(F.col("stops")).alias("num_stops"))
    return by_stop_count.agg(F.count("*").alias("trips_count"))


def first_priced_trip_by_driver(events: DataFrame, users: DataFrame) -> DataFrame:
    """Join each driver's first paid fare to the country in each of the rider's records.

    Comparing the fare amount with the country helps infer its currency.
    """
    paid_events = events.where(has_price() & (F.col("price") > 0) & has_reason())
    first_fares = first_per_key(
        paid_events, ["driver"], [F.asc_nulls_last("updated_at"), "load_seq"]
    )
    riders = users.select(
        F.col("id").alias("user_id"),
        F.col("load_seq").alias("user_load_seq"),
        locale_country(F.col("locale")).alias("locale_country"),
    )
    return salted_left_join(
        first_fares, riders, "user_id", spread_by="user_load_seq"
    ).select(
        "driver",
        F.col("id").alias("trip_id"),
        "price",
        "user_load_seq",
        "locale_country",
    )


def _flag_priced_trips(events: DataFrame) -> DataFrame:
    by_trip = events.where(F.col("id").isNotNull()).groupBy("id")
    return by_trip.agg(F.bool_or(has_price()).alias("priced"))
