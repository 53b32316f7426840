"""Tables maintained incrementally from a stream of typed records. Call `follow` to start one."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.analytics import measures
from farehouse.entities import TRIPS, USERS, Entity
from farehouse.functions.times import hour_start
from farehouse.functions.trips import has_price, has_reason, is_unassigned
from farehouse.models.dimensions import build_dimension
from farehouse.models.fact import build_fact, filter_priced_events
from farehouse.models.trips import reduce_events, stage_trips
from farehouse.operators.dedupe import deduplicate_records
from farehouse.storage.filesystem import Location
from farehouse.streaming.maintenance import LiveRows, LiveTable, LiveTotals


def stream_records(
    spark: SparkSession,
    landing_path: str,
    entity: Entity,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream typed records from the Parquet files in `landing_path` and its subfolders."""
    reader = spark.readStream.schema(entity.received_schema).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path)


def live_staging_trips(spark: SparkSession, folder: str) -> LiveTable:
    """Return a live table of staged trip events.

    A late event may retract a retained row or restore a previously dropped one.
    """
    return LiveRows(Location(spark, folder), TRIPS, stage_trips)


def live_dimension(spark: SparkSession, folder: str, entity: Entity) -> LiveTable:
    """Return a live dimension table with the version history of users, drivers or cars.

    A late-arriving version corrects the validity interval of the next version.
    """
    return LiveRows(
        Location(spark, folder), entity, partial(build_dimension, entity=entity)
    )


def live_trip_status(spark: SparkSession, folder: str) -> LiveTable:
    """Return a live table of each trip's latest driver, reason and price, and whether it ended."""
    input_columns = ["driver", "car", "reason", "price"]
    return LiveRows(
        Location(spark, folder),
        TRIPS,
        trip_status,
        input_columns,
        dated_by="last_updated_at",
    )


def live_hourly_activity(spark: SparkSession, folder: str) -> LiveTable:
    """Return live counts of events, active trips and unassigned trips per event-time hour (UTC)."""
    location = Location(spark, folder)
    return LiveTotals(
        location, TRIPS, hourly_activity, reads=["driver"], groups=["hour_start"]
    )


class LiveDailyRevenue(LiveTotals):
    """Trip count and EUR revenue per country and local day, using a static user dimension."""

    def __init__(self, spark: SparkSession, folder: str, users: DataFrame):
        group_columns = ["user_country", "start_day"]

        def compute_daily_totals(events: DataFrame) -> DataFrame:
            fact_df = build_fact(reduce_events(events), {USERS: users})
            grouped = filter_priced_events(fact_df).groupBy(*group_columns)
            amount_count = F.count("price_eur").alias("amounts")
            return grouped.agg(
                F.expr(measures.TRIP_COUNT), F.expr(measures.REVENUE), amount_count
            )

        super().__init__(
            Location(spark, folder), TRIPS, compute_daily_totals, groups=group_columns
        )

    def read(self) -> DataFrame:
        """Read the totals. Revenue is null, not zero, if all of a day's amounts were retracted."""
        revenue = F.when(F.col("amounts") > 0, F.col("total_revenue_eur"))
        return super().read().withColumn("total_revenue_eur", revenue).drop("amounts")


def trip_status(events: DataFrame) -> DataFrame:
    """Compute the latest status of each trip from received events."""
    latest = F.max_by(F.struct("driver", "car", "reason", "price"), "updated_at")
    deduplicated_df = deduplicate_records(events, TRIPS.raw_key, ["load_seq"])
    return deduplicated_df.groupBy(F.col("id").alias("trip_id")).agg(
        F.max("updated_at").alias("last_updated_at"),
        latest["driver"].alias("driver_id"),
        latest["car"].alias("car_id"),
        latest["reason"].alias("reason"),
        latest["price"].alias("price"),
        F.bool_or(has_reason()).alias("ended"),
        F.bool_or(has_price()).alias("has_price"),
    )


def hourly_activity(events: DataFrame) -> DataFrame:
    """Aggregate received events by hour. A trip counts in every hour in which it has an event."""
    any_unassigned = F.bool_or(is_unassigned(F.col("driver")))
    return (
        deduplicate_records(events, TRIPS.raw_key, ["load_seq"])
        .groupBy(hour_start(F.col("updated_at")).alias("hour_start"), "id")
        .agg(F.count("*").alias("events"), any_unassigned.alias("waiting"))
        .groupBy("hour_start")
        .agg(
            F.sum("events").alias("num_events"),
            F.count("*").alias("active_trips"),
            F.count_if("waiting").alias("unassigned_trips"),
        )
    )
