"""Attribute changes and daily fleet snapshots, derived from the full car version history."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.entities import Entity
from farehouse.functions.times import start_of_day
from farehouse.models.dimensions import attribute_columns
from farehouse.models.records import build_record_timeline
from farehouse.operators.timeline import lag


def attribute_changes(records: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per attribute change between consecutive versions, with values as strings."""
    attributes = attribute_columns(entity)
    versions = (
        build_record_timeline(records, entity)
        .annotate(before=lag(F.struct(*attributes)))
        .rows
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("attribute"),
            F.col("before")[name].cast("string").alias("old_value"),
            F.col(name).cast("string").alias("new_value"),
        )
        for name in attributes
    ]
    return (
        versions.where(F.col("before").isNotNull())
        .select(*entity.model_key, F.inline(F.array(*comparisons)))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    )


def daily_snapshot(cars: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count total, licensed and disabled cars by type at 00:00 UTC of each day.

    Instead of exploding each version into one row per day, emit +1 on its first day and -1 after
    its last, then take a running sum. The work per version does not grow with the date range.
    """
    period_end = F.date_add(F.lit(last_day), 1)
    count_conditions = {
        "num_cars": F.lit(True),
        "licensed_cars": F.col("licensed"),
        "disabled_cars": F.col("disabled"),
    }
    delta_sums = [
        F.sum(F.when(condition, F.col("step")).otherwise(0)).alias(name)
        for name, condition in count_conditions.items()
    ]
    daily_deltas = (
        cars.where(F.col("valid_from").isNotNull())
        .withColumn("enters", F.greatest(_ceil_to_day("valid_from"), F.lit(first_day)))
        .withColumn("leaves", F.least(_ceil_to_day("valid_to"), period_end))
        .where("enters < leaves")
        .selectExpr("*", "stack(2, enters, 1, leaves, -1) AS (day, step)")
        .groupBy(F.col("icon").alias("car_type"), "day")
        .agg(*delta_sums)
    )
    window = Window.partitionBy("car_type").orderBy("day")
    running_totals = daily_deltas.select(
        "car_type",
        "day",
        F.date_sub(F.lead("day").over(window), 1).alias("until"),
        *[F.sum(name).over(window).alias(name) for name in count_conditions],
    )
    return running_totals.where("num_cars > 0").select(
        F.explode(F.sequence("day", "until")).alias("snapshot_date"),
        "car_type",
        *count_conditions,
    )


def _ceil_to_day(column: str) -> Column:
    """Return the first date that starts at or after the timestamp."""
    timestamp = F.col(column)
    return F.date_add(
        timestamp.cast("date"), (timestamp > start_of_day(timestamp)).cast("int")
    )
