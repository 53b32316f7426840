"""Forecast next week's trips per country and local hour from weekly volume and seasonality."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farehouse.analytics import measures
from farehouse.functions.times import hours_interval, start_of_day
from farehouse.models.fact import filter_priced_events

HOURS_PER_WEEK = 168
# Exponential decay factor for a country's volume: each week's weight relative to the next week's.
WEEKLY_DECAY = 0.7
# Trip count at which a country's own seasonality and the pooled seasonality have equal weight.
SHRINKAGE_TRIPS = 10_000


def forecast_week(
    fact_df: DataFrame, first_day: date, training_weeks: int
) -> DataFrame:
    """Return actual and forecast trips for each hour of the week starting on `first_day`.

    The forecast uses only the `training_weeks` before that day, and covers the countries that had
    any demand in that period.
    """
    hour_offset = F.datediff("start_day", F.lit(first_day)).cast("bigint") * 24 + F.col(
        "start_hour"
    )
    week, trips = F.col("week"), F.col("num_trips")
    demand_df = (
        filter_priced_events(fact_df)
        .withColumns(
            {
                "week": F.floor(hour_offset / HOURS_PER_WEEK),
                "slot": F.pmod(hour_offset, HOURS_PER_WEEK),
            }
        )
        .where(week.between(-training_weeks, 0))
        .groupBy("user_country", "week", "slot")
        .agg(F.expr(measures.TRIP_COUNT))
    )

    total_weight = sum(WEEKLY_DECAY**lag for lag in range(1, training_weeks + 1))
    past_trips = F.when(week < 0, trips)
    slots_df = demand_df.groupBy("user_country", "slot").agg(
        F.sum(past_trips).alias("past"),
        F.sum(past_trips * F.pow(WEEKLY_DECAY, -week) / total_weight).alias("volume"),
        F.sum(F.when(week == 0, trips)).alias("actual"),
    )

    slot_window = Window.partitionBy("slot")
    pooled_share = F.sum("past").over(slot_window) / F.sum("all_past").over(slot_window)
    share = (F.col("past") + SHRINKAGE_TRIPS * pooled_share) / (
        F.col("all_past") + SHRINKAGE_TRIPS
    )
    return _fill_missing_slots(slots_df).select(
        "user_country",
        (start_of_day(F.lit(first_day)) + hours_interval(F.col("slot"))).alias(
            "hour_start"
        ),
        F.col("actual").alias("actual_trips"),
        (F.col("volume") * share).alias("predicted_trips"),
    )


def _fill_missing_slots(slots_df: DataFrame) -> DataFrame:
    """Expand each country with past demand to all 168 hourly slots and add its totals."""
    entry = F.struct("slot", F.struct("past", "actual"))
    countries_df = slots_df.groupBy("user_country").agg(
        F.map_from_entries(F.collect_list(entry)).alias("by_slot"),
        F.sum("past").alias("all_past"),
        F.sum("volume").alias("volume"),
    )
    counts = F.try_element_at("by_slot", "slot")
    return (
        countries_df.where("all_past > 0")
        .withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))))
        .withColumns(
            {name: F.coalesce(counts[name], F.lit(0)) for name in ("past", "actual")}
        )
    )
