"""Views of driver performance, car performance and trip outcomes."""

from farehouse.analytics.measures import (
    MEAN_PRICE,
    MEAN_TRIP_DURATION,
    MEAN_TRIP_PRICE,
    IS_ENDED_WITH_PRICE,
    REVENUE,
    REVENUE_PER_MINUTE,
    TRIP_COUNT,
)
from farehouse.analytics.views import View
from farehouse.functions.decimals import PERCENTAGE_TYPE, mean_sql, safe_divide_sql

# Maps each trip duration bucket label to its exclusive upper bound in minutes.
DURATION_BANDS = {"<5 min": 5, "5-10 min": 10, "10-20 min": 20, "20-40 min": 40}
LAST_DURATION_BAND = "40+ min"


@View
def driver_performance(fact: str) -> str:
    """Aggregate trips and revenue by driver and the driver's state as of trip start."""
    return f"""
        SELECT
            driver_id, driver_state,
            {TRIP_COUNT}, {REVENUE}, {MEAN_TRIP_PRICE}, {MEAN_TRIP_DURATION}, {REVENUE_PER_MINUTE}
        FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY driver_id, driver_state
    """


@View
def driver_changes_summary(events: str) -> str:
    """Compute the mean, minimum and maximum number of distinct drivers per trip.

    Accepts the staging or fact table. The placeholder driver id counts as a driver.
    """
    return f"""
        SELECT
            {mean_sql("drivers")} AS avg_driver_changes,
            min(drivers) AS min_driver_changes,
            max(drivers) AS max_driver_changes
        FROM (SELECT count(DISTINCT driver_id) AS drivers FROM {events} GROUP BY trip_id)
    """


@View
def car_type_performance(fact: str) -> str:
    """Aggregate trips, revenue and duration by car type. Unmatched cars are grouped under null."""
    return f"""
        SELECT car_type, {TRIP_COUNT}, {REVENUE}, {MEAN_PRICE}, {MEAN_TRIP_DURATION}
        FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY car_type
    """


@View
def trip_completion_stats(fact: str) -> str:
    """Compute the trip count, mean price and percentage of rows for each closing reason.

    NaN prices are included and deliberately propagate to their reason's mean to stay visible.
    """
    return f"""
        WITH reasons AS (
            SELECT
                reason, {TRIP_COUNT}, count(*) AS part,
                if(bool_or(isnan(price)), double('NaN'), double({mean_sql("price_eur")}))
                    AS avg_price_eur
            FROM {fact} WHERE price IS NOT NULL GROUP BY reason
        )
        SELECT
            reason, num_trips, avg_price_eur,
            {safe_divide_sql("part * 100", "whole", PERCENTAGE_TYPE)} AS pct_total
        FROM (SELECT *, (SELECT count(price) FROM {fact}) AS whole FROM reasons)
    """


@View
def effective_duration_distribution(fact: str) -> str:
    """Aggregate trips and mean price by duration bucket. Null durations fall in the last bucket."""
    when_clauses_sql = " ".join(
        f"WHEN effective_trip_duration_minutes < {upper_bound} THEN '{label}'"
        for label, upper_bound in DURATION_BANDS.items()
    )
    return f"""
        SELECT
            CASE {when_clauses_sql} ELSE '{LAST_DURATION_BAND}' END AS duration_bucket, {TRIP_COUNT}, {MEAN_PRICE}
        FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY duration_bucket
    """
