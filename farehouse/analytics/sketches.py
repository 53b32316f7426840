"""Estimates from mergeable sketches. Each needs one pass and shuffles only fixed-size summaries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.analytics.geography import HOTSPOT_DECIMAL_PLACES, hotspot_cell
from farehouse.functions.stops import grid_cell
from farehouse.models.fact import filter_closing_events, filter_priced_events
from farehouse.operators.frames import select_with_barrier

PRICE_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2000
# Keeping the 2^14 lowest hashes gives distinct counts a standard error of 0.8%.
SKETCH_LG_NOM_ENTRIES = 14
# Tracking this many cells keeps each cell's count error below 0.1% of its country's trips.
MAX_TRACKED_CELLS = 4096
_CELL_COUNT_ERROR = 0.001

_ACTIVE_ID_COLUMNS = {
    "trips": "id",
    "users": "user_id",
    "drivers": "driver",
    "cars": "car",
}


def estimate_price_quantiles(fact_df: DataFrame) -> DataFrame:
    """Estimate quantiles of positive euro fares by country."""
    quantiles = F.percentile_approx(
        F.col("price_eur").cast("double"),
        list(PRICE_QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return (
        filter_closing_events(fact_df)
        .where(F.col("price_eur") > 0)
        .groupBy("user_country")
        .agg(
            F.count("*").alias("num_rows"),
            *[quantiles[i].alias(name) for i, name in enumerate(PRICE_QUANTILES)],
        )
    )


def estimate_active_counts(events_df: DataFrame) -> DataFrame:
    """Estimate distinct trips, users, drivers and cars per UTC day, per month and overall.

    Sketches are built per day and then merged for coarser grains. A union of theta sketches
    depends only on the set of ids, not on ordering, duplicates or partitioning.
    """
    # Hash the ids first because the sketch ignores empty strings.
    id_hashes = {
        name: F.when(F.col(column).isNotNull(), F.xxhash64(column))
        for name, column in _ACTIVE_ID_COLUMNS.items()
    }
    daily_sketches_df = (
        events_df.where(F.col("updated_at").isNotNull())
        .groupBy(F.col("updated_at").cast("date").alias("day"))
        .agg(
            F.count("*").alias("num_rows"),
            *[
                F.theta_sketch_agg(id_hash, SKETCH_LG_NOM_ENTRIES).alias(name)
                for name, id_hash in id_hashes.items()
            ],
        )
    )
    periods_df = daily_sketches_df.selectExpr(
        "*",
        "stack(3, 'day', day, 'month', trunc(day, 'month'), 'all', NULL) AS (grain, period_start)",
    )
    default_total_df = events_df.sparkSession.sql(
        "SELECT 'all' AS grain, 0L AS num_rows"
    )
    return (
        periods_df.unionByName(default_total_df, allowMissingColumns=True)
        .groupBy("grain", "period_start")
        .agg(
            F.sum("num_rows").alias("num_rows"),
            *[
                F.theta_union_agg(name, SKETCH_LG_NOM_ENTRIES).alias(name)
                for name in _ACTIVE_ID_COLUMNS
            ],
        )
        .withColumns(
            {name: F.theta_sketch_estimate(name) for name in _ACTIVE_ID_COLUMNS}
        )
    )


def find_heavy_hitter_cells(fact_df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find pickup cells with at least `min_share` of their country's trips.

    The result may include cells just below the threshold.
    """
    threshold = min_share - _CELL_COUNT_ERROR
    if threshold * MAX_TRACKED_CELLS < 1:
        raise ValueError(f"A share of {min_share} is within the error of the sketch")
    top_cells = F.call_function(
        "approx_top_k",
        F.concat_ws(" ", "lat", "lon"),
        F.lit(int(1 / threshold)),
        F.lit(MAX_TRACKED_CELLS),
    )
    coordinates = F.split("item", " ")
    return (
        select_with_barrier(
            filter_priced_events(fact_df), "user_country", "start_lat", "start_lon"
        )
        .select("user_country", *hotspot_cell("start"))
        .dropna(subset=["lat", "lon"])
        .groupBy("user_country")
        .agg(top_cells.alias("cells"), F.count("*").alias("country_trips"))
        .select("user_country", "country_trips", F.inline("cells"))
        .where(F.col("count") >= F.col("country_trips") * threshold)
        .select(
            "user_country",
            grid_cell(coordinates[0], HOTSPOT_DECIMAL_PLACES).alias("lat"),
            grid_cell(coordinates[1], HOTSPOT_DECIMAL_PLACES).alias("lon"),
            F.col("count").alias("estimated_trips"),
            "country_trips",
        )
    )
