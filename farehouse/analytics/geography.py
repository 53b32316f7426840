"""Route and hotspot views. These count closing events rather than distinct trips."""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.analytics.measures import (
    MEAN_TRIP_DURATION,
    MEAN_WAITING_TIME,
    IS_ENDED_WITH_PRICE,
)
from farehouse.analytics.views import View
from farehouse.functions.stops import grid_type
from farehouse.models.fact import ROUTE_COLUMNS
from farehouse.operators.components import connected_components
from farehouse.storage.scratch import materialize

# Coordinate precision: grid cells of about a kilometre for routes and 100 metres for hotspots.
ROUTE_DECIMAL_PLACES = 2
HOTSPOT_DECIMAL_PLACES = 3
ROUTES_PER_COUNTRY = 19

TripEndpoint = Literal["start", "end"]

# (lat, lon) offsets to four of a cell's eight neighbours; symmetry covers the other four.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


@View
def top_routes_by_country(fact: str, routes: int = ROUTES_PER_COUNTRY) -> str:
    """Select each country's busiest routes, breaking ties by ascending coordinates, nulls last.

    Spark applies the rank limit before the shuffle, so a large country does not cause skew.
    """
    endpoints_sql = ", ".join(
        _cell_sql(name, ROUTE_DECIMAL_PLACES, name) for name in ROUTE_COLUMNS
    )
    tiebreakers_sql = ", ".join(f"{name} NULLS LAST" for name in ROUTE_COLUMNS)
    return f"""
        WITH routes AS (
            SELECT user_country, {endpoints_sql}, count(*) AS num_trips, {MEAN_TRIP_DURATION}, {MEAN_WAITING_TIME}
            FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY ALL
        )
        SELECT * FROM (
            SELECT *, row_number() OVER busiest_first AS route_rank FROM routes
            WINDOW busiest_first AS (PARTITION BY user_country ORDER BY num_trips DESC, {tiebreakers_sql})
        )
        WHERE route_rank <= {routes:d}
    """


def hotspot_cell(side: TripEndpoint) -> list[Column]:
    """Return the `lat` and `lon` columns of a fact row's start or end grid cell."""
    return [F.expr(coordinate_sql) for coordinate_sql in _hotspot_cell_sql(side)]


@View
def hotspots(fact: str, side: TripEndpoint) -> str:
    """Count pickups or destinations by country and grid cell."""
    return f"""
        SELECT user_country, {", ".join(_hotspot_cell_sql(side))}, count(*) AS num_trips
        FROM {fact} WHERE {IS_ENDED_WITH_PRICE} GROUP BY ALL
    """


def build_hotspot_zones(cells_df: DataFrame) -> DataFrame:
    """Cluster adjacent busy cells from `hotspots` into zones, including diagonal neighbours.

    A cell is busy if its trip count is at least the mean across its country's cells. A zone is
    identified by its cell with the lowest latitude, then longitude.
    """
    busy_cells_df = materialize(
        _filter_busy_cells(cells_df).withColumn("node", F.monotonically_increasing_id())
    )
    clustered_df = busy_cells_df.join(
        connected_components(_find_adjacent_pairs(busy_cells_df)), "node", "left"
    )
    min_cell = F.min(F.struct("lat", "lon"))
    return (
        clustered_df.groupBy(
            "user_country", F.coalesce("component", "node").alias("zone")
        )
        .agg(
            min_cell["lat"].alias("zone_lat"),
            min_cell["lon"].alias("zone_lon"),
            F.count("*").alias("num_cells"),
            F.sum("num_trips").alias("num_trips"),
            F.max("num_trips").alias("peak_trips"),
        )
        .drop("zone")
    )


def _cell_sql(coordinate_col: str, decimal_places: int, alias: str) -> str:
    return f"try_cast({coordinate_col} AS {grid_type(decimal_places)}) AS {alias}"


def _hotspot_cell_sql(side: TripEndpoint) -> list[str]:
    return [
        _cell_sql(f"{side}_{axis}", HOTSPOT_DECIMAL_PLACES, axis)
        for axis in ("lat", "lon")
    ]


def _filter_busy_cells(cells_df: DataFrame) -> DataFrame:
    valid_cells_df = materialize(cells_df).dropna(subset=["lat", "lon"])
    country_totals_df = valid_cells_df.groupBy(
        F.col("user_country").alias("country")
    ).agg(
        F.count("*").alias("country_cells"), F.sum("num_trips").alias("country_trips")
    )
    mean_rounded_up = F.expr("(country_trips + country_cells - 1) div country_cells")
    return (
        valid_cells_df.join(
            materialize(country_totals_df), F.expr("user_country <=> country")
        )
        .where(F.col("num_trips") >= mean_rounded_up)
        .select(*cells_df.columns)
    )


def _find_adjacent_pairs(busy_cells_df: DataFrame) -> DataFrame:
    """Return pairs of adjacent nodes using a self-join on four neighbour offsets per cell."""
    cell_size = F.expr(f"1E-{HOTSPOT_DECIMAL_PLACES}BD")

    def build_cell_key(lat_offset: int, lon_offset: int) -> Column:
        lat = F.col("lat") + cell_size * lat_offset
        lon = F.col("lon") + cell_size * lon_offset
        return F.struct("user_country", lat.alias("lat"), lon.alias("lon"))

    neighbour_key = F.explode(
        F.array(*[build_cell_key(*offset) for offset in _NEIGHBOUR_OFFSETS])
    )
    candidates_df = busy_cells_df.select("node", neighbour_key.alias("place"))
    lookup_df = busy_cells_df.select(
        F.col("node").alias("neighbour"), build_cell_key(0, 0).alias("place")
    )
    return candidates_df.join(lookup_df, "place").select("node", "neighbour")
