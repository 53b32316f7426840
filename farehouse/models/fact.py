"""The trip fact table: one row per reduced event, with local times, euro prices and as-of attributes.

Each step is a separate function so that it can be inspected and tested in isolation.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.entities import CARS, DRIVERS, TRIPS, USERS, Entity
from farehouse.functions.markets import exchange_rate, to_euros, utc_offset_hours
from farehouse.functions.stops import route_points
from farehouse.functions.times import hours_interval, iso_weekday
from farehouse.functions.trips import closing_reason, has_price, has_reason
from farehouse.models.trips import (
    DURATION_COLUMNS,
    build_staged_timeline,
    with_durations,
)
from farehouse.operators.asof import join_as_of
from farehouse.operators.skew import KeyFrequencies
from farehouse.operators.timeline import Timeline

TIME_COLUMNS = ("created_at", "updated_at", "start_at")
CALENDAR_COLUMNS = (
    "week_day",
    "start_day",
    "start_date",
    "start_month",
    "start_year",
    "start_hour",
)
ROUTE_COLUMNS = ("start_lat", "start_lon", "end_lat", "end_lon")
PRICE_COLUMNS = ("price", "exchange_rate", "price_eur")

# The attribute looked up from each dimension, as (fact column, dimension column).
DIMENSION_ATTRIBUTES = {
    USERS: ("user_country", "locale_country"),
    DRIVERS: ("driver_state", "state"),
    CARS: ("car_type", "icon"),
}


def join_dimension_as_of(
    events: DataFrame,
    entity: Entity,
    versions: DataFrame,
    census: KeyFrequencies | None = None,
    version_alias: str | None = None,
) -> DataFrame:
    """Add the attribute of the user, driver or car version that is valid at `start_at`.

    If `version_alias` is set, also add that version's `updated_at` under that name. For the key
    frequencies in `census`, see `join_as_of`.
    """
    column_mapping = dict([DIMENSION_ATTRIBUTES[entity]]) | (
        {version_alias: "updated_at"} if version_alias else {}
    )
    return join_as_of(
        events,
        versions,
        entity.model_id,
        "start_at",
        column_mapping,
        TRIPS.model_key,
        census,
    )


def with_local_time(events: DataFrame) -> DataFrame:
    """Convert timestamps to local time in `user_country` and add calendar columns for the local start.

    `start_day` is the date and `start_date` is the day of the month.
    """
    offset = utc_offset_hours(F.col("user_country"))
    start = F.col("start_at")
    return (
        events.withColumns(
            {"offset_hours": offset, "updated_at_utc": F.col("updated_at")}
        )
        .withColumns(
            {
                name: F.col(name) + hours_interval(F.col("offset_hours"))
                for name in TIME_COLUMNS
            }
        )
        .withColumns(
            {
                "week_day": iso_weekday(start),
                "start_day": start.cast("date"),
                "start_date": F.dayofmonth(start),
                "start_month": F.month(start),
                "start_year": F.year(start),
                "start_hour": F.hour(start),
            }
        )
    )


def with_euro_price(events: DataFrame) -> DataFrame:
    """Add `exchange_rate` and `price_eur`. The price is set to null on events without a reason."""
    return events.withColumns(
        {
            "price": F.when(has_reason(), F.col("price")),
            "exchange_rate": exchange_rate(F.col("user_country")),
        }
    ).withColumn("price_eur", to_euros(F.col("price"), F.col("exchange_rate")))


def with_route_coordinates(events: DataFrame) -> DataFrame:
    """Add the route's start and end coordinates."""
    return (
        events.withColumn("_points", route_points(F.col("stops")))
        .withColumns(
            {name: F.get("_points", i) for i, name in enumerate(ROUTE_COLUMNS)}
        )
        .drop("_points")
    )


def build_fact(
    reduced_events: Timeline | DataFrame, dimensions: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Build one fact row per reduced event, with null attributes for an unmatched user, driver or car.

    Users are joined as of the UTC start time. Drivers and cars are joined as of the local start
    time, which is compared with their UTC validity intervals without conversion. Durations are
    populated on every event with a non-null reason, even a blank one.

    Spark cannot prune an unused interval join from a plan, so a query that needs no driver or car
    attribute should omit that dimension.

    With all three dimensions, `reduced_events` may be persisted staging rows, which are cheap to
    scan twice. Only their IDs and timestamps go through the joins, and the full rows are shuffled
    once, by trip.
    """
    if isinstance(reduced_events, DataFrame):
        enriched_timeline = build_staged_timeline(
            reduced_events, partial(_lookup_dimension_attributes, dimensions)
        )
        return _select_fact_columns(
            with_durations(enriched_timeline), "driver_state", "car_type"
        )
    events = join_dimension_as_of(
        with_durations(reduced_events), USERS, dimensions[USERS], reduced_events.census
    )
    fact = _select_fact_columns(events)
    for entity in (DRIVERS, CARS):
        if entity in dimensions:
            fact = join_dimension_as_of(
                fact, entity, dimensions[entity], reduced_events.census
            )
    return fact


def find_stale_trip_ids(
    fact: DataFrame, entity: Entity, versions: DataFrame
) -> DataFrame:
    """Return the `trip_id` of fact rows whose stored dimension attribute no longer matches `versions`."""
    attribute, _ = DIMENSION_ATTRIBUTES[entity]
    start = F.col("start_at")
    if entity == USERS:
        start -= hours_interval(utc_offset_hours(F.col("user_country")))
    stored = fact.select(
        *TRIPS.model_key,
        entity.model_id,
        start.alias("start_at"),
        F.col(attribute).alias("stored"),
    )
    current = join_dimension_as_of(stored, entity, versions)
    return current.where(~F.col("stored").eqNullSafe(F.col(attribute))).select(
        "trip_id"
    )


def filter_closing_events(fact: DataFrame) -> DataFrame:
    """Return the fact rows that close a trip. A trip can have more than one closing event."""
    return fact.where(F.col("reason").isNotNull())


def filter_priced_events(fact: DataFrame) -> DataFrame:
    """Return the closing rows with a known fare, including zero and negative fares."""
    return filter_closing_events(fact).where(has_price())


def _lookup_dimension_attributes(
    dimensions: Mapping[Entity, DataFrame], events: DataFrame, census: KeyFrequencies
) -> DataFrame:
    """Return each event's key with the attributes looked up from the dimensions."""
    joined = events.select(
        *TRIPS.model_key,
        "start_at",
        *(entity.model_id for entity in DIMENSION_ATTRIBUTES),
    )
    local_start = F.col("start_at") + hours_interval(
        utc_offset_hours(F.col("user_country"))
    )
    joined = join_dimension_as_of(joined, USERS, dimensions[USERS], census)
    joined = joined.withColumn("start_at", local_start)
    for entity in (DRIVERS, CARS):
        joined = join_dimension_as_of(joined, entity, dimensions[entity], census)
    return joined.select(
        *TRIPS.model_key, *(name for name, _ in DIMENSION_ATTRIBUTES.values())
    )


def _select_fact_columns(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the fact columns up to `user_country`, followed by `extra_columns`.

    `events` must already have `user_country` and the duration columns.
    """
    reason_is_not_null = F.col("reason").isNotNull()
    return with_route_coordinates(with_euro_price(with_local_time(events))).select(
        "trip_id",
        *TIME_COLUMNS,
        *CALENDAR_COLUMNS,
        "driver_id",
        "car_id",
        "user_id",
        closing_reason().alias("reason"),
        *ROUTE_COLUMNS,
        *[
            F.when(reason_is_not_null, F.col(name)).alias(name)
            for name in DURATION_COLUMNS
        ],
        *PRICE_COLUMNS,
        "user_country",
        *extra_columns,
    )
