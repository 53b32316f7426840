"""Trip status updates: significant event filtering, trip durations and driver assignments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.entities import TRIPS
from farehouse.functions.stops import stop_count
from farehouse.functions.times import MINUTES_TYPE, minutes_between
from farehouse.functions.trips import has_price, has_reason, is_unassigned
from farehouse.models.records import build_model_timeline, build_record_timeline
from farehouse.operators.timeline import (
    Lookup,
    Timeline,
    lead,
    lag,
    row_count,
    row_index,
    total,
)

STAGED_COLUMNS = (
    "trip_id",
    "user_id",
    "reason",
    "driver_id",
    "car_id",
    "stops",
    "price",
    "created_at",
    "updated_at",
    "start_at",
)
DURATION_COLUMNS = (
    "trip_duration_minutes",
    "effective_trip_duration_minutes",
    "waiting_time_minutes",
)


def reduce_events(records: DataFrame, needs_stops: bool = False) -> Timeline:
    """Keep the updates that open a trip, change its driver or car, or close it.

    An update that follows one with a null driver is also kept. The closing update is the earliest
    with a reason and a price, falling back to the earliest with a reason. Updates without exactly
    two stops are included when applying these rules and are only filtered out at the end.

    Stops are counted before the shuffle so that queries without routes can prune the column. With
    `needs_stops` the column is shuffled anyway, so stops are counted only for the retained rows.
    """
    if needs_stops:
        return _with_trip_context(records).where(
            _is_significant_event() & _has_two_stops()
        )
    flagged_df = records.withColumn("_two_stops", _has_two_stops())
    return _with_trip_context(flagged_df).where(
        _is_significant_event() & F.col("_two_stops")
    )


def stage_trips(records: DataFrame) -> DataFrame:
    """Build the staging table from the updates retained by `reduce_events`, values unchanged."""
    return reduce_events(records, needs_stops=True).rows.select(*STAGED_COLUMNS)


def build_staged_timeline(
    staged_df: DataFrame, lookup: Lookup | None = None
) -> Timeline:
    """Rebuild the `reduce_events` timeline from stored staging rows, plus any `lookup` columns."""
    return build_model_timeline(staged_df, TRIPS, lookup=lookup)


def with_durations(timeline: Timeline) -> DataFrame:
    """Add the trip's total, effective and waiting minutes to each retained event.

    The total runs from order creation to the last retained event. The interval between the last two
    events is treated as the ride, and the remainder as waiting time.
    """
    updated_at = F.col("updated_at")
    ordered_at = F.col("_ordered_at")
    last_at = F.col("_last_at")
    events_df = (
        timeline.settled()
        .annotate(
            _ordered_at=total(F.min, "created_at"),
            _last_at=total(F.max, updated_at),
            kept_events=row_count(),
        )
        .annotate(
            _last_but_one_at=total(F.max, F.when(updated_at < last_at, updated_at))
        )
        .rows
    )
    boarded_at = F.coalesce("_last_but_one_at", ordered_at)
    wait_time = F.greatest(
        minutes_between(ordered_at, boarded_at), F.lit(0).cast(MINUTES_TYPE)
    )
    return events_df.withColumns(
        {
            "is_last_event": updated_at == last_at,
            "trip_duration_minutes": minutes_between(ordered_at, last_at),
            "effective_trip_duration_minutes": minutes_between(boarded_at, last_at),
            "waiting_time_minutes": wait_time,
        }
    )


def summarize_durations(timeline: Timeline) -> DataFrame:
    """Return one row per trip with its retained event count and its three durations."""
    last_events_df = with_durations(timeline).where("is_last_event")
    return last_events_df.select("trip_id", "kept_events", *DURATION_COLUMNS)


def build_assignment_intervals(records: DataFrame) -> DataFrame:
    """Return one row per run of consecutive trip updates with the same driver, or no driver."""
    assignment = F.struct("driver_id")
    intervals_df = (
        build_record_timeline(records, TRIPS)
        .annotate(
            holder_before=lag(assignment), position=row_index(), trip_events=row_count()
        )
        .where(~F.col("holder_before").eqNullSafe(assignment))
        .annotate(
            spells_before=row_index(),
            ended_at=lead("updated_at"),
            next_position=lead("position"),
        )
        .rows
    )
    return intervals_df.select(
        "trip_id",
        (F.col("spells_before") + 1).cast("int").alias("spell_number"),
        "driver_id",
        is_unassigned(F.col("driver_id")).alias("unassigned"),
        F.col("updated_at").alias("began_at"),
        "ended_at",
        (F.coalesce("next_position", "trip_events") - F.col("position")).alias(
            "num_events"
        ),
    )


def reconcile_trips(received_df: DataFrame) -> DataFrame:
    """Return each received trip's row count after each revenue pipeline stage, and its `outcome`.

    Rows with a null id are grouped as one trip. A trip is excluded from revenue if it has a missing
    key, never ended, was never priced, or its closing row was dropped for not having two stops.
    """
    is_staged = _is_significant_event() & F.col("_two_stops")
    is_billed = has_reason() & has_price()
    stage_filters = {
        "raw_rows": F.lit(True),
        "reduced_rows": _is_significant_event(),
        "staged_rows": is_staged,
        "revenue_rows": is_staged & is_billed,
        "ended_rows": has_reason(),
        "billed_rows": is_billed,
    }
    counts = [
        F.count_if(condition).alias(name) for name, condition in stage_filters.items()
    ]
    flagged_df = received_df.withColumn("_two_stops", _has_two_stops())
    stage_counts_df = (
        _with_trip_context(flagged_df).rows.groupBy("trip_id").agg(*counts)
    )
    outcome = (
        F.when(F.col("revenue_rows") > 1, "counted_repeatedly")
        .when(F.col("revenue_rows") == 1, "counted")
        .when(F.col("raw_rows") == 0, "missing_key")
        .when(F.col("ended_rows") == 0, "never_ended")
        .when(F.col("billed_rows") == 0, "never_priced")
        .otherwise("bad_stops")
    )
    return (
        received_df.groupBy(F.col("id").alias("trip_id"))
        .agg(F.count("*").alias("received_rows"))
        .join(stage_counts_df, "trip_id", "left")
        .fillna(0, list(stage_filters))
        .withColumn("outcome", outcome)
        .drop("ended_rows", "billed_rows")
    )


def _with_trip_context(records: DataFrame) -> Timeline:
    """Add the per-trip window columns required by `_is_significant_event`."""
    updated_at = F.col("updated_at")
    return build_record_timeline(records, TRIPS).annotate(
        _assigned_before=lag(F.struct("driver_id", "car_id")),
        _ended_at=total(F.min, F.when(has_reason(), updated_at)),
        _billed_at=total(F.min, F.when(has_reason() & has_price(), updated_at)),
    )


def _has_two_stops() -> Column:
    return stop_count(F.col("stops")) == 2


def _is_significant_event() -> Column:
    prev = F.col("_assigned_before")
    is_reassignment = prev["driver_id"].isNull() | ~prev.eqNullSafe(
        F.struct("driver_id", "car_id")
    )
    return is_reassignment | (
        F.col("updated_at") == F.coalesce("_billed_at", "_ended_at")
    )
