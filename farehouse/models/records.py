"""The first step of every model: order an entity's records by time within each ID."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from farehouse.entities import DIMENSIONS, TRIPS, Entity
from farehouse.operators.shuffles import estimate_task_count
from farehouse.operators.timeline import Lookup, Timeline

_FOREIGN_KEYS = {"driver": "driver_id", "car": "car_id"}


def build_record_timeline(records: DataFrame, entity: Entity) -> Timeline:
    """Build a timeline with one record per ID and `updated_at`, using the models' ID column names.

    Accepts a raw table, whose keys are already unique, or received records with a `load_seq`.
    Records with a null key are dropped, and received records are deduplicated by earliest arrival.
    """
    tiebreakers = ["load_seq"] if "load_seq" in records.columns else []
    id_column, time_column = (records[column] for column in entity.raw_key)
    valid_records = records.where(id_column.isNotNull() & time_column.isNotNull())
    renamed = valid_records.withColumnsRenamed(
        {entity.raw_id: entity.model_id, **_FOREIGN_KEYS}
    )
    return build_model_timeline(renamed, entity, tiebreakers)


def build_model_timeline(
    df: DataFrame,
    entity: Entity,
    tiebreakers: Sequence[str] = (),
    lookup: Lookup | None = None,
) -> Timeline:
    """Build a timeline by model ID. For trips, skew detection also counts user, driver and car join keys."""
    join_keys = [dimension.model_id for dimension in DIMENSIONS if entity == TRIPS]
    num_tasks = estimate_task_count(df)
    return Timeline.of(
        df, [entity.model_id], ["updated_at"], tiebreakers, join_keys, num_tasks, lookup
    )
