"""Idempotent steps that populate the warehouse layers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.concurrency import run_concurrently
from farehouse.entities import DIMENSIONS, ENTITIES_BY_NAME, TRIPS, Entity
from farehouse.models.dimensions import (
    build_dimension,
    build_dimension_from_staging,
    stage_versions,
)
from farehouse.models.fact import build_fact
from farehouse.models.trips import reduce_events, stage_trips
from farehouse.operators.constraints import require_key
from farehouse.operators.dedupe import deduplicate_by_period, find_new_records
from farehouse.operators.shuffles import fits_one_task
from farehouse.plans.warehouse import Warehouse
from farehouse.storage.scratch import materialize, scratch_scope
from farehouse.storage.table import MissingTableError, Table

# Each task that builds the fact table writes one file per month. Above this many months, the rows
# are shuffled by month first to avoid small files.
MONTHS_PER_TASK = 8


def append_unseen(
    raw: Table, entity: Entity, records: DataFrame, arrival: Sequence[str]
) -> None:
    """Insert the first record, in `arrival` order, for each key not already in the raw table."""
    if raw.exists():
        raw.append(materialize(find_new_raw_records(raw, entity, records, arrival)))
    else:
        keyed_records = records.dropna(subset=entity.raw_key)
        (period,) = map(F.expr, raw.partition_by.values())
        deduplicated = deduplicate_by_period(
            keyed_records, entity.raw_key, arrival, period
        )
        raw.replace(deduplicated.select(*entity.columns), rebalance=False)


def find_new_raw_records(
    raw: Table, entity: Entity, records: DataFrame, arrival: Sequence[str]
) -> DataFrame:
    """Return the records a load would insert, reading only the raw partitions they fall in."""
    keyed_records = records.dropna(subset=entity.raw_key)
    return find_new_records(
        keyed_records,
        raw.read(raw.partitions_of(keyed_records)),
        entity.raw_key,
        arrival,
    )


def seed_raw(warehouse: Warehouse, received: Mapping[Entity, DataFrame]) -> None:
    """Seed the raw layer with typed records that have a `load_seq`, e.g. from a legacy system."""
    warehouse.create_layers()
    run_concurrently(
        warehouse.spark,
        [
            partial(append_unseen, warehouse.raw(entity), entity, records, ["load_seq"])
            for entity, records in received.items()
        ],
    )


def require_dimensions(warehouse: Warehouse, entities: Sequence[Entity]) -> None:
    """Raise if `entities` includes trips and a dimension is neither included nor already stored."""
    missing = [
        d for d in DIMENSIONS if d not in entities and not warehouse.core(d).exists()
    ]
    if TRIPS in entities and missing:
        table_names = ", ".join(entity.core_table for entity in missing)
        raise MissingTableError(
            f"{TRIPS.core_table} needs {table_names}; load those entities first"
        )


def rebuild(warehouse: Warehouse, entities: Sequence[Entity]) -> None:
    """Rebuild the staging and core tables of `entities` from their full raw history.

    If a table fails its key check, `KeyViolationError` is raised and its previous version is kept.
    """
    require_dimensions(warehouse, entities)

    def rebuild_without_fact(entity: Entity) -> None:
        rebuild_staging(warehouse, entity)
        if entity != TRIPS:
            rebuild_core(warehouse, entity)

    run_concurrently(
        warehouse.spark, [partial(rebuild_without_fact, entity) for entity in entities]
    )
    if TRIPS in entities:
        rebuild_core(warehouse, TRIPS)


def rebuild_layer(warehouse: Warehouse, layer: str, entity_name: str) -> None:
    """Rebuild one entity's staging or core table from its upstream tables, even if stale."""
    steps = {"staging": rebuild_staging, "core": rebuild_core}
    entities = ENTITIES_BY_NAME
    for kind, name, choices in (
        ("layer", layer, steps),
        ("entity", entity_name, entities),
    ):
        if name not in choices:
            raise ValueError(
                f"Unknown {kind} {name!r}; choose from {', '.join(choices)}"
            )
    with scratch_scope(warehouse.spark):
        steps[layer](warehouse, entities[entity_name])


def rebuild_staging(warehouse: Warehouse, entity: Entity) -> None:
    """Rebuild one staging table from its raw table."""
    raw_df = warehouse.raw(entity).read()
    staging_df = (
        stage_trips(raw_df) if entity == TRIPS else stage_versions(raw_df, entity)
    )
    _replace_with_key_check(warehouse.staging(entity), staging_df, entity)


def rebuild_core(warehouse: Warehouse, entity: Entity) -> None:
    """Rebuild one core table from staging. The fact table also reads the stored dimensions."""
    staging_df = warehouse.staging(entity).read()
    if entity == TRIPS:
        core_df = build_fact(staging_df, warehouse.dimensions())
        rebalance = _would_fragment_fact(staging_df)
    else:
        # A dimension is partitioned like its staging table, so its rows are already well clustered.
        core_df = build_dimension_from_staging(staging_df, entity)
        rebalance = fits_one_task(staging_df)
    _replace_with_key_check(warehouse.core(entity), core_df, entity, rebalance)


def rebuild_star_schema(
    warehouse: Warehouse, received: Mapping[Entity, DataFrame]
) -> None:
    """Rebuild the core layer for reporting from typed records, bypassing raw and staging."""

    def write_dimension(entity: Entity) -> None:
        _replace_with_key_check(
            warehouse.core(entity), build_dimension(received[entity], entity), entity
        )

    run_concurrently(
        warehouse.spark, [partial(write_dimension, entity) for entity in DIMENSIONS]
    )
    fact_df = build_fact(
        reduce_events(received[TRIPS], needs_stops=True), warehouse.dimensions()
    )
    _replace_with_key_check(
        warehouse.core(TRIPS), fact_df, TRIPS, _would_fragment_fact(received[TRIPS])
    )


def _would_fragment_fact(events: DataFrame) -> bool:
    """Return whether writing the fact table without a rebalance would produce small files."""
    months = events.select(F.year("start_at"), F.month("start_at")).distinct()
    return fits_one_task(events) or months.count() > MONTHS_PER_TASK


def _replace_with_key_check(
    table: Table, df: DataFrame, entity: Entity, rebalance: bool = True
) -> None:
    audit = partial(require_key, key=entity.model_key, table_name=table.name)
    table.replace(df, audit=audit, rebalance=rebalance)
