"""Dry runs of the jobs. Each reads a folder of received tables and uses an isolated warehouse."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.analytics.queries import TENURE_AS_OF
from farehouse.concurrency import run_concurrently
from farehouse.entities import ENTITIES, TRIPS, USERS, Entity
from farehouse.operators.frames import union_all
from farehouse.plans import audits, layers
from farehouse.plans.warehouse import LAYERS, Warehouse, create_scratch_warehouse
from farehouse.sources.received import (
    read_all_received,
    read_export_lines,
    read_received,
)
from farehouse.sources.records import LINE_ORDER, accepted_records, validate_files
from farehouse.storage.scratch import materialize

_SINGLE_REBUILDS = (
    ("staging", "trips"),
    ("staging", "users"),
    ("staging", "cars"),
    ("core", "users"),
    ("core", "drivers"),
    ("core", "trips"),
)
_REVENUE_AND_FACT_ROWS_SQL = """
    SELECT '{moment}' AS moment, revenue.*, fact_rows
    FROM {prefix}analytics.revenue_by_country AS revenue
    JOIN (
        SELECT user_country, count(*) AS fact_rows
        FROM {prefix}core.fact_trips GROUP BY user_country
    ) AS fact ON revenue.user_country <=> fact.user_country
"""


def fact_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trip fact table after writing it and validating its key."""
    return _build_star_warehouse(spark, folder).core(TRIPS).read()


def raw_trips_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw trip table after merging in the export lines; `inserted` flags new rows."""
    warehouse = create_scratch_warehouse(spark)
    layers.seed_raw(warehouse, {TRIPS: read_received(spark, folder, TRIPS)})
    raw = warehouse.raw(TRIPS)
    incoming = _offered(spark, folder, TRIPS)[TRIPS]
    seed_files = raw.file_names()
    layers.append_unseen(raw, TRIPS, incoming, LINE_ORDER)
    # The merge only appends files, so inserted rows can be identified by file name.
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    return raw.read().withColumn(
        "inserted", file_name.isin(sorted(raw.file_names() - seed_files))
    )


def raw_merge_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, already stored, duplicate and late export records for each entity."""
    existing = read_all_received(spark, folder)
    incoming = _offered(spark, folder, *ENTITIES)
    return union_all(audits.audit_merge(e, existing[e], incoming[e]) for e in ENTITIES)


def _build_star_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark, TENURE_AS_OF)
    layers.rebuild_star_schema(warehouse, read_all_received(spark, folder))
    return warehouse


def _offered(
    spark: SparkSession, folder: str, *entities: Entity
) -> dict[Entity, DataFrame]:
    validated = materialize(validate_files(read_export_lines(spark, folder), entities))
    return {entity: accepted_records(validated, entity) for entity in entities}
