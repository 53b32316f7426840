"""Load audits: merge statistics for the raw tables and key constraint checks."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.concurrency import run_concurrently
from farehouse.entities import Entity
from farehouse.operators.constraints import check_key
from farehouse.operators.frames import create_summary_frame
from farehouse.operators.joins import skew_join_condition
from farehouse.plans.warehouse import Warehouse


def audit_merge(entity: Entity, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a one-row summary of merging `incoming` into `existing`, without loading anything.

    Each record is inserted, ignored because its key already exists, or ignored as a duplicate
    within the load. An insert is late if a newer record with the same id is already stored.
    """
    key_columns = [F.col(entity.raw_id).alias("id"), "updated_at"]
    existing_keys = existing.select(*key_columns).dropna()
    latest_per_id = existing_keys.groupBy(F.col("id").alias("stored_id")).agg(
        F.max("updated_at").alias("newest_at")
    )
    incoming_keys = (
        incoming.select(*key_columns)
        .join(
            latest_per_id, skew_join_condition(F.col("id"), F.col("stored_id")), "left"
        )
        .selectExpr(
            "id", "updated_at", "true AS is_line", "updated_at < newest_at AS is_late"
        )
    )
    key_stats = (
        incoming_keys.unionByName(existing_keys, allowMissingColumns=True)
        .groupBy("id", "updated_at")
        .agg(
            F.count("is_line").alias("lines"),
            F.bool_or(F.isnull("is_line")).alias("is_stored"),
            F.bool_or("is_late").alias("is_late"),
        )
    )

    def count_lines_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("lines"))), F.lit(0))

    is_stored = F.col("is_stored")
    inserted_count = F.count_if(~is_stored)
    return key_stats.agg(
        F.lit(entity.name).alias("entity"),
        F.count_if(is_stored).alias("rows_before"),
        count_lines_where(F.lit(True)).alias("accepted"),
        inserted_count.alias("inserted"),
        count_lines_where(is_stored).alias("ignored_stored"),
        (count_lines_where(~is_stored) - inserted_count).alias("ignored_repeated"),
        F.count_if(~is_stored & F.col("is_late")).alias("late_inserted"),
        F.count("*").alias("rows_after"),
    )


def build_key_report(
    warehouse: Warehouse, received: Mapping[Entity, DataFrame]
) -> DataFrame:
    """Report whether the key of each received, staging and core table is non-null and unique.

    Received tables may fail the check, since they are only cleaned during the load.
    """
    checks = {}
    for entity, records in received.items():
        checks["source", entity.received_table] = partial(
            check_key, records, entity.raw_key
        )
        model_tables = {
            ("staging", entity.staging_table): warehouse.staging(entity),
            ("core", entity.core_table): warehouse.core(entity),
        }
        for table_id, table in model_tables.items():
            checks[table_id] = partial(
                check_key, table.read(), entity.model_key, likely_unique=True
            )
    results = run_concurrently(warehouse.spark, checks.values())
    return create_summary_frame(
        warehouse.spark,
        [
            (*table_id, *result, result.passed)
            for table_id, result in zip(checks, results)
        ],
        "layer string, name string, row_count bigint, null_ids bigint, null_times bigint, "
        "repeated_keys bigint, passed boolean",
    )


def compare_inventories(before: DataFrame, after: DataFrame) -> DataFrame:
    """Join two `Warehouse.inventory` results to compare their row counts."""
    return before.withColumnRenamed("row_count", "rows_before").join(
        after.withColumnRenamed("row_count", "rows_after"), ["layer", "name"]
    )
