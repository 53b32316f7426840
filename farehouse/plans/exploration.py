"""Profile new exports before loading them. Nothing is merged, so counts include duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.concurrency import run_concurrently
from farehouse.entities import DRIVERS, ENTITIES, TRIPS, USERS
from farehouse.plans.reporting import write_tables
from farehouse.profiling import tables, trips
from farehouse.sources.exports import read_exports
from farehouse.sources.quarantine import Quarantine
from farehouse.sources.records import LINE_ORDER, accepted_records_with_nulls
from farehouse.storage.filesystem import Location
from farehouse.storage.scratch import scratch_scope


def explore(spark: SparkSession, exports_path: str, output_path: str) -> DataFrame:
    """Quarantine bad lines and write profiles of the accepted records under `output_path`.

    Returns the `overview` table, with one row per entity. An entity without files has counts of 0.
    """
    output_dir = Location(spark, output_path)
    with scratch_scope(spark):
        validated = read_exports(spark, exports_path, ENTITIES, require_files=False)
        run_concurrently(
            spark,
            [
                lambda: Quarantine(output_dir / "quarantine").store(validated),
                lambda: write_tables(
                    output_dir, output_dir.identifier(), _build_profiles(validated)
                ),
            ],
        )
    return spark.table(f"{output_dir.identifier()}.overview")


def _build_profiles(validated: DataFrame) -> dict[str, DataFrame]:
    records = {
        entity: accepted_records_with_nulls(validated, entity) for entity in ENTITIES
    }
    events = records[TRIPS]
    drivers = records[DRIVERS]
    users = records[USERS]
    return {
        "overview": _build_overview(validated, records),
        "key_quality": tables.key_quality(records),
        "null_profile": tables.null_profile(records),
        "reference_coverage": tables.reference_coverage(records),
        "missing_drivers": tables.missing_drivers(events, drivers),
        "state_and_locale_counts": tables.state_and_locale_counts(drivers, users),
        "price_coverage": trips.price_coverage(events),
        "unpriced_reasons": trips.unpriced_reasons(events),
        "stop_count_distribution": trips.stop_count_distribution(events, LINE_ORDER),
    }


def _build_overview(validated: DataFrame, records: tables.Records) -> DataFrame:
    quarantine_counts = validated.groupBy(F.col("entity").alias("table_name")).agg(
        F.count_if(F.col("status") == "invalid").alias("invalid_lines"),
        F.count("cause").alias("refused_lines"),
    )
    return (
        tables.quality_summary(records)
        .join(tables.key_quality(records), "table_name")
        .join(quarantine_counts, "table_name", "left")
        .fillna(0, ["invalid_lines", "refused_lines"])
        .select(
            "table_name",
            "invalid_lines",
            "refused_lines",
            "num_rows",
            "distinct_ids",
            "nulls_total",
            "date_min",
            "date_max",
        )
    )
