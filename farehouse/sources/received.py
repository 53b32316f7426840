"""Readers for a folder of Parquet tables holding source data as raw lines or typed records."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.entities import ENTITIES, Entity
from farehouse.storage.filesystem import estimate_input_bytes

LINE_SCHEMA = "delivery bigint, file_name string, line_number bigint, line_text string"
RECEIPT_SCHEMA = (
    "receipt_id bigint, entity string, record_id string, updated_at timestamp_ntz, "
    "received_at timestamp_ntz"
)

_SPLIT_BYTES = 32 << 20


def read_received(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Read an entity's typed records, including duplicates and records with missing keys.

    The `load_seq` column gives the arrival order.
    """
    path = f"{folder}/{entity.received_table}.parquet"
    return spark.read.schema(entity.received_schema).parquet(path)


def read_all_received(spark: SparkSession, folder: str) -> dict[Entity, DataFrame]:
    """Read the typed records of every entity."""
    return {entity: read_received(spark, folder, entity) for entity in ENTITIES}


def read_arrival_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the arrival log, which has one row for each time a typed record was received."""
    return spark.read.schema(RECEIPT_SCHEMA).parquet(f"{folder}/arrival_log.parquet")


def read_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of export files, with one row per line.

    Text compresses so well that a few row groups can take minutes to parse. A small archive is
    therefore repartitioned across all cores, unless it already has at least one file per core.
    """
    lines = spark.read.schema(LINE_SCHEMA).parquet(f"{folder}/export_lines.parquet")
    cores = spark.sparkContext.defaultParallelism
    needs_repartition = (
        estimate_input_bytes(lines) < cores * _SPLIT_BYTES
        and len(lines.inputFiles()) < cores
    )
    return lines.repartition(cores) if needs_repartition else lines
