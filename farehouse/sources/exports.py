"""Read export files as text and assign line numbers without shuffling the lines.

The exports folder holds one numbered folder per delivery; later deliveries have higher numbers:

    20240226/trip.json
    20240227/trip.json.gz
    delivery=20240228/file_name=trip.json/part-00000.txt

An export is a file or a folder of part files, whose lines are numbered consecutively in file name
order. A single delivery may also be placed directly in the exports folder, as delivery 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.entities import Entity
from farehouse.sources.records import validate_lines, entity_from_file_name
from farehouse.storage.filesystem import Location
from farehouse.storage.scratch import materialize

_SCHEMA = "value string"
# Split lines on LF only; the CR of a CRLF ending is stripped with the other whitespace.
_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_SPLIT_COLUMNS = ["delivery", "file_name", "_part", "_split_start"]


class MissingExportError(FileNotFoundError):
    """Raised when no delivery contains a file for a requested entity."""


def has_exports(spark: SparkSession, folder: str, entity: Entity) -> bool:
    """Return whether any delivery contains a file for the entity."""
    return bool(_list_export_paths(spark, folder, entity))


def read_exports(
    spark: SparkSession,
    folder: str,
    entities: Sequence[Entity],
    require_files: bool = True,
) -> DataFrame:
    """Read and validate all export lines for `entities`. The text is read and parsed only once."""
    paths = []
    for entity in entities:
        entity_paths = _list_export_paths(spark, folder, entity)
        if require_files and not entity_paths:
            raise MissingExportError(
                f"No delivery in {folder} has a {entity.file_name}"
            )
        paths += entity_paths
    lines = _with_scan_position(
        _with_file_metadata(
            spark.read.load(paths, "text", _SCHEMA, **_OPTIONS), folder
        ),
        entities,
    )
    if any(path.endswith(".gz") for path in paths):
        # Gzip is not splittable, so one task decompresses each file. Rebalance to parse in parallel.
        lines = lines.hint("rebalance")
    return _with_line_numbers(validate_lines(lines, entities))


def stream_exports(spark: SparkSession, folder: str, entity: Entity) -> DataFrame:
    """Stream the lines of an entity's files as they land in delivery folders, for `validate_batch`.

    Each micro-batch reads all new files. With a per-trigger limit, Spark would pick files by
    modification time, which may be the wrong order for a backlog or a multi-part export.
    """
    glob = f"{folder}/*/{_name_glob(entity)}"
    return _with_file_metadata(
        spark.readStream.load(glob, "text", _SCHEMA, **_OPTIONS), folder
    )


def validate_batch(batch: DataFrame, entity: Entity) -> DataFrame:
    """Validate and number the lines of one micro-batch from `stream_exports`."""
    return _with_line_numbers(
        validate_lines(_with_scan_position(batch, [entity]), [entity])
    )


def _name_glob(entity: Entity) -> str:
    name = entity.file_name
    return f"{{{name},{name}.gz,{name}.bz2,file_name={name}}}"


def _list_export_paths(spark: SparkSession, folder: str, entity: Entity) -> list[str]:
    root = Location(spark, folder)
    pattern = _name_glob(entity)
    return (root / pattern).matches() + (root / "*" / pattern).matches()


def _with_file_metadata(lines: DataFrame, folder: str) -> DataFrame:
    """Add each line's file path relative to `folder` and the start offset of its input split."""
    root_uri = Location(lines.sparkSession, folder).uri()
    return lines.select(
        F.substr("_metadata.file_path", F.lit(len(root_uri) + 2)).alias("_path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.col("value").alias("line_text"),
    )


def _with_scan_position(lines: DataFrame, entities: Sequence[Entity]) -> DataFrame:
    """Add each line's delivery number, file name, entity and scan position."""
    path = F.col("_path")
    is_top_level = entity_from_file_name(path, entities).isNotNull()
    folder_name = F.substring_index(path, "/", 1)
    delivery_number = F.substring_index(folder_name, "=", -1).try_cast("bigint")
    parse_error = F.raise_error(F.concat(F.lit("Not a delivery number: "), folder_name))
    path_in_delivery = F.regexp_replace(path, "^[^/]*/(file_name=)?", "")
    part_path = F.when(is_top_level, path).otherwise(path_in_delivery)
    return lines.select(
        F.when(is_top_level, 0)
        .otherwise(F.coalesce(delivery_number, parse_error))
        .alias("delivery"),
        F.substring_index(part_path, "/", 1).alias("file_name"),
        part_path.alias("_part"),
        "_split_start",
        F.monotonically_increasing_id().alias("_position"),
        "line_text",
    ).withColumn("entity", entity_from_file_name(F.col("file_name"), entities))


def _with_line_numbers(validated: DataFrame) -> DataFrame:
    """Convert scan positions, which are consecutive only within a split, to line numbers.

    Positions depend on how the scan packs splits into tasks, so they are materialized before the
    lines in each split are counted.
    """
    materialized = materialize(validated)
    running_window = Window.partitionBy("delivery", "file_name").orderBy(
        "_part", "_split_start"
    )
    offsets = (
        materialized.groupBy(*_SPLIT_COLUMNS)
        .agg(F.count("*").alias("lines"), F.max("_position").alias("last_position"))
        .select(
            *_SPLIT_COLUMNS,
            (F.sum("lines").over(running_window) - F.col("last_position")).alias(
                "_shift"
            ),
        )
    )
    return (
        materialized.join(materialize(offsets), _SPLIT_COLUMNS)
        .withColumn("line_number", F.col("_position") + F.col("_shift"))
        .drop("_part", "_split_start", "_position", "_shift")
    )
