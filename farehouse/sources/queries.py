"""Queries over the archived export lines in a folder of received tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.entities import ENTITIES, TRIPS
from farehouse.functions.stops import stop_count
from farehouse.sources import records
from farehouse.sources.quarantine import Quarantine
from farehouse.sources.received import read_export_lines
from farehouse.storage.scratch import create_scratch_folder


def ndjson_load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid, repaired, invalid and blank lines in each export file."""
    return records.load_counts(records.parse_lines(read_export_lines(spark, folder)))


def ndjson_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine lines that cannot be parsed or repaired, then read them back."""
    lines = read_export_lines(spark, folder)
    quarantine = Quarantine(create_scratch_folder(spark))
    invalid_df = records.invalid_lines(records.parse_lines(lines))
    quarantine.store_invalid(quarantine.files_of(lines), invalid_df)
    return quarantine.invalid_lines()


def refused_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine records with unknown fields, invalid values or no key, then read them back."""
    lines = read_export_lines(spark, folder)
    quarantine = Quarantine(create_scratch_folder(spark))
    rejected_df = records.refused_lines(records.validate_files(lines, ENTITIES))
    quarantine.store_refused(quarantine.files_of(lines), rejected_df)
    return quarantine.refused_lines()


def parse_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return accepted trip lines as typed records, with a stop count where `stops` is an array."""
    validated_df = records.validate_files(read_export_lines(spark, folder), [TRIPS])
    trips = records.accepted_records(validated_df, TRIPS).drop("file_name")
    stops = F.col("stops")
    return trips.withColumn(
        "num_stops", F.when(stops.startswith("["), stop_count(stops))
    )
