"""Profiles of size, missing values, key quality and referential integrity for the four entities."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.entities import CARS, DRIVERS, TRIPS, USERS, Entity, Field, FieldType
from farehouse.functions.decimals import percentage
from farehouse.operators.frames import union_all

Records = Mapping[Entity, DataFrame]

# The foreign key column in a trip record for each dimension.
_TRIP_FOREIGN_KEYS = {DRIVERS: "driver", CARS: "car", USERS: "user_id"}


def quality_summary(tables: Records) -> DataFrame:
    """Return each entity's row, column and missing value counts, and its `created_at` range."""
    return union_all(
        df.agg(
            F.lit(entity.name).alias("table_name"),
            F.count("*").alias("num_rows"),
            F.lit(len(entity.fields)).alias("num_columns"),
            sum(map(_count_missing, entity.fields)).alias("nulls_total"),
            F.min("created_at").alias("date_min"),
            F.max("created_at").alias("date_max"),
        )
        for entity, df in tables.items()
    )


def null_profile(tables: Records) -> DataFrame:
    """Count null or NaN values per entity and column. Empty strings do not count as missing."""
    return union_all(
        df.agg(
            F.lit(entity.name).alias("table_name"),
            *[_count_missing(field).alias(field.column) for field in entity.fields],
        ).unpivot("table_name", entity.columns, "column_name", "null_count")
        for entity, df in tables.items()
    )


def key_quality(tables: Records) -> DataFrame:
    """Count the distinct, null and duplicate ids for each entity.

    Unlike `duplicated_ids`, `rows_beyond_first` treats null as one more distinct id.
    """
    counts = union_all(
        df.agg(
            F.lit(entity.name).alias("table_name"),
            F.lit(entity.raw_id).alias("id_column"),
            F.count("*").alias("total_rows"),
            F.count_distinct(entity.raw_id).alias("distinct_ids"),
            F.count_if(F.isnull(entity.raw_id)).alias("null_ids"),
        )
        for entity, df in tables.items()
    )
    return counts.selectExpr(
        "*",
        "total_rows - distinct_ids - null_ids AS duplicated_ids",
        "total_rows - distinct_ids - least(null_ids, 1) AS rows_beyond_first",
    )


def reference_coverage(tables: Records) -> DataFrame:
    """Report how many drivers, cars and users referenced by trips have a matching record.

    Foreign keys and dimension ids are unioned and aggregated, so trips are read once, with no join.
    """
    dimension_names = [entity.name for entity in _TRIP_FOREIGN_KEYS]
    references = (
        tables[TRIPS]
        .select(*_TRIP_FOREIGN_KEYS.values())
        .toDF(*dimension_names)
        .unpivot([], dimension_names, "dimension", "id")
        .withColumn("in_trips", F.lit(True))
    )
    dimension_ids = [
        tables[entity]
        .select(F.lit(entity.name), entity.raw_id, F.lit(False))
        .toDF(*references.columns)
        for entity in _TRIP_FOREIGN_KEYS
    ]
    referenced_ids = (
        union_all([references, *dimension_ids])
        .where(F.col("id").isNotNull())
        .groupBy("dimension", "id")
        .agg(
            F.bool_or("in_trips").alias("named"),
            F.bool_or(~F.col("in_trips")).alias("recorded"),
        )
        .where("named")
    )

    def build_coverage_counts(name: str) -> Column:
        in_dimension = F.col("dimension") == name
        return F.struct(
            F.lit(name).alias("dimension"),
            F.count_if(in_dimension).alias("distinct_in_trips"),
            F.count_if(in_dimension & F.col("recorded")).alias("with_record"),
        )

    return (
        referenced_ids.agg(
            F.array(*map(build_coverage_counts, dimension_names)).alias("dimensions")
        )
        .select(F.inline("dimensions"))
        .withColumn(
            "pct_with_record",
            percentage(F.col("with_record"), F.col("distinct_in_trips")),
        )
    )


def missing_drivers(trips: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return the driver ids in trips with no driver record, including null, and their count."""
    referenced_ids = trips.select("driver").distinct()
    known_ids = drivers.select(F.col("id").alias("driver")).distinct()
    missing_ids = referenced_ids.join(known_ids, "driver", "anti")
    return missing_ids.withColumn(
        "total_missing", missing_ids.agg(F.count("*")).scalar()
    )


def state_and_locale_counts(drivers: DataFrame, users: DataFrame) -> DataFrame:
    """Count the occurrences of each driver state and user locale, without normalizing them."""
    values = drivers.selectExpr(
        "'driver_state' AS attribute", "state AS value"
    ).unionByName(users.selectExpr("'user_locale' AS attribute", "locale AS value"))
    return values.groupBy("attribute", "value").agg(F.count("*").alias("num_rows"))


def _count_missing(field: Field) -> Column:
    value = F.col(field.column)
    is_nan = F.isnan(value) if field.kind == FieldType.NUMBER else F.lit(False)
    return F.count_if(value.isNull() | is_nan)
