"""Helpers for building and combining DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. With `fill_missing`, missing columns are set to null."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def create_summary_frame(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small run summary DataFrame. Unlike `createDataFrame`, starts no Python workers."""
    structs = [F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def select_with_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Select columns so they are evaluated once even when filtered on. See `with_columns_once`."""
    return df.select(F.inline(F.array(F.struct(*columns))))


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that they are evaluated once per row.

    Predicate pushdown normally copies a derived column's whole expression into the filter, but
    filters are not pushed through a generator. Each call also becomes a separate method in the
    generated code, which keeps it small enough for the JVM to compile.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.select("*", F.inline(F.array(values)))
