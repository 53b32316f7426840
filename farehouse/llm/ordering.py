"""Ranks and running totals within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.storage.scratch import materialize

# `monotonically_increasing_id` stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33


def with_running_total(
    df: DataFrame,
    output_column: str,
    group_column: str,
    order_hash: Column,
    amount: Column,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add `output_column` with the sum of `amount` over the preceding rows in each group.

    Rows are ordered by a 64-bit hash, then by `ties`. The hash's leading bits split each group into
    ranges of roughly equal size. Each range is sorted independently and offset by the total of the
    preceding ranges, so no task processes a whole group and the result does not depend on
    partitioning. Null keys form their own group. `df` is read twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    leading_bits = F.shiftright(order_hash, 64 - num_partitions.bit_length())
    with_ranges = df.withColumns(
        {
            "_range": F.struct(
                F.col(group_column).alias("group"), leading_bits.alias("bits")
            ),
            "_order": order_hash,
            "_amount": amount.cast("long"),
        }
    )
    group_window = Window.partitionBy("_range.group").orderBy("_range.bits")
    range_window = Window.partitionBy("_range").orderBy("_order", *ties)
    totals = with_ranges.groupBy("_range").agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        "_range", _exclusive_running_total(group_window).alias("_start")
    )
    total = F.col("_start") + _exclusive_running_total(range_window)
    return with_ranges.join(offsets, "_range").select(
        *df.columns, total.alias(output_column)
    )


def with_rank(
    df: DataFrame, output_column: str, group_column: str, by: Sequence[str]
) -> DataFrame:
    """Add consecutive 0-based ranks within each group, ordered by a deterministic hash of `by`."""
    return with_running_total(
        df, output_column, group_column, F.xxhash64(*by), F.lit(1), by
    )


def with_sorted_rank(df: DataFrame, output_column: str, sort_key: Column) -> DataFrame:
    """Add a global 0-based rank ordered by `sort_key`, which must have no ties.

    Only the per-partition row counts are shuffled to a single task.
    """
    sorted_df = materialize(
        df.orderBy(sort_key).withColumn("_id", F.monotonically_increasing_id())
    )
    with_ranges = sorted_df.withColumn("_range", F.shiftright("_id", _ROW_INDEX_BITS))
    sizes = with_ranges.groupBy("_range").agg(F.count("*").alias("_amount"))
    offsets = sizes.select(
        "_range", _exclusive_running_total(Window.orderBy("_range")).alias("_start")
    )
    rank = F.col("_start") + F.col("_id") % (1 << _ROW_INDEX_BITS)
    return with_ranges.join(offsets, "_range").select(
        *df.columns, rank.alias(output_column)
    )


def _exclusive_running_total(window) -> Column:
    inclusive_total = F.sum("_amount").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return inclusive_total - F.col("_amount")
