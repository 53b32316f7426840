"""Keep-first deduplication, within a batch and against existing records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.operators.joins import KeySet
from farehouse.operators.shuffles import sort_before_shuffle, estimate_task_count
from farehouse.operators.skew import KeyFrequencies


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key when sorted by `order`.

    Spark also applies the rank limit before the shuffle, so each input partition emits one row per
    key regardless of the number of duplicates.
    """
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def deduplicate_sorted(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    arrival_order: Sequence[str],
) -> DataFrame:
    """Deduplicate on `keys` and `order`, keeping the earliest arrival. Assumes no hot keys.

    The result is partitioned by key and sorted, so windows over it need no shuffle or sort.
    """
    sort_key = F.struct(*order)
    prev_sort_key = F.lag(sort_key).over(
        Window.partitionBy(*keys).orderBy(*order, *arrival_order)
    )
    return (
        df.withColumn("_repeat", sort_key.eqNullSafe(prev_sort_key))
        .where("!_repeat")
        .drop("_repeat")
    )


def deduplicate_records(
    df: DataFrame, key: Sequence[str], arrival_order: Sequence[str]
) -> DataFrame:
    """Keep the earliest arrival per (id, time), clustering the output by id for compression."""
    id_column, time_column = key
    hot_keys = KeyFrequencies(df, [[id_column]]).heavy([id_column])
    regular_df = sort_before_shuffle(
        df.where(~hot_keys.include(id_column)) if hot_keys else df, key
    )
    if num_tasks := estimate_task_count(df):
        regular_df = regular_df.repartition(num_tasks, id_column)
    deduped_df = deduplicate_sorted(
        regular_df, [id_column], [time_column], arrival_order
    )
    if not hot_keys:
        return deduped_df
    return deduped_df.unionByName(
        first_per_key(df.where(hot_keys.include(id_column)), key, arrival_order)
    )


def deduplicate_by_period(
    df: DataFrame, key: Sequence[str], arrival_order: Sequence[str], period: Column
) -> DataFrame:
    """Deduplicate like `deduplicate_records`, but range-partition by period for writing.

    The key must determine `period`, so that the shuffle that partitions the table also co-locates
    duplicates. Hot ids are deduplicated before that shuffle.
    """
    id_column = key[0]
    range_key = ["_period", *key]
    num_tasks = estimate_task_count(df)
    if hot_keys := KeyFrequencies(df, [[id_column]]).heavy([id_column]):
        deduped_hot_df = first_per_key(
            df.where(hot_keys.include(id_column)), key, arrival_order
        )
        df = df.where(~hot_keys.include(id_column)).unionByName(deduped_hot_df)
    period_df = sort_before_shuffle(df, key).withColumn("_period", period)
    partitioned_df = (
        period_df.repartitionByRange(num_tasks, *range_key)
        if num_tasks
        else period_df.repartitionByRange(*range_key)
    )
    return first_per_key(partitioned_df, range_key, arrival_order).drop("_period")


def find_new_records(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: Sequence[str],
    arrival_order: Sequence[str],
) -> DataFrame:
    """Return the earliest arrival for each incoming (id, time) that is not in `existing_df`.

    Only the key columns of `existing_df` are read, and only keys that may match the batch are
    shuffled. They sort as the earliest arrivals, so one shuffle by id removes both existing keys
    and duplicates within the batch.
    """
    existing_keys_df = KeySet.of(incoming_df.select(*key)).candidates(
        existing_df.select(*key).dropna(), *key
    )
    combined_df = incoming_df.withColumn("_offered", F.lit(True)).unionByName(
        existing_keys_df.withColumn("_offered", F.lit(False)), allowMissingColumns=True
    )
    deduped_df = deduplicate_records(combined_df, key, ["_offered", *arrival_order])
    return deduped_df.where("_offered").select(*existing_df.columns)
