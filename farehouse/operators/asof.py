"""As-of join: match each event to the version of its key that was valid at the event time.

This is an equi-join on the key with an additional range condition. Two things can make it slow:

* A hot key with many events overloads one task. Unless the versions are small enough for Spark to
  broadcast, hot keys are salted, and only their versions are replicated.
* Every event is compared with every version of its key. Long histories are therefore indexed as a
  tree of interval blocks. An event finds its version with one join per level, and is compared with
  at most `FAN_OUT` candidates in each join.

Most new versions change none of the selected columns. On large inputs these adjacent versions are
merged first, so that fewer histories need an index and more version tables can be broadcast.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.operators.joins import SALTS, is_broadcastable, skew_join_condition
from farehouse.operators.shuffles import estimate_task_count
from farehouse.operators.skew import HotKeys, KeyFrequencies
from farehouse.operators.timeline import Timeline, lead, lag, row_count, row_index
from farehouse.storage.filesystem import get_broadcast_threshold, estimate_input_bytes
from farehouse.storage.scratch import materialize

# Histories up to this length are searched with a single join.
SHORT_HISTORY = 256
# The number of versions per leaf block, and of child blocks per parent block.
FAN_OUT = 48
# Below this product of input sizes, detecting skew costs more than the worst-case join.
NEGLIGIBLE_BYTE_PAIRS = (16 << 20) * (1 << 20)

# Salting is cheap, so it starts well before a single key fills a partition.
_SALT_FROM_PARTITION_SHARE = 0.25


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    at: str,
    take: Mapping[str, str],
    spread_by: Sequence[str],
    key_stats: KeyFrequencies | None = None,
) -> DataFrame:
    """Add the `take` columns (output name: `versions_df` column), null where no version is valid.

    A version is valid over [`valid_from`, `valid_to`). A null `valid_to` is open-ended, and a null
    `valid_from` never matches. The versions of a key must not overlap.

    The salt is derived from `spread_by`, columns that distinguish the events of a key. If
    `events_df` is expensive to compute, pass `key_stats` from a cheaper DataFrame with the same
    hot keys.
    """
    is_non_empty = F.col("valid_to").isNull() | (
        F.col("valid_from") < F.col("valid_to")
    )
    intervals_df = versions_df.where(
        F.col("valid_from").isNotNull() & is_non_empty
    ).select(
        F.col(key).alias("_key"),
        F.col("valid_from").alias("_from"),
        F.col("valid_to").alias("_to"),
        *[F.col(source).alias(name) for name, source in take.items()],
    )

    version_bytes, max_versions, hot_keys = estimate_input_bytes(versions_df), 0, None
    broadcast_threshold, can_broadcast = (
        get_broadcast_threshold(versions_df.sparkSession),
        False,
    )
    if version_bytes * estimate_input_bytes(events_df) > NEGLIGIBLE_BYTE_PAIRS:
        intervals_df = materialize(_merge_adjacent_intervals(intervals_df, list(take)))
        max_versions = (
            intervals_df.groupBy(F.xxhash64("_key"))
            .count()
            .agg(F.max("count"))
            .first()[0]
            or 0
        )
        can_broadcast = broadcast_threshold >= 0 and is_broadcastable(intervals_df)
    if version_bytes > broadcast_threshold and not can_broadcast:
        hot_keys = (key_stats or KeyFrequencies(events_df, [[key]])).heavy(
            [key], _SALT_FROM_PARTITION_SHARE
        )

    # Each event starts at the root block (id 0) or, for a hot key, at a salted replica of it
    # (negative id). It stays at the root through any levels where its key has no blocks.
    root_id = F.lit(0).cast("bigint")
    if hot_keys:
        root_id = F.when(
            hot_keys.include(key), -F.pmod(F.xxhash64(*spread_by), SALTS)
        ).otherwise(root_id)
    join_condition = (
        skew_join_condition(F.col(key), F.col("_key"))
        & (F.col("_reached") == F.col("_parent"))
        & (F.col(at) >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col(at) < F.col("_to")))
    )

    def join_level(df: DataFrame, level_df: DataFrame) -> DataFrame:
        candidates_df = (
            _replicate_hot_roots(level_df, hot_keys) if hot_keys else level_df
        )
        joined_df = df.join(
            F.broadcast(candidates_df) if can_broadcast else candidates_df,
            join_condition,
            "left",
        )
        return joined_df.drop("_key", "_from", "_to", "_parent", "_reached")

    *block_levels, version_level = _build_interval_levels(intervals_df, max_versions)
    events_df = events_df.withColumn("_reached", root_id)
    for blocks_df in block_levels:
        block_id = F.coalesce("_block", root_id)
        events_df = (
            join_level(events_df, blocks_df)
            .withColumn("_reached", block_id)
            .drop("_block")
        )
    return join_level(events_df, version_level)


def _merge_adjacent_intervals(
    intervals_df: DataFrame, value_columns: Sequence[str]
) -> DataFrame:
    """Merge each key's contiguous intervals that have equal values in `value_columns`.

    Intervals whose values are all null are dropped, since an unmatched event gets nulls anyway.
    """

    def build_boundary(time_column: str) -> Column:
        return F.struct(F.col(time_column).alias("_at"), *value_columns)

    is_run_start = ~F.col("_before").eqNullSafe(build_boundary("_from"))
    is_run_end = ~F.col("_after").eqNullSafe(build_boundary("_to"))
    populated_df = intervals_df.where(reduce(or_, map(F.isnotnull, value_columns)))
    runs_df = (
        Timeline.of(
            populated_df, ["_key"], ["_from"], tasks=estimate_task_count(intervals_df)
        )
        .annotate(
            _before=lag(build_boundary("_to")), _after=lead(build_boundary("_from"))
        )
        .where(is_run_start | is_run_end)
        .settled()
        .annotate(_last=lead(F.struct("_to")))
        .where(is_run_start)
        .rows
    )
    end_time = F.when(is_run_end, F.col("_to")).otherwise(F.col("_last._to"))
    return runs_df.select("_key", "_from", end_time.alias("_to"), *value_columns)


def _build_interval_levels(
    intervals_df: DataFrame, max_versions: int
) -> list[DataFrame]:
    """Return the index levels, from largest blocks to versions, with each row's `_parent` block."""
    if max_versions <= SHORT_HISTORY:
        return [intervals_df.withColumn("_parent", F.lit(0).cast("bigint"))]

    timeline = Timeline.of(intervals_df, ["_key"], ["_from"])
    numbered_df = materialize(
        timeline.annotate(_number=row_index(), _versions=row_count()).rows
    )

    def get_block_id(block_size: int) -> Column:
        return F.expr(f"_number div {block_size}")

    levels = [
        numbered_df.withColumn("_parent", get_block_id(FAN_OUT)).drop(
            "_number", "_versions"
        )
    ]
    block_size = FAN_OUT
    while block_size < max_versions:
        blocks_df = (
            numbered_df.where(F.col("_versions") > block_size)
            .groupBy(
                "_key",
                get_block_id(block_size * FAN_OUT).alias("_parent"),
                get_block_id(block_size).alias("_block"),
            )
            .agg(F.min("_from").alias("_from"), F.max_by("_to", "_number").alias("_to"))
        )
        levels.insert(0, materialize(blocks_df))
        block_size *= FAN_OUT
    return levels


def _replicate_hot_roots(level_df: DataFrame, hot_keys: HotKeys) -> DataFrame:
    in_hot_root = hot_keys.include("_key") & (F.col("_parent") == 0)
    replica_ids = F.when(in_hot_root, F.sequence(F.lit(1 - SALTS), F.col("_parent")))
    return level_df.withColumn(
        "_parent", F.explode(replica_ids.otherwise(F.array("_parent")))
    )
