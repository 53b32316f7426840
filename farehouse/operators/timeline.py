"""Skew-tolerant window functions that avoid processing a hot key in a single task.

Regular keys use a standard window: one shuffle and one sort, shared by all measures. The rows of a
hot key are range-partitioned into slices instead. The same window is applied to each slice, and
values needed from other slices are joined in from a carry table with one row per slice.

    Timeline.of(events, keys=["trip_id"], order=["updated_at"]).annotate(
        previous_at=lag("updated_at"), last_at=total(F.max, "updated_at")
    ).rows
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from farehouse.operators.dedupe import first_per_key, deduplicate_sorted
from farehouse.operators.skew import KeyFrequencies
from farehouse.storage.scratch import materialize

# A carry table has at most one row per range plus one per hot key. Both counts are capped
# regardless of input size, so it is safe to broadcast.
MAX_RANGES = 20_000

# A slice is a fraction of a task's capacity, because a shuffle may assign several to one task.
_SLICES_PER_TASK = 4
_SLICE = "_slice"

# Maps a DataFrame and its key frequencies to one row per input row: key, order and new columns.
Lookup = Callable[[DataFrame, KeyFrequencies], DataFrame]


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be evaluated slice by slice.

    `over` is applied to `value` within each slice, and then across slices to each slice's `summary`
    aggregate. `merge` combines the two results.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summary: Callable[[Column | str, Column], Column]
    merge: Callable[[Column, Column], Column]


def lag(value: Column | str) -> WindowMeasure:
    """Return the previous row's value, null for the first row. Wrap nullable values in a struct."""
    return WindowMeasure(
        value, lambda v, window: F.lag(v).over(window), F.max_by, F.coalesce
    )


def lead(value: Column | str) -> WindowMeasure:
    """Return the next row's value, null for the last row. Wrap nullable values in a struct."""
    return WindowMeasure(
        value, lambda v, window: F.lead(v).over(window), F.min_by, F.coalesce
    )


def total(
    aggregate: Callable[[Column | str], Column], value: Column | str
) -> WindowMeasure:
    """Aggregate `value` over all rows of the key with `F.min`, `F.max` or `F.sum`."""
    frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        value,
        over=lambda v, window: aggregate(v).over(window.rowsBetween(*frame)),
        summary=lambda v, order: aggregate(v),
        merge=lambda local, carry: carry,
    )


def sum_before(value: Column | str) -> WindowMeasure:
    """Return the sum of `value` over the key's preceding rows, 0 for the first row."""
    frame = (Window.unboundedPreceding, -1)
    return WindowMeasure(
        value,
        over=lambda v, window: F.coalesce(
            F.sum(v).over(window.rowsBetween(*frame)), F.lit(0)
        ),
        summary=lambda v, order: F.sum(v),
        merge=lambda local, carry: local + carry,
    )


def min_before(value: Column | str) -> WindowMeasure:
    """Return the minimum of `value` over the key's preceding rows, null for the first row."""
    frame = (Window.unboundedPreceding, -1)
    return WindowMeasure(
        value,
        over=lambda v, window: F.min(v).over(window.rowsBetween(*frame)),
        summary=lambda v, order: F.min(v),
        merge=F.least,
    )


def row_index() -> WindowMeasure:
    """Return the row's zero-based position within its key."""
    return sum_before(F.lit(1))


def row_count() -> WindowMeasure:
    """Return the number of rows for the key."""
    return total(F.sum, F.lit(1))


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. `order` is unique within a key and sorts nulls first.

    `census` holds the key frequencies of the original input.
    """

    census: KeyFrequencies
    keys: Sequence[str]
    order: Sequence[str]
    ordinary: DataFrame
    sliced: DataFrame | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        arrival: Sequence[str] = (),
        join_keys: Sequence[str] = (),
        tasks: int | None = None,
        lookup: Lookup | None = None,
    ) -> Timeline:
        """Build a timeline with hot keys sliced. Detecting them takes a pass over the key columns.

        With `arrival`, rows are deduplicated on key and order, keeping the earliest arrival.
        `join_keys` are columns whose frequencies are counted in the same pass for later joins.
        Regular keys are repartitioned into `tasks` partitions; by default Spark picks the number.

        A `lookup` enriches stored, duplicate-free rows. Its joins shuffle only the columns they
        need, and the result is merged with the full rows in the shuffle the windows already need.
        """
        key_stats = KeyFrequencies(df, [keys, *([key] for key in join_keys)])
        lookup_df = lookup(df, key_stats) if lookup else None
        hot_keys = key_stats.heavy(keys)
        regular_df = df
        sliced_df = None
        if hot_keys:
            regular_df = df.where(~hot_keys.include(*keys))
            hot_df = df.where(hot_keys.include(*keys))
            if arrival:
                hot_df = first_per_key(hot_df, [*keys, *order], arrival)
            if lookup:
                hot_df = hot_df.join(
                    lookup_df.where(hot_keys.include(*keys)), [*keys, *order], "left"
                )
                lookup_df = lookup_df.where(~hot_keys.include(*keys))
            num_ranges = min(math.ceil(hot_keys.tasks * _SLICES_PER_TASK), MAX_RANGES)
            partitioned_df = hot_df.repartitionByRange(num_ranges, *keys, *order)
            # Range bounds can change between evaluations, so materialize the slices.
            sliced_df = materialize(
                partitioned_df.withColumn(_SLICE, F.spark_partition_id())
            )
        if lookup:
            regular_df = _attach_lookup_columns(
                regular_df, lookup_df, keys, order, tasks
            )
        elif tasks:
            regular_df = regular_df.repartition(tasks, *keys)
        if arrival:
            regular_df = deduplicate_sorted(regular_df, keys, order, arrival)
        return cls(key_stats, keys, order, regular_df, sliced_df)

    @property
    def rows(self) -> DataFrame:
        if self.sliced is None:
            return self.ordinary
        return self.ordinary.unionByName(self.sliced.drop(_SLICE))

    def where(self, condition: Column) -> Timeline:
        """Filter rows. Later measures see only the remaining rows and need no extra shuffle."""
        sliced_df = None if self.sliced is None else self.sliced.where(condition)
        return replace(self, ordinary=self.ordinary.where(condition), sliced=sliced_df)

    def settled(self) -> Timeline:
        """Materialize the sliced rows so that later measures do not recompute them."""
        return (
            self
            if self.sliced is None
            else replace(self, sliced=materialize(self.sliced))
        )

    def annotate(self, **measures: WindowMeasure) -> Timeline:
        """Add one column per measure."""
        window = Window.partitionBy(*self.keys).orderBy(*self.order)
        columns = {
            name: measure.over(measure.value, window)
            for name, measure in measures.items()
        }
        sliced_df = (
            None
            if self.sliced is None
            else self._annotate_slices(self.sliced, measures)
        )
        return replace(
            self, ordinary=self.ordinary.withColumns(columns), sliced=sliced_df
        )

    def _annotate_slices(
        self, sliced_df: DataFrame, measures: Mapping[str, WindowMeasure]
    ) -> DataFrame:
        slice_key = [*self.keys, _SLICE]
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        carry_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        sort_key = F.struct(*self.order)

        summaries_df = sliced_df.groupBy(*slice_key).agg(
            *[m.summary(m.value, sort_key).alias(name) for name, m in measures.items()]
        )
        carry_columns = [
            m.over(name, carry_window).alias(name) for name, m in measures.items()
        ]
        carry_df = summaries_df.select(
            F.struct(*slice_key).alias("_carried_to"),
            F.struct(*carry_columns).alias("_carried"),
        )
        merged_columns = {
            name: m.merge(m.over(m.value, slice_window), F.col("_carried")[name])
            for name, m in measures.items()
        }
        join_condition = F.struct(*slice_key) == F.col("_carried_to")
        return (
            sliced_df.join(F.broadcast(materialize(carry_df)), join_condition)
            .withColumns(merged_columns)
            .drop("_carried_to", "_carried")
        )


def _attach_lookup_columns(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    tasks: int | None,
) -> DataFrame:
    """Add lookup columns with a union and `lag`, sorting each lookup row just before its match.

    A join would also partition by the `order` columns, forcing later windows to shuffle again.
    """
    lookup_columns = [name for name in lookup_df.columns if name not in (*keys, *order)]
    packed_df = lookup_df.select(
        *keys, *order, F.struct(*lookup_columns).alias("_partner")
    )
    combined_df = df.unionByName(packed_df, allowMissingColumns=True)
    partitioned_df = combined_df.repartition(tasks, *keys) if tasks else combined_df
    is_input_row = F.col("_partner").isNull()
    lookup_values = F.lag("_partner").over(
        Window.partitionBy(*keys).orderBy(*order, is_input_row)
    )
    return (
        partitioned_df.withColumn("_found", lookup_values)
        .where(is_input_row)
        .select(*df.columns, "_found.*")
    )
