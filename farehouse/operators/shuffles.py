"""Helpers to reduce shuffle size and keep partition sizes stable as the input grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.frames import with_columns_once
from farehouse.storage.filesystem import UNKNOWN_BYTES, estimate_input_bytes

# Target on-disk bytes per sort task. Records are about twenty times larger in memory.
TASK_BYTES_SETTING = "spark.farehouse.taskBytes"
DEFAULT_TASK_BYTES = 8 << 20
MAX_TASKS = 20_000


def estimate_task_count(df: DataFrame) -> int | None:
    """Return the task count for sorting `df`, or None if one per core suffices or size is unknown.

    Adaptive query execution sizes partitions by compressed bytes and never adds tasks to a window,
    so with highly compressed data it gives each task more rows than it can sort in memory.
    """
    spark = df.sparkSession
    input_bytes = estimate_input_bytes(df)
    num_tasks = math.ceil(input_bytes / _task_bytes(df))
    if (
        input_bytes >= UNKNOWN_BYTES
        or num_tasks <= spark.sparkContext.defaultParallelism
    ):
        return None
    return min(num_tasks, MAX_TASKS)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the stored input fits in one task, making its shuffle cost negligible."""
    return estimate_input_bytes(df) <= _task_bytes(df)


def sort_before_shuffle(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort within partitions so that similar rows are adjacent and the shuffle compresses better.

    The optimizer eliminates a sort followed by a shuffle unless a generator separates them.
    """
    return with_columns_once(df.sortWithinPartitions(*order), _sorted=F.lit(True)).drop(
        "_sorted"
    )


def _task_bytes(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(TASK_BYTES_SETTING, str(DEFAULT_TASK_BYTES)))
