"""Detect hot keys, which have too many rows for one task, so they can be processed separately."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.storage.filesystem import estimate_input_bytes

# A key must exceed this row count to be considered hot.
HOT_KEY_SETTING = "spark.farehouse.heavyKeyRows"
DEFAULT_HOT_KEY_ROWS = 200_000
# A key outside the top 20,000 has under 1/20,000 of the rows and is treated as a regular key.
MAX_HOT_KEYS = 20_000

# Skew detection is skipped for inputs of up to this many bytes times the hot key row threshold.
_BYTES_PER_ROW = 80


class HotKeys(NamedTuple):
    """The hashes of the hot keys and the number of tasks needed for their rows."""

    hashes: list[int]
    tasks: float

    def include(self, *keys: str) -> Column:
        """Return a predicate that is true when these columns hold a hot key. Never null."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.hashes)
        return F.expr(f"xxhash64({', '.join(keys)}) IN ({hashes})")


class KeyFrequencies:
    """Counts of the most frequent values for several keys of one DataFrame.

    All keys are counted lazily in a single pass, which reads only the key columns and shuffles only
    their hashes and counts.
    """

    def __init__(self, df: DataFrame, keys: Sequence[Sequence[str]]):
        self._rows = df
        self._keys = [tuple(key) for key in keys]
        self._settings = df.sparkSession.conf
        self._limit = int(
            self._settings.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS))
        )

    def heavy(self, key: Sequence[str], partition_share: float = 1.0) -> HotKeys | None:
        """Return hot keys exceeding `partition_share` of an average shuffle partition, or None."""
        key_index = self._keys.index(tuple(key))
        counts = {
            key_hash: count
            for index, key_hash, count in self._frequent
            if index == key_index and count > self._partition_rows * partition_share
        }
        return (
            HotKeys(list(counts), sum(counts.values()) / self._limit)
            if counts
            else None
        )

    @cached_property
    def _frequent(self) -> list[tuple[int, int, int]]:
        if estimate_input_bytes(self._rows) <= self._limit * _BYTES_PER_ROW:
            return []
        hashes_df = self._rows.select(
            F.posexplode(F.array(*[F.xxhash64(*key) for key in self._keys]))
        )
        frequent_df = (
            hashes_df.groupBy("pos", "col").count().where(F.col("count") > self._limit)
        )
        return frequent_df.orderBy(F.desc("count")).take(MAX_HOT_KEYS * len(self._keys))

    @cached_property
    def _partition_rows(self) -> float:
        return self._rows.count() / int(
            self._settings.get("spark.sql.shuffle.partitions")
        )
