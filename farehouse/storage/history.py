"""A history table that supports looking up the records of a few ids without a full scan."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from farehouse.operators.joins import KeySet
from farehouse.storage.catalog import Partition
from farehouse.storage.filesystem import Location, estimate_input_bytes
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Table

# Compact the period index once it has more than this many files beyond what its size requires.
MAX_EXTRA_FILES = 16
_FILE_BYTES = 16 << 20


class IdSelection(NamedTuple):
    """A materialized set of ids and the partitions that contain all their rows."""

    ids: KeySet
    partitions: list[Partition]

    def rows_in(self, table: Table, id_column: str) -> DataFrame:
        return self.ids.matching(table.read(self.partitions), id_column)


@dataclass(frozen=True, kw_only=True)
class HistoryTable(Table):
    """A table partitioned by time period, with an index table that maps each id to its periods.

    The index is built on the first id lookup. It is written before the records, so after a
    failure it may list extra periods but is never missing one.
    """

    id_column: str

    @property
    def periods(self) -> Table:
        location = Location(self.location.spark, f"{self.location}_periods")
        return Table(location, f"{self.name}_periods")

    def append(self, df: DataFrame) -> None:
        if self.periods.exists():
            self.periods.append(self._periods_of(df))
            index_df = self.periods.read()
            if (
                len(index_df.inputFiles())
                > MAX_EXTRA_FILES + estimate_input_bytes(index_df) // _FILE_BYTES
            ):
                self.periods.replace(index_df.distinct().hint("rebalance"))
        super().append(df)

    def claim_name(self) -> None:
        super().claim_name()
        self.periods.claim_name()

    def select(self, ids: DataFrame) -> IdSelection:
        """Find all partitions, regardless of age, for the values in the single column of `ids`."""
        if not self.periods.exists():
            self.periods.replace(self._periods_of(self.read()))
        lookup_keys = KeySet.of(materialize(ids.toDF("id").distinct()))
        periods = (
            lookup_keys.matching(self.periods.read(), "id").select("period").distinct()
        )
        return IdSelection(
            lookup_keys, [tuple(row.period) for row in periods.collect()]
        )

    def _periods_of(self, df: DataFrame) -> DataFrame:
        id_periods = df.select(self.id_column, self.partition_key()).toDF(
            "id", "period"
        )
        return id_periods.distinct().hint("rebalance")
