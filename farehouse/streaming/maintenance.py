"""Incrementally maintain the result of a batch query over a stream of records.

A record may arrive weeks late and change any result for its id, so no watermark is safe and the
state is the full history. That history is kept in a table rather than in the state store: each
micro-batch is appended to it, and the regular batch query is rerun for the ids in that batch.
Only the daily or monthly partitions that contain those ids are read.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from farehouse.entities import Entity
from farehouse.operators.frames import union_all
from farehouse.operators.shuffles import sort_before_shuffle
from farehouse.storage.filesystem import Location
from farehouse.storage.history import HistoryTable, IdSelection
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Table
from farehouse.streaming.batches import for_each_batch


@dataclass(frozen=True)
class LiveTable(ABC):
    """The result of `query` over an entity's typed records, stored in `folder` with its checkpoint.

    If the query needs only some fields besides the key and `load_seq`, list them in `reads` to
    prune the other columns from the history table.
    """

    folder: Location
    entity: Entity
    query: Callable[[DataFrame], DataFrame]
    reads: Sequence[str] = ()

    @property
    def history(self) -> HistoryTable:
        entity = self.entity
        name = f"{self.folder.identifier()}.records"
        layout = entity.period(), tuple(entity.raw_key)
        return HistoryTable(
            self.folder / "records", name, *layout, id_column=entity.raw_id
        )

    @property
    @abstractmethod
    def result(self) -> Table:
        """The table that stores the query result."""

    def follow(
        self, records: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume consuming a stream of typed records, which may arrive out of order."""
        return for_each_batch(
            records, self.folder / "progress", self.apply_batch, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return the result as of the last micro-batch."""
        if self.result.exists():
            return self.result.read()
        return self.query(
            self.folder.spark.createDataFrame([], self.entity.received_schema)
        )

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. A replay only appends duplicates, which the queries ignore."""
        key, history = self.entity.raw_key, self.history
        pruned = batch.select("load_seq", *key, *self.reads) if self.reads else batch
        records = pruned.dropna(subset=key).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")
        )
        history.append(sort_before_shuffle(records, key))
        selection = history.select(records.select(self.entity.raw_id))
        self._update(
            selection, materialize(selection.rows_in(history, key[0])), batch_id
        )

    @abstractmethod
    def _update(
        self, selection: IdSelection, history: DataFrame, batch_id: int
    ) -> None:
        """Update the result table from the full history of the selected ids."""


@dataclass(frozen=True, kw_only=True)
class LiveRows(LiveTable):
    """A live table where each row belongs to one id. Each batch replaces the rows for its ids.

    `dated_by` holds the update time of one of the id's records, so the result row falls in the same
    partition as that record.
    """

    dated_by: str = "updated_at"

    @property
    def result(self) -> Table:
        name = f"{self.folder.identifier()}.result"
        partition_by = self.entity.period(self.dated_by)
        return Table(
            self.folder / "result", name, partition_by, (self.entity.model_id,)
        )

    def _update(
        self, selection: IdSelection, history: DataFrame, batch_id: int
    ) -> None:
        result = self.result
        id_column = self.entity.model_id
        rows = self.query(history)
        if result.exists():
            existing = result.read(selection.partitions)
            rows = rows.unionByName(selection.ids.others(existing, id_column))
        result.replace(rows, selection.partitions)


@dataclass(frozen=True, kw_only=True)
class LiveTotals(LiveTable):
    """A live table of grouped aggregates whose measures are additive across ids.

    Each batch retracts the previous contribution of its ids and adds their current one. The first
    measure must be a count, and a group is filtered out when that count reaches zero. The totals
    store the last applied batch id, so replaying a batch is idempotent.
    """

    groups: Sequence[str]

    @property
    def result(self) -> Table:
        return Table(self.folder / "result", f"{self.folder.identifier()}.result")

    def read(self) -> DataFrame:
        totals = super().read().drop("batch_id")
        return totals.where(F.col(totals.drop(*self.groups).columns[0]) != 0)

    def _update(
        self, selection: IdSelection, history: DataFrame, batch_id: int
    ) -> None:
        result, current = self.result, self.query(history)
        measures = [field for field in current.schema if field.name not in self.groups]
        partial_totals = [current]
        if result.exists():
            existing = result.read()
            if not existing.where(F.col("batch_id") == batch_id).isEmpty():
                return
            previous = self.query(history.where(F.col("batch_id") < batch_id))
            retractions = previous.withColumns(
                {f.name: -F.col(f.name) for f in measures}
            )
            partial_totals += [retractions, existing.drop("batch_id")]
        totals = (
            union_all(partial_totals)
            .groupBy(*self.groups)
            .agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in measures])
        )
        result.replace(totals.withColumn("batch_id", F.lit(batch_id).cast("bigint")))
