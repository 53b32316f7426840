"""Quarantine for lines that could not be loaded, stored as CSV per export file for inspection."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.concurrency import run_concurrently
from farehouse.sources import records
from farehouse.storage.catalog import Partition
from farehouse.storage.filesystem import Location
from farehouse.storage.table import Table

logger = logging.getLogger(__name__)

_FILE_PARTITIONS = {"delivery": "delivery", "file_name": "file_name"}
# Use standard CSV quoting and no trimming, so that any text round-trips unchanged.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class Quarantine:
    """The `invalid`, `refused` and `load_counts` tables in `database`, partitioned by export file.

    Reprocessing a file overwrites its partitions. The default database name derives from the folder.
    """

    def __init__(self, location: Location, database: str | None = None):
        def make_table(name: str, **kwargs) -> Table:
            return Table(
                location / name, f"{self.database}.{name}", _FILE_PARTITIONS, **kwargs
            )

        self.database = database or location.identifier()
        self._spark = location.spark
        self._invalid = make_table(
            "invalid", sort_by=("line_number",), format="csv", options=_CSV_OPTIONS
        )
        self._refused = make_table(
            "refused", sort_by=("line_number",), format="csv", options=_CSV_OPTIONS
        )
        self._counts = make_table("load_counts")

    def tables(self) -> list[Table]:
        return [self._invalid, self._refused, self._counts]

    def files_of(self, lines: DataFrame) -> list[Partition]:
        """Return one partition for each export file in `lines`."""
        return self._counts.partitions_of(lines)

    def store(self, validated: DataFrame) -> None:
        """Write each file's invalid lines, refused records and load counts, and log the totals."""
        partitions = self.files_of(validated)
        run_concurrently(
            self._spark,
            [
                lambda: self.store_invalid(
                    partitions, records.invalid_lines(validated)
                ),
                lambda: self.store_refused(
                    partitions, records.refused_lines(validated)
                ),
                lambda: self._counts.replace(
                    records.load_counts(validated), partitions
                ),
                lambda: _log_totals(validated),
            ],
        )

    def store_invalid(
        self, partitions: Sequence[Partition], invalid_df: DataFrame
    ) -> None:
        """Overwrite the given partitions of the `invalid` table with `invalid_df`."""
        self._invalid.replace(
            _select_quarantine_columns(invalid_df, "raw_text"), partitions
        )

    def store_refused(
        self, partitions: Sequence[Partition], refused_df: DataFrame
    ) -> None:
        """Overwrite the given partitions of the `refused` table with `refused_df`."""
        self._refused.replace(
            _select_quarantine_columns(refused_df, "cause"), partitions
        )

    def invalid_lines(self) -> DataFrame:
        return self._invalid.read().select(
            "delivery", "file", "line_number", "raw_text"
        )

    def refused_lines(self) -> DataFrame:
        return self._refused.read().select(*_FILE_PARTITIONS, "line_number", "cause")

    def load_counts(self) -> DataFrame:
        return self._counts.read()


def _select_quarantine_columns(lines: DataFrame, detail_column: str) -> DataFrame:
    return lines.select(
        *_FILE_PARTITIONS,
        F.col("file_name").alias("file"),
        "line_number",
        detail_column,
    )


def _log_totals(validated: DataFrame) -> None:
    if logger.isEnabledFor(logging.INFO):
        outcome = F.coalesce("cause", "status")
        for entity, outcome_name, line_count in sorted(
            validated.groupBy("entity", outcome).count().collect()
        ):
            logger.info("Lines of %s, %s: %d", entity, outcome_name, line_count)
