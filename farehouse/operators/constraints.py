"""Primary key validation for tables whose storage layer does not enforce constraints."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyViolationError(Exception):
    """Raised when a table's primary key contains duplicates or nulls."""


class KeyCheck(NamedTuple):
    """Key validation metrics. `repeated_keys` counts non-null keys that occur more than once."""

    row_count: int
    null_ids: int
    null_times: int
    repeated_keys: int

    @property
    def passed(self) -> bool:
        return not (self.null_ids or self.null_times or self.repeated_keys)


def check_key(
    rows: DataFrame, key: Sequence[str], likely_unique: bool = False
) -> KeyCheck:
    """Return exact null and duplicate counts for an (id, time) key, reading only those columns.

    With `likely_unique`, only key hashes are shuffled, since distinct hashes imply distinct keys.
    If a hash is duplicated, a second pass compares the actual keys.
    """
    if (
        likely_unique
        and not (
            check := _compute_key_check(rows, key, [F.xxhash64(*key)])
        ).repeated_keys
    ):
        return check
    return _compute_key_check(rows, key, key)


def require_key(rows: DataFrame, key: Sequence[str], table_name: str) -> KeyCheck:
    """Run `check_key` and raise a `KeyViolationError` naming the table if the check fails."""
    check = check_key(rows, key, likely_unique=True)
    if not check.passed:
        raise KeyViolationError(
            f"{table_name} breaks its key ({', '.join(key)}): {check.null_ids} null ids, "
            f"{check.null_times} null times, {check.repeated_keys} repeated keys"
        )
    return check


def _compute_key_check(
    rows: DataFrame, key: Sequence[str], group_by: Sequence[Column | str]
) -> KeyCheck:
    is_null_id = F.col("_no_id")
    is_null_time = F.col("_no_time")
    occurrences = F.col("count")
    id_column, time_column = key
    totals = (
        rows.withColumns(
            {"_no_id": F.isnull(id_column), "_no_time": F.isnull(time_column)}
        )
        .groupBy(*group_by, is_null_id, is_null_time)
        .count()
        .agg(
            F.sum(occurrences),
            F.sum(F.when(is_null_id, occurrences)),
            F.sum(F.when(is_null_time, occurrences)),
            F.count_if((occurrences > 1) & ~is_null_id & ~is_null_time),
        )
        .first()
    )
    return KeyCheck(*(value or 0 for value in totals))
