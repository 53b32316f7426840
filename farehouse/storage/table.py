"""A versioned external table in Spark's catalog that is replaced by switching its location.

Overwriting a folder in place loses the table if the job fails, and cannot be done while it is being
read. Instead, Spark writes the new table or partitions to the next version folder, and
`ALTER TABLE` then points the catalog at them. Reads are plain scans, and appends are plain inserts.

    fact_trips/3/start_year=2024/start_month=1/    data files written by Spark
    fact_trips/3/_TABLE                            commit marker, added after the write and audit

`_TABLE` holds the table definition, so a new or stale catalog can be synchronized from storage.
Stored files are never deleted. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import re
import threading
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farehouse.operators.shuffles import fits_one_task
from farehouse.storage import catalog
from farehouse.storage.catalog import Partition
from farehouse.storage.filesystem import Location, estimate_input_bytes
from farehouse.storage.scratch import PARQUET_CODEC

_MARKER_FILE = "_TABLE"
# Spark includes the id of the write job in each file name.
_JOB_ID_PATTERN = re.compile(r"\w{8}(-\w{4}){3}-\w{12}|$")
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# Spark redacts properties containing words such as "url", so folder and columns are hex-encoded.
_FOLDER = "farehouse.folder"
_VERSION = "farehouse.version"
_COLUMNS = "farehouse.columns"
_DEFINITION_FIELDS = ("name", "partition_by", "sort_by", "format", "options")
_registration_lock = threading.Lock()
# Partitions are fragmented once they average over this many files beyond what their size requires.
MAX_EXTRA_FILES_PER_PARTITION = 8
_FILE_BYTES = 1 << 20


class MissingTableError(LookupError):
    """Raised when a table is read before it has been created."""


class TableNameConflictError(RuntimeError):
    """Raised when the table's name is already used by another object in the catalog."""


@dataclass(frozen=True)
class Table:
    """A table stored at `location` and registered as `name`, in the form `database.table`.

    `partition_by` maps each partition column to the SQL expression that computes it. Columns derived
    only for partitioning are visible in SQL but are not returned by `read`.
    """

    location: Location
    name: str
    partition_by: Mapping[str, str] = field(default_factory=dict)
    sort_by: tuple[str, ...] = ()
    format: str = "parquet"
    options: Mapping[str, str] = field(
        default_factory=lambda: {"compression": PARQUET_CODEC}
    )

    def __post_init__(self):
        # The catalog would resolve a relative path against its own folder.
        object.__setattr__(self, "location", self.location.qualified())

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return int(self._registered().get(_VERSION, 0))

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not (properties := self._registered()):
            raise MissingTableError(f"No table has been stored at {self.location}")
        spark = self.location.spark
        spark.catalog.refreshTable(self.name)
        df = spark.table(self.name)
        if partitions is not None:
            df = df.where(self._is_in(partitions))
        elif self.partition_by:
            # Force partition pruning, without which Spark cannot size or auto-broadcast the table.
            df = df.where("{0} IS NULL OR {0} IS NOT NULL".format(*self.partition_by))
        return df.select(
            *(f"`{name}`" for name in _decode_column_names(properties[_COLUMNS]))
        )

    def file_names(self) -> set[str]:
        """Return the base names of the table's files. Names are never reused across writes."""
        return {path.rpartition("/")[2] for path in self.read().inputFiles()}

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the partitions that the rows of `df` would be written to."""
        return [
            tuple(row[0])
            for row in df.select(self.partition_key()).distinct().collect()
        ]

    def partition_key(self) -> Column:
        return F.array(
            *[F.expr(expr).cast("string") for expr in self.partition_by.values()]
        )

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so it can be read before its first write."""
        if not self.exists():
            empty_df = self.location.spark.createDataFrame([], schema)
            self._complete(self._next_folder(), empty_df, whole=True)

    def append(self, df: DataFrame) -> None:
        """Append `df`, creating the table if needed. A failed insert may leave partial data."""
        if not self.exists():
            return self.replace(df)
        # A micro-batch's session has its own cache of the table metadata.
        df.sparkSession.catalog.refreshTable(self.name)
        self._laid_out(df).write.insertInto(self.name)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        audit: Callable[[DataFrame], object] | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace the whole table, or only `partitions`, with `df`.

        If `partitions` is given, every row must belong to one of them. `audit` runs on the written
        rows before the commit; if it raises, the table is unchanged. Set `rebalance` to False to
        skip the shuffle when the rows are already grouped by partition.
        """
        is_full_replace = (
            partitions is None or not self.partition_by or not self.exists()
        )
        folder = self._next_folder()
        output_df = self._laid_out(df, rebalance)
        output_df.write.save(
            str(folder), self.format, None, list(self.partition_by), **self.options
        )
        if audit:
            reader = self.location.spark.read
            audit(
                reader.load(str(folder), self.format, output_df.schema, **self.options)
            )
        if not is_full_replace:
            for empty_partition in (
                self._partitions() & set(partitions)
            ) - self._folders_in(folder).keys():
                (folder / self._folder_name(empty_partition)).make_folder()
        self._complete(folder, df, is_full_replace)

    def patch(
        self,
        partitions: Collection[Partition],
        unshuffled_df: DataFrame,
        remaining_df: DataFrame,
    ) -> None:
        """Replace `partitions` with the union of `unshuffled_df` and `remaining_df`.

        `unshuffled_df` holds rows that have not been shuffled since they were scanned. They are
        written back by the tasks that read them, so only `remaining_df` is shuffled. This creates
        extra files, so small or already fragmented partitions are fully rebalanced instead.
        """
        existing_df = self.read(partitions)
        extra_files = (
            len(existing_df.inputFiles())
            - estimate_input_bytes(existing_df) // _FILE_BYTES
        )
        rebalance_all = fits_one_task(
            existing_df
        ) or extra_files > MAX_EXTRA_FILES_PER_PARTITION * len(partitions)
        if not rebalance_all:
            remaining_df = self._laid_out(remaining_df).select(*remaining_df.columns)
        self.replace(
            remaining_df.unionByName(unshuffled_df), partitions, rebalance=rebalance_all
        )

    def compact(self) -> None:
        """Rewrite the partitions that contain files from more than one insert."""
        files = (unquote(path).rpartition("/") for path in self.read().inputFiles())
        inserts = {
            (self._partition_at(folder), _JOB_ID_PATTERN.search(name)[0])
            for folder, _, name in files
        }
        insert_counts = Counter(partition for partition, _ in inserts)
        if fragmented := [
            partition for partition, count in insert_counts.items() if count > 1
        ]:
            self.replace(self.read(fragmented).hint("rebalance"), fragmented)

    def superseded_paths(self) -> list[str]:
        """Return the folders that the table no longer references, for a retention job to expire."""
        live_versions, replaced, paths = self._live_writes(), set(), []
        for version in reversed(live_versions):
            folders = self._folders_in(self.location / str(version))
            paths += [
                folder for partition, folder in folders.items() if partition in replaced
            ]
            replaced |= folders.keys()
        old_versions = [
            version
            for version in self._numbers()
            if version < min(live_versions, default=0)
        ]
        return [str(self.location / str(version)) for version in old_versions] + paths

    def claim_name(self) -> None:
        """Drop the catalog entry of any same-named `Table` at another location, keeping its files."""
        spark = self.location.spark
        location_id = (catalog.get_properties(spark, self.name) or {}).get(_FOLDER)
        if location_id not in (None, self.location.identifier()):
            spark.sql(f"DROP TABLE {self.name}")

    def _laid_out(self, df: DataFrame, rebalance: bool = True) -> DataFrame:
        """Put partition columns last, optionally rebalance to minimize the file count, and sort."""
        if not self.partition_by:
            return df
        data_columns = [name for name in df.columns if name not in self.partition_by]
        partition_columns = [
            F.expr(expr).alias(name) for name, expr in self.partition_by.items()
        ]
        projected_df = df.select(*data_columns, *partition_columns)
        balanced_df = (
            projected_df.hint("rebalance", *self.partition_by)
            if rebalance
            else projected_df
        )
        return balanced_df.sortWithinPartitions(*self.partition_by, *self.sort_by)

    def _complete(self, folder: Location, df: DataFrame, whole: bool) -> None:
        marker = {
            "whole": whole,
            "columns": df.schema.toNullable().toDDL(),
            "stored_columns": self._laid_out(df).schema.toNullable().toDDL(),
            "table": {name: getattr(self, name) for name in _DEFINITION_FIELDS},
        }
        (folder / _MARKER_FILE).publish_text(json.dumps(marker))
        self._registered()

    def _registered(self) -> dict[str, str]:
        """Synchronize the catalog with the committed writes and return the table properties."""
        spark = self.location.spark
        with _registration_lock:
            properties = catalog.get_properties(spark, self.name)
            if (
                properties is not None
                and properties.get(_FOLDER) != self.location.identifier()
            ):
                raise TableNameConflictError(
                    f"{self.name} is not the table at {self.location}"
                )
            properties = properties or {}
            for version, marker in self._live_writes(
                after=int(properties.get(_VERSION, 0))
            ).items():
                properties = self._point_at(version, marker, properties.get(_COLUMNS))
            return properties

    def _point_at(
        self, version: int, marker: dict, previous_schema_hex: str | None
    ) -> dict[str, str]:
        spark = self.location.spark
        name = self.name
        folder = self.location / str(version)
        schema_hex = marker["columns"].encode().hex()
        partition_by = list(self.partition_by)
        properties = {_FOLDER: self.location.identifier(), _COLUMNS: schema_hex}
        if schema_hex != previous_schema_hex:
            if previous_schema_hex:
                spark.sql(f"DROP TABLE {name}")
            catalog.create_database(
                spark, name.partition(".")[0], f"{self.location.parent}/_db"
            )
            stored_schema = marker["stored_columns"]
            catalog.create_external_table(
                spark,
                name,
                stored_schema,
                self.format,
                self.options,
                partition_by,
                str(folder),
                properties,
            )
        elif marker["whole"]:
            spark.sql(
                f"ALTER TABLE {name} SET LOCATION {catalog.to_sql_literal(str(folder))}"
            )
        if partition_by:
            existing = self._partitions()
            folders = self._folders_in(folder)
            added = {
                part: path for part, path in folders.items() if part not in existing
            }
            moved = {part: path for part, path in folders.items() if part in existing}
            dropped = list(existing - folders.keys()) if marker["whole"] else []
            catalog.update_partitions(spark, name, partition_by, added, moved, dropped)
        catalog.set_properties(spark, name, {_VERSION: str(version)})
        return properties | {_VERSION: str(version)}

    def _live_writes(self, after: int = 0) -> dict[int, dict]:
        """Return the commit markers of versions above `after`, from the last full replace onward."""
        if (self.location / str(after)).exists():
            versions = range(after + 1, self._first_unused(after + 1))
        else:
            versions = [version for version in self._numbers() if version > after]
        markers = {}
        for version in reversed(versions):
            if (marker_file := self.location / str(version) / _MARKER_FILE).exists():
                markers[version] = json.loads(marker_file.read_text())
                if markers[version]["whole"]:
                    break
        return dict(reversed(markers.items()))

    def _numbers(self) -> list[int]:
        return sorted(int(name) for name in self.location.names() if name.isdecimal())

    def _first_unused(self, version: int) -> int:
        while (self.location / str(version)).exists():
            version += 1
        return version

    def _next_folder(self) -> Location:
        return self.location / str(self._first_unused(self.version() + 1))

    def _partitions(self) -> set[Partition]:
        return set(
            map(
                self._partition_at,
                catalog.list_partitions(self.location.spark, self.name),
            )
        )

    def _folders_in(self, folder: Location) -> dict[Partition, str]:
        paths = (
            folder / "/".join(f"{column}=*" for column in self.partition_by)
        ).matches()
        return {self._partition_at(path): path for path in paths}

    def _partition_at(self, path: str) -> Partition:
        segments = path.split("/")
        values = (
            segment.partition("=")[2]
            for segment in segments[len(segments) - len(self.partition_by) :]
        )
        return tuple(
            None if value == _NULL_FOLDER else unquote(value) for value in values
        )

    def _folder_name(self, partition: Partition) -> str:
        values = (
            _NULL_FOLDER if value is None else quote(value, safe="")
            for value in partition
        )
        return "/".join(
            f"{column}={value}" for column, value in zip(self.partition_by, values)
        )

    def _is_in(self, partitions: Collection[Partition]) -> str:
        def null_safe_equals(column: str, value: str | None) -> str:
            return (
                f"{column} IS NULL"
                if value is None
                else f"{column} = {catalog.to_sql_literal(value)}"
            )

        predicates = (
            " AND ".join(map(null_safe_equals, self.partition_by, part)) or "true"
            for part in partitions
        )
        return " OR ".join(predicates) or "false"


def discover_tables(folder: Location, depth: int = 3) -> list[Table]:
    """Find all tables stored in `folder` or up to `depth` levels below it."""
    markers_by_path = {}
    for level in range(1, depth + 2):
        for marker in (folder / ("*/" * level + _MARKER_FILE)).matches():
            markers_by_path[marker.rsplit("/", 2)[0]] = Location(folder.spark, marker)
    return [
        Table(Location(folder.spark, path), **json.loads(marker.read_text())["table"])
        for path, marker in sorted(markers_by_path.items())
    ]


def _decode_column_names(schema_hex: str) -> list[str]:
    return StructType.fromDDL(bytes.fromhex(schema_hex).decode()).names
