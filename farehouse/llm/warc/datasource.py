"""The `warc` Spark data source, for any file system supported by Arrow.

Filters on header columns are evaluated as soon as a header is parsed, so the content blocks of
non-matching records are never decoded. No block is decoded unless a requested column needs it.
"""

import io
import operator
import os
import posixpath
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import datasource as api
from pyspark.sql.types import (
    BinaryType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from farehouse.llm.warc.records import (
    Record,
    WarcError,
    encode_record,
    read_records,
    split_http,
)
from farehouse.llm.workers import prepare_workers

# WARC header fields promoted to top-level columns.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "refers_to": "WARC-Refers-To",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
SCHEMA = StructType(
    [
        *(StructField(column, StringType()) for column in FIELDS),
        StructField("content_length", LongType()),
        StructField("headers", MapType(StringType(), StringType())),
        StructField("http_header", StringType()),
        StructField("payload", BinaryType()),
        StructField("file", StringType()),
    ]
)

_HEADER_KEYS_BY_COLUMN = {column: field.lower() for column, field in FIELDS.items()}
_PROMOTED_HEADER_KEYS = {*_HEADER_KEYS_BY_COLUMN.values(), "content-length"}
_COMPARISONS: dict[type, Callable] = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.StringStartsWith: str.startswith,
    api.StringEndsWith: str.endswith,
    api.StringContains: operator.contains,
}
_SUPPORTED_FILTERS = (
    *_COMPARISONS,
    api.In,
    api.EqualNullSafe,
    api.IsNull,
    api.IsNotNull,
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 4096
_BUFFER_BYTES = 1 << 20
# Object stores rename by copying, so sequential renames would take longer than the job itself.
_MAX_CONCURRENT_RENAMES = 32


def register_warc(spark: SparkSession) -> None:
    """Register the `warc` format with the session and enable filter pushdown."""
    prepare_workers(spark)
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    # Spark looks up Python data sources in the thread's active session, and a new thread has none.
    getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
        spark._jsparkSession
    )


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = tuple(SCHEMA.names),
    partition_bytes: int = 32 << 20,
) -> DataFrame:
    """Read records from a file, or from all `.warc` and `.warc.gz` files under a folder.

    `headers` holds the fields without a dedicated column, keyed by lowercase name. Missing fields
    are null. `payload` is the body for HTTP blocks and the whole block otherwise. A folder with no
    archives returns no rows. A missing path or a corrupt archive fails the query.
    """
    register_warc(spark)
    reader = spark.read.format("warc").schema(
        StructType([SCHEMA[name] for name in columns])
    )
    return reader.option("partitionBytes", partition_bytes).load(path)


def write_warc(
    records: DataFrame, path: str, level: int | None = 1, file_bytes: int = 1 << 28
):
    """Append rows with any subset of the `SCHEMA` columns to a folder, in files of about `file_bytes`.

    `level` is the gzip compression level, or None for uncompressed files. Files become visible on
    job commit, and only for successful task attempts.
    """
    register_warc(records.sparkSession)
    writer = records.write.format("warc").mode("append").option("fileBytes", file_bytes)
    writer.option("level", "none" if level is None else level).save(path)


class WarcDataSource(api.DataSource):
    """Options: `path`; `partitionBytes` for reading; `level` and `fileBytes` for writing."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> StructType:
        return SCHEMA

    def reader(self, schema: StructType) -> "WarcReader":
        partition_bytes = int(self.options.get("partitionBytes", 32 << 20))
        return WarcReader(self._path(), schema, partition_bytes)

    def writer(self, schema: StructType, overwrite: bool) -> "WarcWriter":
        if overwrite:
            raise ValueError(
                "Archives are never overwritten; append, or write to a new folder"
            )
        level = self.options.get("level", "1")
        file_bytes = int(self.options.get("fileBytes", 1 << 28))
        return WarcWriter(
            self._path(), None if level == "none" else int(level), file_bytes
        )

    def _path(self) -> str:
        path = self.options["path"]
        return path if ":/" in path else os.path.abspath(path)


@dataclass
class TaskFiles(api.InputPartition, api.WriterCommitMessage):
    """The archive files read or written by one task."""

    paths: list[str]


class WarcReader(api.DataSourceReader):
    def __init__(self, path: str, schema: StructType, partition_bytes: int):
        self.path = path
        self.schema = schema
        self.partition_bytes = partition_bytes
        self.filters: list[api.Filter] = []

    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        self.filters = [
            predicate for predicate in filters if _is_header_filter(predicate)
        ]
        return [predicate for predicate in filters if not _is_header_filter(predicate)]

    def partitions(self) -> list[TaskFiles]:
        """Bin-pack whole files into partitions.

        Files are never split, because payload bytes can look like a record boundary.
        """
        partitions, remaining_bytes = [], 0
        for file in sorted(
            _list_archives(self.path), key=lambda file: (-file.size, file.path)
        ):
            if not partitions or file.size > remaining_bytes:
                partitions.append(TaskFiles([]))
                remaining_bytes = self.partition_bytes
            partitions[-1].paths.append(file.path)
            remaining_bytes -= max(file.size, _BUFFER_BYTES)
        return partitions or [TaskFiles([])]

    def read(self, partition: TaskFiles) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.schema)
        rows = []
        buffered_bytes = 0
        for row in chain.from_iterable(map(self._rows, partition.paths)):
            rows.append(row)
            buffered_bytes += len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES or len(rows) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    def _rows(self, path: str) -> Iterator[dict]:
        needs_block = not {"http_header", "payload"}.isdisjoint(self.schema.names)
        with _resolve(self.path)[0].open_input_file(path) as file:
            try:
                for record in read_records(io.BufferedReader(file, _BUFFER_BYTES)):
                    row = {
                        column: record.headers.get(key)
                        for column, key in _HEADER_KEYS_BY_COLUMN.items()
                    }
                    row |= {"content_length": record.unread, "file": path}
                    if all(
                        _evaluate_filter(predicate, row) for predicate in self.filters
                    ):
                        yield row | _read_content(record, needs_block)
            except (WarcError, EOFError, zlib.error) as error:
                raise WarcError(f"{path}: {error}") from error


class WarcWriter(api.DataSourceArrowWriter):
    """Writes files under temporary names that readers ignore, then renames them on commit."""

    def __init__(self, path: str, level: int | None, file_bytes: int):
        self.path = path
        self.level = level
        self.file_bytes = file_bytes

    def write(self, iterator: Iterator[pa.RecordBatch]) -> TaskFiles:
        filesystem, folder = _resolve(self.path)
        filesystem.create_dir(folder)
        suffix = "warc" if self.level is None else "warc.gz"
        records = (self._encode(row) for batch in iterator for row in batch.to_pylist())
        written_files = TaskFiles([])
        for record in records:
            written_files.paths.append(f"{folder}/{uuid.uuid4().hex}.{suffix}.open")
            with filesystem.open_output_stream(
                written_files.paths[-1], None, _BUFFER_BYTES
            ) as file:
                size = file.write(record)
                while size < self.file_bytes and (record := next(records, None)):
                    size += file.write(record)
        return written_files

    def commit(self, messages: list[TaskFiles | None]) -> None:
        filesystem, folder = _resolve(self.path)
        filesystem.create_dir(folder)
        paths = [path for message in messages if message for path in message.paths]
        with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    filesystem.move,
                    paths,
                    [path.removesuffix(".open") for path in paths],
                )
            )

    def _encode(self, row: dict) -> bytes:
        fields = [(field, row.get(column)) for column, field in FIELDS.items()]
        fields += [
            pair
            for pair in row.get("headers") or ()
            if pair[0].lower() not in _PROMOTED_HEADER_KEYS
        ]
        block = row.get("payload") or b""
        if row.get("http_header") is not None:
            block = (
                row["http_header"].encode("latin-1", "replace") + b"\r\n\r\n" + block
            )
        headers = {name: value for name, value in fields if value is not None}
        return encode_record(headers, block, self.level)


def _resolve(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").strip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _list_archives(path: str) -> list[fs.FileInfo]:
    filesystem, root = _resolve(path)
    if (entry := filesystem.get_file_info(root)).is_file:
        return [entry]
    return [
        entry
        for entry in filesystem.get_file_info(fs.FileSelector(root, recursive=True))
        if entry.is_file
        and entry.path.endswith((".warc", ".warc.gz"))
        and not posixpath.basename(entry.path).startswith((".", "_"))
    ]


def _read_content(record: Record, needs_block: bool) -> dict:
    content = {
        "headers": [
            pair
            for pair in record.headers.items()
            if pair[0] not in _PROMOTED_HEADER_KEYS
        ]
    }
    if needs_block:
        content["payload"] = record.read_block()
        if (
            record.headers.get("content-type", "")
            .lower()
            .startswith("application/http")
        ):
            content["http_header"], content["payload"] = split_http(content["payload"])
    return content


def _is_header_filter(predicate: api.Filter) -> bool:
    if isinstance(predicate, api.Not):
        return _is_header_filter(predicate.child)
    columns = (*FIELDS, "content_length", "file")
    return (
        isinstance(predicate, _SUPPORTED_FILTERS)
        and ".".join(predicate.attribute) in columns
    )


def _evaluate_filter(predicate: api.Filter, row: dict) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic, where None means unknown."""
    if isinstance(predicate, api.Not):
        child_result = _evaluate_filter(predicate.child, row)
        return None if child_result is None else not child_result
    value = row[predicate.attribute[0]]
    if isinstance(predicate, (api.IsNull, api.IsNotNull)):
        return (value is None) == isinstance(predicate, api.IsNull)
    if isinstance(predicate, api.EqualNullSafe):
        return value == predicate.value
    if value is None or predicate.value is None:
        return None
    if isinstance(predicate, api.In):
        return value in predicate.value or (None if None in predicate.value else False)
    return _COMPARISONS[type(predicate)](value, predicate.value)
