import gzip
import hashlib
import io

import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from farehouse.llm.warc.datasource import SCHEMA, WarcReader, WarcWriter, read_warc
from farehouse.llm.warc.pages import archive_pages, read_archived_pages
from farehouse.llm.warc.records import Record, WarcError, encode_record, read_records
from farehouse.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import LONG_TEXT, make_web_pages, with_conflicting_columns

# Synthetic records that mimic the output of a third-party WARC writer.
THIRD_PARTY_RECORDS = [
    b"WARC/1.0\r\nwarc-type: warcinfo\r\nNote: one\r\n two\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://a.example/\r\n"
    b"Content-Type: application/http\r\nContent-Length: 23\r\n\r\n"
    b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n",
    b"WARC/1.0\r\nWARC-Type: request\r\nWARC-Target-URI: http://b.example/\r\n"
    b"Content-Length: 0\r\n\r\n\r\n\r\n",
]


@pytest.fixture
def foreign(tmp_path) -> str:
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(b"".join(THIRD_PARTY_RECORDS))
    )
    (tmp_path / "notes.txt").write_text("no archive")
    return str(tmp_path)


def read_directly(reader: WarcReader) -> list[dict]:
    batches = [
        batch for partition in reader.partitions() for batch in reader.read(partition)
    ]
    return [row for batch in batches for row in batch.to_pylist()]


def test_archive_round_trips_pages_and_deduplicates_payloads(
    spark, tmp_path, join_route
):
    at_limit, below_limit = "é" * 500, "x" * 999
    htmls = [
        at_limit,
        below_limit,
        at_limit,
        below_limit,
        None,
        "",
        LONG_TEXT,
        at_limit,
    ]
    htmls += ["\r\n\r\n" + THIRD_PARTY_RECORDS[1].decode()]
    urls = [None, "http://a.example/\r\nWARC-Type: forged", *["http://a.example/ñ"] * 7]
    rows = list(zip(range(9), urls, htmls))
    rows += [rows[7], (None, None, at_limit)]
    pages = with_conflicting_columns(
        make_web_pages(spark, rows), "payload digest original record_type"
    )
    archive_pages(pages, str(tmp_path))

    expected, expected_payloads = [], []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        is_revisit = page_id in (0, 2)
        type_and_ref = ("revisit", 7) if is_revisit else ("response", None)
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
        expected_payloads.append(b"" if is_revisit else payload)
    assert_same_rows(read_archived_pages(spark, str(tmp_path)).drop("url"), expected)
    records = read_directly(WarcReader(str(tmp_path), SCHEMA, 1))
    assert sorted(record["payload"] for record in records) == sorted(expected_payloads)
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert decompressed.count(b"WARC/1.1\r\n") == len(rows)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    archive_pages(make_web_pages(spark, []), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_filter_pushdown_matches_sql_semantics(spark, foreign):
    columns = ["record_type", "target_uri", "content_length"]
    unfiltered_df = materialize(read_warc(spark, foreign, columns))
    assert unfiltered_df.count() == 9
    for condition in (
        "NOT target_uri LIKE 'http://a%'",
        "record_type IN ('warcinfo', 'request') AND content_length > 0",
        "NOT target_uri <=> 'http://b.example/' AND length(record_type) = 8",
    ):
        pushdown_df = read_warc(spark, foreign, columns).where(condition)
        assert_same_rows(pushdown_df, unfiltered_df.where(condition))


def test_column_pruning_and_filter_pushdown_skip_block_reads(foreign, monkeypatch):
    calls, read_block = [], Record.read_block
    monkeypatch.setattr(
        Record, "read_block", lambda self: calls.append(1) or read_block(self)
    )
    headers = read_directly(WarcReader(foreign, StructType([SCHEMA["headers"]]), 1))
    assert not calls and {"headers": [("note", "one two")]} in headers

    reader = WarcReader(foreign, SCHEMA, 1)
    payload_filter = api.IsNotNull(("payload",))
    unsupported = reader.pushFilters(
        [api.EqualTo(("record_type",), "response"), payload_filter]
    )
    contents = [(row["http_header"], row["payload"]) for row in read_directly(reader)]
    assert unsupported == [payload_filter] and len(calls) == 3
    assert contents == [("HTTP/1.1 200 OK", b"body")] * 3


def test_files_roll_over_and_only_committed_attempts_are_read(tmp_path):
    batch = pa.record_batch(
        {"record_type": ["resource"] * 5, "payload": [b"x" * 100] * 5}
    )
    writer = WarcWriter(str(tmp_path), None, file_bytes=300)
    _, second_attempt = (writer.write(iter([batch])) for _ in range(2))
    writer.commit([second_attempt])
    assert len(read_directly(WarcReader(str(tmp_path), SCHEMA, 1))) == 5
    partitions = WarcReader(str(tmp_path), SCHEMA, 2 << 20).partitions()
    assert [len(partition.paths) for partition in partitions] == [2, 1]


@pytest.mark.parametrize("level", [None, 1])
@pytest.mark.parametrize("kept_bytes", [30, -10])
def test_truncated_archive_raises(level, kept_bytes):
    record = encode_record({"WARC-Type": "resource"}, bytes(range(200)), level)
    with pytest.raises(WarcError, match="cut short"):
        list(read_records(io.BytesIO(record + record[:kept_bytes])))
