import threading
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from farehouse.concurrency import run_concurrently
from farehouse.storage.filesystem import Location
from farehouse.storage.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from farehouse.storage.table import (
    MissingTableError,
    TableNameConflictError,
    Table,
    discover_tables,
)
from tests.compare import assert_same_rows
from tests.rows import make_df


@pytest.fixture
def table(spark, tmp_path) -> Table:
    location = Location(spark, str(tmp_path / "día 1" / "things"))
    return Table(location, f"{location.identifier()}.things")


@pytest.fixture
def by_key(table) -> Table:
    return replace(table, partition_by={"key": "key"})


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, "key string, value int", values)


def test_read_raises_until_table_is_created(table, rows):
    with pytest.raises(MissingTableError, match="things"):
        table.read()
    table.create_if_absent(rows().schema)
    assert table.read().columns == ["key", "value"] and table.read().isEmpty()


def test_writes_apply_in_order_and_survive_dropped_catalog_entry(spark, by_key, rows):
    special_key = "it's 50%/ñ"
    by_key.append(rows(("gone", 0)))
    by_key.replace(
        rows(("a", 1), ("a", 2), ("b", 1), (None, 1), (special_key, 1), ("c", 1))
    )
    by_key.replace(
        rows(("a", 3), ("d", 3)), [("a",), ("b",), ("d",), (None,), (special_key,)]
    )
    by_key.append(rows(("b", 4), ("e", 4)))
    by_key.create_if_absent(rows().schema)
    expected = [("a", 3), ("b", 4), ("c", 1), ("d", 3), ("e", 4)]
    assert_same_rows(spark.sql(f"SELECT key, value FROM {by_key.name}"), expected)

    spark.sql(f"DROP TABLE {by_key.name}")
    assert_same_rows(by_key.read(), expected)
    assert_same_rows(by_key.read([("c",), (None,)]), [("c", 1)])
    superseded = {path.partition("things/")[2] for path in by_key.superseded_paths()}
    assert len(superseded) == 5 and {"1", "2/key=a", "2/key=b"} < superseded


def test_read_refreshes_stale_catalog_entry(by_key, rows):
    by_key.replace(rows(("a", 1), ("b", 1)))
    replace(by_key, name=f"{by_key.name}_elsewhere").replace(rows(("a", 2)), [("a",)])
    assert_same_rows(by_key.read(), [("a", 2), ("b", 1)])


def test_reassigning_table_name_requires_explicit_claim(table, rows):
    table.replace(rows(("a", 1)))
    conflicting_table = replace(table, location=table.location.parent / "rival")
    with pytest.raises(TableNameConflictError, match="things"):
        conflicting_table.replace(rows(("b", 2)))
    conflicting_table.claim_name()
    conflicting_table.replace(rows(("b", 2)))
    table.claim_name()
    assert_same_rows(table.read(), [("a", 1)])


def test_table_can_be_overwritten_by_query_on_itself(table, rows):
    table.replace(rows(("a", 1)))
    original_df = table.read()
    table.replace(original_df.selectExpr("key", "value + 1 AS value"))
    assert_same_rows(table.read(), [("a", 2)])
    assert_same_rows(original_df, [("a", 1)])


def test_failed_write_or_audit_leaves_table_unchanged(table, rows):
    def failing_audit(written_df):
        raise ValueError(f"{written_df.count()} rows refused")

    table.replace(rows(("a", 1)))
    with pytest.raises(ValueError, match="1 rows refused"):
        table.replace(rows(("b", 2)), audit=failing_audit)
    failing_df = table.read().selectExpr("key", "int(raise_error('lost')) AS value")
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    table.append(rows(("c", 3)))
    assert_same_rows(table.read(), [("a", 1), ("c", 3)])


def test_discovered_table_can_be_compacted(spark, table, rows, tmp_path):
    partitioned_table = replace(table, partition_by={"parity": "value % 2"})
    for value in range(4):
        partitioned_table.append(rows(("a", value)))
    (discovered_table,) = discover_tables(Location(spark, str(tmp_path)))
    discovered_table.compact()
    assert len(partitioned_table.read().inputFiles()) == 2
    assert_same_rows(partitioned_table.read(), [("a", value) for value in range(4)])


def test_files_per_partition_do_not_grow_with_task_count(spark, by_key, configure):
    configure({"spark.sql.shuffle.partitions": 40})
    by_key.replace(
        spark.range(0, 400, numPartitions=40).selectExpr("id % 3 AS key", "id")
    )
    assert len(by_key.read().inputFiles()) == 3


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    def get_local_path(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path)

    outer_path = get_local_path(materialize(spark.range(3)))
    with scratch_scope(spark):
        (inner_path,) = run_concurrently(
            spark, [lambda: get_local_path(materialize(spark.range(3)))]
        )
        assert inner_path.exists()
    assert outer_path.exists() and not inner_path.exists()


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(cluster_session)


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    failed, finished = threading.Event(), []

    def fail():
        failed.set()
        raise ValueError("first")

    with pytest.raises(ValueError, match="first"):
        run_concurrently(spark, [fail, lambda: finished.append(failed.wait(10))])
    assert finished == [True]
