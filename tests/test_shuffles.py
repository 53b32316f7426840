"""Tests for the shuffle and storage behavior that determines how well loads scale."""

import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from farehouse.entities import TRIPS
from farehouse.models.fact import build_fact
from farehouse.models.trips import stage_trips
from farehouse.operators import asof, joins
from farehouse.operators.constraints import require_key
from farehouse.operators.dedupe import (
    deduplicate_records,
    deduplicate_by_period,
    find_new_records,
)
from farehouse.operators.shuffles import TASK_BYTES_SETTING
from farehouse.plans.queries import raw_trips_merge
from farehouse.sources.received import LINE_SCHEMA, read_export_lines
from farehouse.storage import table as tables
from farehouse.storage.filesystem import estimate_input_bytes
from farehouse.storage.scratch import materialize
from farehouse.storage.table import Table
from farehouse.streaming.live_tables import live_hourly_activity
from tests.compare import assert_same_rows
from tests.rows import (
    at,
    event,
    to_export_line,
    make_df,
    random_events,
    received,
    version,
    make_warehouse,
)


@pytest.fixture(scope="module")
def events(spark) -> DataFrame:
    """Return interleaved events for 40 trips with 10 updates each."""
    records = [event(minute, f"t{trip}") for minute in range(10) for trip in range(40)]
    return materialize(received(spark, TRIPS, records))


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def uncoalesced(configure) -> None:
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrame passed to the writer for each table overwritten during the test."""
    saved_dfs = []
    original_save = DataFrameWriter.save

    def save_spy(writer, *args, **kwargs) -> None:
        saved_dfs.append(writer._df)
        original_save(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "save", save_spy)
    return saved_dfs


def collect_id_partitions(df: DataFrame) -> set[tuple[str, int]]:
    return set(map(tuple, df.select("id", F.spark_partition_id()).collect()))


@pytest.mark.parametrize("words", [1, joins.SIEVE_WORDS])
def test_large_key_set_joins_are_exact_with_prefilter(
    spark, configure, monkeypatch, words
):
    configure(
        {joins.BROADCAST_ROWS_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    monkeypatch.setattr(joins, "SIEVE_WORDS", words)
    values = [(f"t{i // 2}", i) for i in range(400)] + [(None, 0)]
    df = make_df(spark, "id string, time int", values)
    ids = joins.KeySet.of(df.where("time < 40").select("id").distinct())
    assert_same_rows(ids.matching(df, "id"), values[:40])
    assert (ids.candidates(df.dropna(), "id").count() == 40) == (words > 1)
    keys = joins.KeySet.of(df.where("time < 41"))
    assert_same_rows(keys.others(df, "id", "time"), values[41:])


def test_large_reload_prefilters_existing_keys_and_adds_no_rows(
    events, configure, plan_of
):
    configure(
        {joins.BROADCAST_ROWS_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    new_df = find_new_records(
        events.where("id < 't2'"), events, TRIPS.raw_key, ["load_seq"]
    )
    assert re.search(
        r"Exchange hash.*BroadcastHashJoin.*LeftSemi", plan_of(new_df), re.S
    )
    assert new_df.isEmpty()


def test_initial_load_shares_shuffle_for_deduplication_and_partitioning(
    spark, slicing, plan_of
):
    records_df = materialize(received(spark, TRIPS, random_events(seed=31)))
    deduped_df = deduplicate_by_period(
        records_df, TRIPS.raw_key, ["load_seq"], F.hour("updated_at")
    )
    assert plan_of(deduped_df).count("Exchange") == {"whole": 1, "sliced": 2}[slicing]
    assert_same_rows(
        deduped_df, deduplicate_records(records_df, TRIPS.raw_key, ["load_seq"])
    )


@pytest.mark.parametrize("minutes", [[1], [1, 2, 2, 5000]])
def test_merge_flags_inserted_rows_without_join(spark, tmp_path, plan_of, minutes):
    lines = [
        (1, "trip.json", n, to_export_line(TRIPS, event(m)))
        for n, m in enumerate(minutes)
    ]
    make_df(spark, LINE_SCHEMA, lines).write.parquet(f"{tmp_path}/export_lines.parquet")
    received(spark, TRIPS, [event(0), event(1)]).write.parquet(
        f"{tmp_path}/trip_events.parquet"
    )
    merged_df = raw_trips_merge(spark, str(tmp_path))
    assert not re.search("Join|Exchange", plan_of(merged_df))
    expected = [(at(minute), minute > 1) for minute in {0, *minutes}]
    assert_same_rows(merged_df.select("updated_at", "inserted"), expected)


def test_sort_partition_count_scales_with_input_size(spark, events, configure):
    expected = stage_trips(events).collect()
    num_tasks = 2 * spark.sparkContext.defaultParallelism
    configure({TASK_BYTES_SETTING: estimate_input_bytes(events) // num_tasks + 1})
    for records_df, scale in ((events, 1), (events.union(events), 2)):
        assert stage_trips(records_df).rdd.getNumPartitions() == scale * num_tasks
        assert_same_rows(stage_trips(records_df), expected)


def test_large_key_set_matches_records_without_sort(events, configure, plan_of):
    configure(
        {joins.BROADCAST_ROWS_SETTING: -1, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    ids = joins.KeySet.of(events.where("load_seq < 3").select("id"))
    matched_df = ids.matching(events, "id")
    assert "Sort" not in plan_of(matched_df) and matched_df.count() == 30


def test_key_check_uses_hashes_and_tolerates_collisions(events, monkeypatch):
    hash_calls = []
    monkeypatch.setattr(
        F, "xxhash64", lambda *cols: hash_calls.append(cols) or F.length(cols[0])
    )
    assert require_key(events, TRIPS.raw_key, "events") == (400, 0, 0, 0)
    assert hash_calls == [tuple(TRIPS.raw_key)]


def test_table_appends_and_scratch_files_use_zstd_compression(spark, events, tmp_path):
    raw = make_warehouse(spark, tmp_path).raw(TRIPS)
    raw.append(events.where("load_seq < 80"))
    raw.append(events.where("load_seq >= 80"))
    assert all(
        name.endswith(".zstd.parquet")
        for name in (*raw.file_names(), *events.inputFiles())
    )
    assert_same_rows(raw.read(), events)


def test_batch_is_sorted_by_id_before_repartitioning_by_day(
    spark, events, tmp_path, monkeypatch, plan_of
):
    plans, original_append = [], Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df: plans.append(plan_of(df)) or original_append(table, df),
    )
    activity = live_hourly_activity(spark, str(tmp_path))
    activity.apply_batch(events, 0)
    assert "Sort [id" in plans[0]
    assert_same_rows(activity.read(), [(at(0), 400, 40, 0)])


def test_archive_with_one_file_per_core_is_read_without_shuffle(
    spark, tmp_path, plan_of
):
    num_cores = spark.sparkContext.defaultParallelism
    lines_df = spark.range(num_cores, numPartitions=num_cores).selectExpr(
        "1L AS delivery",
        "'trip.json' AS file_name",
        "id AS line_number",
        "'{}' AS line_text",
    )
    lines_df.write.parquet(f"{tmp_path}/export_lines.parquet")
    result_df = read_export_lines(spark, str(tmp_path))
    assert "Exchange" not in plan_of(result_df)
    assert_same_rows(result_df, lines_df)


@pytest.mark.parametrize("broadcast_rows", [3, 4])
def test_as_of_join_needs_no_extra_join_for_unchanged_versions(
    spark, slicing, configure, monkeypatch, plan_of, broadcast_rows
):
    configure({"spark.sql.autoBroadcastJoinThreshold": 1})
    configure({joins.BROADCAST_ROWS_SETTING: broadcast_rows})
    monkeypatch.setattr(asof, "NEGLIGIBLE_BYTE_PAIRS", 0)
    icons = ["taxi"] * 200 + ["van"] + ["taxi"] * 99 + [None] * 20
    icon_by_time = {time: icon for time, icon in enumerate(icons) if time != 100}
    versions = [("c1", time, time + 1, icon) for time, icon in icon_by_time.items()]
    joined_df = asof.join_as_of(
        make_df(
            spark, "key string, time int", [("c1", time) for time in range(-1, 322)]
        ),
        make_df(
            spark, "key string, valid_from int, valid_to int, icon string", versions
        ),
        key="key",
        at="time",
        take={"found": "icon"},
        spread_by=["time"],
    )
    strategy = {3: "SortMergeJoin", 4: "BroadcastHashJoin"}[broadcast_rows]
    assert re.findall(r"\w+Join\b", plan_of(joined_df)) == [strategy]
    assert_same_rows(
        joined_df, [("c1", time, icon_by_time.get(time)) for time in range(-1, 322)]
    )
