import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from farehouse.operators import asof, joins, timeline
from farehouse.operators.components import connected_components
from farehouse.operators.constraints import KeyViolationError, check_key, require_key
from farehouse.operators.dedupe import deduplicate_records, find_new_records
from farehouse.operators.skew import HOT_KEY_SETTING
from farehouse.operators.timeline import Timeline
from tests.compare import assert_same_rows
from tests.rows import make_df


@pytest.fixture(params=["broadcast", "shuffled"])
def join_route(request, configure) -> None:
    if request.param == "shuffled":
        configure(
            {
                joins.BROADCAST_ROWS_SETTING: -1,
                "spark.sql.autoBroadcastJoinThreshold": -1,
            }
        )


def test_timeline_measures_match_native_window_functions(spark, slicing):
    choose = random.Random(3).choice
    keys = ["heavy"] * 10 + [None] * 8 + list("abcd")
    times = [None, *range(90)]
    rows = [(choose(keys), choose(times), i, choose([None, 1, 5])) for i in range(400)]
    schema = "key string, time int, arrival int, value int"
    deduplicated_rows = {row[:2]: row for row in reversed(rows)}.values()
    # Filter out a time range so that some slices are empty.
    predicate = ~F.col("time").between(20, 50) | F.col("time").isNull()

    source = Timeline.of(
        make_df(spark, schema, rows), ["key"], ["time"], arrival=["arrival"]
    )
    annotated = source.where(predicate).annotate(
        before=timeline.lag(F.struct("value")),
        after=timeline.lead("arrival"),
        lowest=timeline.total(F.min, "arrival"),
        so_far=timeline.sum_before("value"),
        position=timeline.row_index(),
        size=timeline.row_count(),
    )

    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("time")
    expected = make_df(spark, schema, deduplicated_rows).where(predicate)
    expected = expected.select(
        "*",
        F.lag(F.struct("value")).over(ordered_window),
        F.lead("arrival").over(ordered_window),
        F.min("arrival").over(key_window),
        F.sum(F.zeroifnull("value")).over(ordered_window) - F.zeroifnull("value"),
        F.row_number().over(ordered_window) - 1,
        F.count("*").over(key_window),
    )
    assert (source.sliced is not None) == (slicing == "sliced")
    assert_same_rows(annotated.rows, expected)


def test_hot_key_is_split_across_partitions(spark, configure):
    configure(
        {HOT_KEY_SETTING: 2000, "spark.sql.adaptive.coalescePartitions.enabled": False}
    )
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 500) AS key", "id AS time"
    )
    numbered = (
        Timeline.of(df, ["key"], ["time"]).annotate(position=timeline.row_index()).rows
    )
    partitions = numbered.where("key = -1 AND position * 3 = time").groupBy(
        F.spark_partition_id()
    )
    sizes = [row["count"] for row in partitions.count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 4000


@pytest.mark.parametrize("fan_out", [3, 8, 1000])
def test_as_of_join_matches_valid_version(
    spark, monkeypatch, configure, slicing, fan_out
):
    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr(asof, "NEGLIGIBLE_BYTE_PAIRS", 0)
    monkeypatch.setattr(asof, "SHORT_HISTORY", fan_out)
    monkeypatch.setattr(asof, "FAN_OUT", fan_out)
    rng = random.Random(fan_out)
    versions = [
        ("odd", None, 3, -1),
        ("odd", 9, 5, -2),
        ("odd", 5, 5, -3),
        ("odd", 5, 7, -4),
    ]
    for key, num_versions in {"long": 70, "nine": 9, "four": 4, "one": 1}.items():
        starts = sorted(rng.sample(range(5, 200, 2), num_versions))
        ends = [start - rng.choice([0, 0, 1]) for start in starts[1:]] + [None]
        versions += [(key, start, end, start) for start, end in zip(starts, ends)]
    keys = ["long", "nine", "four", "one", "odd", "unknown", None]
    events = [(key, time) for key in keys for time in [None, *range(205)]]

    def get_label_as_of(key, time):
        for version_key, start, end, label in versions:
            if (
                version_key == key
                and None not in (time, start)
                and start <= time < (end or 999)
            ):
                return label
        return None

    joined = asof.join_as_of(
        make_df(spark, "key string, time int", events),
        make_df(spark, "key string, valid_from int, valid_to int, label int", versions),
        key="key",
        at="time",
        take={"found": "label"},
        spread_by=["time"],
    )
    assert_same_rows(
        joined, [(key, time, get_label_as_of(key, time)) for key, time in events]
    )


def test_connected_components_handles_long_chains_with_unordered_ids(spark):
    nodes = random.Random(5).sample(range(10_000), 500)
    chains = [nodes[:400], nodes[400:498], nodes[498:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [edges[0], edges[-1][::-1], (nodes[0], nodes[399]), (-1, -1)]
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges)), expected
    )


def test_min_before_propagates_across_slices(spark, slicing):
    values = [(37 * time) % 101 + 100 - time for time in range(100)]
    df = make_df(
        spark, "key string, time int, value int", zip("a" * 100, range(100), values)
    )
    result_df = (
        Timeline.of(df, ["key"], ["time"])
        .annotate(low=timeline.min_before("value"))
        .rows
    )
    expected = [(time, min(values[:time], default=None)) for time in range(100)]
    assert_same_rows(result_df.select("time", "low"), expected)


def test_deduplication_keeps_first_record_for_hot_keys(spark, slicing):
    rows = [("copied" if n % 2 else f"id {n % 40}", n % 3, -n) for n in range(300)]
    df = make_df(spark, "id string, time int, line int", rows)
    expected = {row[:2]: row for row in rows}.values()
    assert_same_rows(deduplicate_records(df, ["id", "time"], ["line"]), expected)


def test_find_new_records_deduplicates_and_skips_existing_keys(spark, join_route):
    target = make_df(
        spark, "id string, time int, value string", [("a", 0, "old"), ("a", 1, "old")]
    )
    incoming = make_df(
        spark,
        "id string, time int, value string, line int",
        [
            ("a", 1, "altered", 1),
            ("a", 2, "second", 3),
            ("a", 2, "first", 2),
            ("A", 1, "case", 4),
        ],
    )
    new_records = find_new_records(incoming, target, ["id", "time"], ["line"])
    assert_same_rows(new_records, [("a", 2, "first"), ("A", 1, "case")])


def test_salted_join_matches_unsalted_join(spark):
    left = make_df(spark, "key int, side string", zip([0, 0, 7, -1, None], "abcde"))
    right = spark.range(2000).selectExpr(
        "id", "int(if(id % 3 = 0, 0, nullif(id, 1))) AS key"
    )
    salted = joins.salted_left_join(left, right, "key", spread_by="id")
    assert_same_rows(salted, left.join(right, "key", "left"))


def test_filter_by_ids_returns_exact_matches(spark, join_route):
    history = spark.range(20_000).selectExpr("id AS number", "string(id div 2) AS id")
    ids = make_df(
        spark,
        "id string",
        [(str(n),) for n in [700, *range(700, 12_000, 7)]] + [(None,)],
    )
    matched = joins.filter_by_ids(history, joins.broadcast_if_small(ids))
    assert_same_rows(
        matched, [(n, str(n // 2)) for n in range(1400, 20_000) if n // 2 % 7 == 0]
    )


def test_key_checks_count_violations_by_type(spark):
    keys = [("a", 1)] * 3 + [("A", 1), (None, 1), (None, 1), ("b", None), (None, None)]
    df = make_df(spark, "id string, time int", keys)
    assert check_key(df, ["id", "time"]) == (8, 3, 2, 1)
    assert require_key(df.limit(0), ["id", "time"], "things") == (0, 0, 0, 0)
    with pytest.raises(KeyViolationError, match="things"):
        require_key(df, ["id", "time"], "things")
