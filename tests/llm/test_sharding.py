import random
import zlib
from collections import defaultdict

import pytest

from farehouse.llm.sharding import assign_shards, write_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)


def group_by_shard(assignment) -> dict[int, list]:
    shards = defaultdict(list)
    for row in assignment.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_shards_are_balanced_despite_duplicate_text_skew(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(800)]
    texts += [prose(rng, 30)] * 400 + ["a few copies"] * 9
    docs = make_documents(
        spark, [{"text": t, "source": rng.choice([*"aab", None])} for t in texts]
    )
    shards = group_by_shard(assign_shards(docs, ["source", "n_chars"], shards=7))

    sizes = [sum(row.size for row in shards[shard]) for shard in range(7)]
    max_row_size = max(map(len, texts)) + 8
    assert all(abs(size - sum(sizes) / 7) <= max_row_size for size in sizes)
    assert (
        len({shard for shard, rows in shards.items() for r in rows if r.doc_id >= 1200})
        == 1
    )


def test_splits_widest_dimension_at_weighted_median_until_target_size(spark):
    docs = make_documents(
        spark, [{"text": "x" * length, "lang": "aa"} for length in range(100)]
    )
    total = sum(range(8, 108))
    shards = group_by_shard(
        assign_shards(docs, ["lang", "n_chars"], target_bytes=total // 2)
    )
    median = min(
        range(100), key=lambda split: abs(sum(range(8, 8 + split)) - total / 2)
    )
    assert sorted(row.doc_id for row in shards[0]) == list(range(median))
    assert sorted(row.doc_id for row in shards[1]) == list(range(median, 100))


def test_writes_all_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [{"doc_id": n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [rows[4], {"doc_id": None, "text": "no id"}]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "size shard slot keys point"
    )
    nan = (docs.n_chars * float("inf")).alias("nan")
    assignment = assign_shards(docs, ["source", "n_chars", nan], shards=12)
    contents = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert_same_rows(
        [
            row[:3]
            for shard_rows in group_by_shard(assignment).values()
            for row in shard_rows
        ],
        [
            (doc_id, len(content) + 8, zlib.crc32(content))
            for doc_id, content in contents
        ],
    )
    write_shards(docs, assignment, str(tmp_path / "shards"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "shards")).select("document.*"), docs
    )


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents(spark, []), ["n_chars"], shards=4).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_documents(spark, []), ["n_chars"], shards=0)
