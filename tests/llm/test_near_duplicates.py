import random
from itertools import combinations

import pyarrow as pa
import pytest

from farehouse.llm import near_duplicates
from farehouse.llm.arrays import iter_key_groups
from farehouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from farehouse.llm.shingles import MinHasher, count_overlaps, shingle_sets
from farehouse.operators.joins import BROADCAST_ROWS_SETTING
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents,
    with_conflicting_columns,
)


def shingles_by_hand(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def reference_duplicate_groups(texts: list, threshold_pct: int) -> list[tuple]:
    sets, component = list(map(shingles_by_hand, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            low, high = sorted((component[a], component[b]))
            component = [low if label == high else label for label in component]
    return [(n, len(sets[n]), label, n == label) for n, label in enumerate(component)]


def make_token_sequence(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_groups_match_all_pairs_comparison(spark, join_route):
    rng = random.Random(10)

    def perturb(words: list[str], num_edits: int) -> str:
        edit_positions = set(rng.sample(range(len(words)), num_edits))
        return " ".join(
            "other" if n in edit_positions else word for n, word in enumerate(words)
        )

    borderline = [
        perturb(make_token_sequence("a", 0, 120).split(), rng.randint(1, 3))
        for _ in range(90)
    ]
    chain = [make_token_sequence("b", 7 * step, 7 * step + 100) for step in range(20)]
    at_threshold = [make_token_sequence("c", 0, 89), make_token_sequence("c", 0, 104)]
    below_threshold = [
        make_token_sequence("d", 0, 88),
        make_token_sequence("d", 0, 104),
    ]
    shared_passage = [
        make_token_sequence("e", 0, 60) + make_token_sequence(f" own{n}", 0, 15)
        for n in range(40)
    ]
    short_texts = ["One two", "one\tTWO ", "one two three", "Ñ", "ñ"]
    texts = (
        borderline
        + chain
        + at_threshold
        + below_threshold
        + shared_passage
        + short_texts
    )
    texts += [make_token_sequence("copy", 0, 30)] * 80 + [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:3],
        LONG_TEXT + " more",
    ]
    rng.shuffle(texts)

    docs = with_conflicting_columns(
        make_documents(spark, texts), "n_shingles component_id kept node signature"
    )
    groups = find_near_duplicate_groups(
        docs, SimilarityConfig(threshold=0.85, block_rows=16)
    )
    assert_same_rows(groups, reference_duplicate_groups(texts, 85))


def test_shared_passage_does_not_create_large_candidate_buckets(spark, monkeypatch):
    inputs, original = [], near_duplicates._tiles
    monkeypatch.setattr(
        near_duplicates, "_tiles", lambda *a: inputs.append(a[0]) or original(*a)
    )
    texts = [
        make_token_sequence("common", 0, 80) + make_token_sequence(f" own{n}.", 0, 30)
        for n in range(300)
    ]
    groups = find_near_duplicate_groups(
        make_documents(spark, texts), SimilarityConfig(block_rows=8)
    )
    assert all(row.kept for row in groups.collect())
    assert inputs[0].groupBy("bucket").count().where("count > 9").isEmpty()


def test_shingle_lookup_is_limited_to_candidates_without_broadcast(
    spark, configure, monkeypatch
):
    configure({BROADCAST_ROWS_SETTING: -1})
    inputs, original = [], near_duplicates._sets_of
    monkeypatch.setattr(
        near_duplicates, "_sets_of", lambda *a: inputs.append(a[1]) or original(*a)
    )
    texts = [
        make_token_sequence("a", 0, 100),
        make_token_sequence("a", 0, 104),
        *(make_token_sequence(f"{n}.", 0, 30) for n in range(20)),
    ]
    assert_same_rows(
        find_near_duplicate_groups(make_documents(spark, texts)),
        reference_duplicate_groups(texts, 80),
    )
    assert {lookup_df.count() for lookup_df in inputs} == {2}


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    text = make_token_sequence("a", 0, 50)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (8, None),
        (9, None),
        (None, text),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [{"doc_id": n, "text": t} for n, t in rows]), "kept rows"
    )
    input_rows = docs.collect()
    assert_same_rows(drop_near_duplicates(docs), input_rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).collect() == []


def test_key_group_can_span_multiple_batches():
    batches = [
        pa.record_batch({"key": pa.array(k, "int8")}) for k in ([1, 2], [], [2], [2, 3])
    ]
    assert [group["key"].tolist() for group in iter_key_groups(batches, ["key"])] == [
        [1],
        [2, 2, 2],
        [3],
    ]


def test_minhash_estimates_jaccard_similarity():
    left, right = shingle_sets(
        pa.array(
            [make_token_sequence("a", 0, 9004), make_token_sequence("a", 3000, 12_004)]
        ),
        5,
    )
    assert count_overlaps([left], [left, right]).tolist() == [[9000, 6000]]
    hasher = MinHasher(4096, seed=1)
    num_matches = sum(
        a == b for a, b in zip(hasher.signature(left), hasher.signature(right))
    )
    assert num_matches / 4096 == pytest.approx(0.5, abs=0.03)


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_banding_bounds_false_negative_rate(threshold):
    config = SimilarityConfig(threshold)
    bands, rows_per_band = config.banding
    assert bands * rows_per_band <= config.hashes
    assert (1 - threshold**rows_per_band) ** bands <= config.miss_rate
    assert config.least_agreement <= threshold * config.hashes
