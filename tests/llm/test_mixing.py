import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from farehouse.llm import mixing
from farehouse.llm.mixing import (
    Mixture,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)

MIXTURE = Mixture(weights=(3, 1, 2), volume=1.5, max_epochs=2, shards=4, tolerance=0.01)
# Sources are sorted by code point with nulls last, so their weights are 3, 1, 2 and 3.
SIZES = {"B": 1000, "a": 12_000, "é": 5000, None: 6000}
TARGETS = {"B": 2000, "a": 12_000, "é": 10_000, None: 12_000}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(12)
    rows = [
        {"text": prose(rng, num_words), "source": source}
        for source, size in SIZES.items()
        for num_words in [10, 90] * (size // 100)
    ]
    return with_conflicting_columns(
        make_documents(spark, rows), "size target taken position pos last_draw"
    )


def test_sainte_lague_matches_sequential_allocation():
    rng = random.Random(13)
    assert apportion_sainte_lague(
        np.array([53.0, 24, 23]), 7, np.full(3, 9)
    ).tolist() == [3, 2, 2]
    for _ in range(200):
        weights, caps = ([rng.randint(0, upper) for _ in range(5)] for upper in (9, 40))
        total, counts = rng.randint(0, 90), [0] * 5
        for _ in range(total):
            if eligible := [i for i in range(5) if weights[i] and counts[i] < caps[i]]:
                counts[
                    max(eligible, key=lambda i: Fraction(weights[i], 2 * counts[i] + 1))
                ] += 1
        assert (
            apportion_sainte_lague(
                np.array(weights, float), total, np.array(caps)
            ).tolist()
            == counts
        )


def test_capped_shares_redistribute_excess():
    assert allocate_capped_shares(Fraction(100), [3, 1, 2, 0], [10, 500, 50, 500]) == [
        10,
        40,
        50,
        0,
    ]
    assert allocate_capped_shares(Fraction(100), [1, 1], [0, 7]) == [0, 7]


@pytest.mark.parametrize("volume", [1.5, 1.0])
def test_plan_meets_source_and_shard_targets_in_whole_blocks(docs, volume):
    mixture = replace(MIXTURE, volume=volume)
    targets = (
        TARGETS
        if volume == 1.5
        else dict(zip(SIZES, [2000, 22e3 / 6, 22e3 / 3, 11_000]))
    )
    plan = plan_mix(docs, mixture).collect()
    sampled_words = Counter()
    quotas = defaultdict(Counter)
    for row in plan:
        assert (row.source_size, row.target) == (SIZES[row.source], targets[row.source])
        positions = [
            (p.epoch, p.start + n) for p in row.slices for n in range(p.length)
        ]
        assert len(set(positions)) == row.taken and all(
            e < 2 and w < row.size for e, w in positions
        )
        sampled_words[row.source] += row.taken
        for doc_slice in row.slices:
            quotas[doc_slice.shard][row.source] += doc_slice.length
    assert sampled_words == pytest.approx(targets, abs=20)
    for quota in quotas.values():
        assert all(num_words % 20 == 0 for num_words in quota.values())
        assert quota.total() == volume * 24_000 / 4
        assert quota == pytest.approx(
            {s: target / 4 for s, target in targets.items()}, abs=30
        )
    assert_same_rows(plan_mix(docs.repartition(5), mixture), plan)


def test_mix_samples_whole_documents_according_to_plan(docs):
    mixture = replace(MIXTURE, weights={"a": 1, "é": 2}, volume=0.5)
    plan = plan_mix(docs, mixture).collect()
    copies = {row.doc_id: int(row.taken / row.size + 0.5) for row in plan}
    expected = [row for row in docs.collect() for _ in range(copies[row.doc_id])]
    assert set(copies.values()) == {0, 1, 2}
    assert_same_rows(mix_documents(docs, mixture), expected)
    assert set(mix_documents(docs, replace(mixture, seed=1)).collect()) != set(expected)


def test_handles_edge_case_texts_and_duplicate_rows(spark):
    rows = [
        {"doc_id": n, "text": text, "source": str(n)}
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    plan = sorted(plan_mix(make_documents(spark, [*rows, rows[4]]), MIXTURE).collect())
    assert [row.size for row in plan] == [0, 0, 0, 2, 1, 1, 3, 60_000]
    assert [row.taken for row in plan] == [0, 0, 0, 4, 2, 2, 6, 89_996]


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_empty_or_blank_input_produces_empty_mix(spark, texts):
    plan = plan_mix(make_documents(spark, texts), MIXTURE)
    assert_same_rows(plan.select("target", "taken"), [(0.0, 0)] * len(texts))
    assert mix_documents(make_documents(spark, texts), MIXTURE).collect() == []


@pytest.mark.parametrize(
    "weights", [(3, 1, 2), {"s0": 1, "s1": 5, "🚗": 2, None: 1, "absent": 9}]
)
def test_targets_match_with_and_without_broadcast(
    spark, configure, monkeypatch, weights
):
    rng = random.Random(25)
    names = [None, "", "\uffee", "🚗", *["s0"] * 15, *(f"s{i}" for i in range(25))]
    rows = [
        {"text": "w " * rng.randint(0, 300), "source": rng.choice(names)}
        for _ in range(600)
    ]
    docs = make_documents(spark, [*rows, {"text": None, "source": "wordless"}])
    mixture = Mixture(
        weights, volume=1.5, max_epochs=2, shards=4, block_words=8, tolerance=1
    )

    def collect_source_totals() -> list[tuple]:
        plan = (
            plan_mix(docs, mixture)
            .groupBy("source", "source_size", "target")
            .sum("taken")
        )
        return list(zip(*plan.orderBy("source").collect()))

    expected = collect_source_totals()
    monkeypatch.setattr(mixing, "BROADCAST_QUOTAS", 0)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sources, sizes, targets, sampled = collect_source_totals()
    assert [sources, sizes] == expected[:2] and targets == pytest.approx(expected[2])
    blocks = apportion_sainte_lague(
        np.array(targets), sum(sampled) // 8, 2 * np.array(sizes) // 8
    )
    assert list(sampled) == (8 * blocks).tolist()
    assert sampled == pytest.approx(targets, abs=8)
