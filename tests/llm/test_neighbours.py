import numpy as np
import pytest

from farehouse.llm import neighbours
from farehouse.llm.neighbours import (
    SubstringTables,
    build_index,
    learn_projection,
    recall,
)
from farehouse.storage.scratch import materialize
from tests.compare import assert_same_rows
from tests.llm.corpus import with_conflicting_columns
from tests.rows import NAN, make_df


def make_vectors(spark, rows):
    vectors = make_df(spark, "vec_id long, embedding array<double>", rows)
    return with_conflicting_columns(
        vectors, "vector code shard block score rank query_id"
    )


@pytest.mark.parametrize("rows", [1, 40, 3000])
def test_probing_finds_exactly_the_codes_within_hamming_radius(rows):
    rng = np.random.default_rng(19)
    bits = rng.random((rows, 128)) < rng.random((rows, 1)) / 2
    codes = np.packbits(bits, axis=1)
    tables = SubstringTables(codes)
    distances = (bits != bits[0]).sum(axis=1)
    for radius in range(0, 129, 3):
        matches = np.concatenate(list(tables.within(codes[0], lambda: radius)))
        assert sorted(matches) == np.flatnonzero(distances <= radius).tolist()


@pytest.mark.parametrize(("length", "spread"), [(64, 0.0), (48, 3.0), (6, 1.0)])
def test_recall_against_brute_force(spark, length, spread):
    rng = np.random.default_rng(20)
    matrix = rng.normal(size=(2000, length))
    matrix += spread * rng.normal(1, size=(10, length))[rng.integers(10, size=2000)]
    vectors = make_vectors(spark, enumerate(matrix.tolist()))
    normalized = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    cosines = normalized @ normalized.T
    expected = [
        (query_id, rank, int(vec_id), float(cosines[query_id, vec_id]))
        for query_id in range(0, 2000, 50)
        for rank, vec_id in enumerate(np.argsort(-cosines[query_id])[1:6], start=1)
    ]

    index = build_index(vectors, sample_rows=500)
    queries = vectors.where("vec_id % 50 = 0")
    approx, exact = map(
        materialize, [index.search(queries, 5), index.search_exactly(queries, 5)]
    )
    assert_same_rows(exact, expected)
    assert recall(approx, exact) >= 0.95 and approx.count() == len(expected)
    assert all(
        r.score == pytest.approx(cosines[r.query_id, r.vec_id])
        for r in approx.collect()
    )


def test_first_search_pass_prunes_candidates_from_remaining_shards(spark, monkeypatch):
    inputs, original = [], neighbours._nearest
    monkeypatch.setattr(
        neighbours, "_nearest", lambda *a: inputs.append(a[0]) or original(*a)
    )
    matrix = np.random.default_rng(24).normal(size=(2048, 64))
    vectors = make_vectors(spark, enumerate(matrix.tolist()))
    results = build_index(vectors).search(vectors.where("vec_id < 20"), 5)
    first_pass_count, total_count = (candidates.count() for candidates in inputs)
    assert results.count() == 100 and total_count - first_pass_count <= 100


def test_higher_dimension_reduces_rows_per_shard(spark):
    low_dim, high_dim = (
        build_index(make_vectors(spark, [(0, [1.0] * n)]), bits=64) for n in (8, 2048)
    )
    assert (
        8 * 2048 * high_dim.shard_rows
        <= neighbours.SHARD_BYTES
        < 8 * 2048 * low_dim.shard_rows
    )


def test_search_skips_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [NAN, 1.0],
        [float("inf"), 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [(9, [1.0, 0.0]), (8, [1e300, 0.0]), (7, [1e-300, 0.0]), (10, [-2.0, 0.0])]
    vectors = make_vectors(
        spark, [*enumerate(invalid), *rows, rows[0], (None, [1.0, 0.0])]
    )
    results = build_index(vectors, shard_rows=2).search(vectors, 5)
    assert_same_rows(
        results.where("query_id NOT IN (7, 8)"),
        [(9, 1, 7, 1.0), (9, 2, 8, 1.0), (9, 3, 10, -1.0)]
        + [(10, 1, 7, -1.0), (10, 2, 8, -1.0), (10, 3, 9, -1.0)],
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_vectors(spark, [])
    results = build_index(empty_df).search(empty_df, 5)
    assert results.collect() == [] and recall(results, results) == 1


def test_learned_rotations_are_orthonormal_and_quantize_better_than_random_ones():
    sample = np.random.default_rng(21).normal(size=(2000, 32)) * np.linspace(0.2, 3, 32)
    learned = learn_projection(sample, 64, 0)
    baseline = learn_projection(sample[:0], 64, 0)
    assert learned[:, 32:].T @ learned[:, 32:] == pytest.approx(np.eye(32), abs=1e-9)
    assert np.abs(sample @ learned).sum() > np.abs(sample @ baseline).sum()
