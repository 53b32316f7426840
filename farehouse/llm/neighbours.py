"""Cosine nearest neighbour search using multi-index hashing over learned binary codes.

Each vector is encoded as its sign bits after rotations learned by iterative quantization (Gong and
Lazebnik, 2011). Codes are split into m substrings, each with its own hash table. A code within
Hamming distance r of a query has at least one substring within r // m of the query's, so probing to
that radius retrieves every such code (Norouzi, Punjani and Fleet, 2012). Candidates are then
reranked by exact cosine similarity.

The index is sharded by id so that duplicate vectors cannot cause skew. Each query block searches
every shard twice: first with a few probes to estimate the global k-th neighbour distance, then with
the radius that this distance implies. The radius therefore shrinks as the index grows.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import expand_ranges, to_utf8_buffers
from farehouse.llm.workers import arrow_column
from farehouse.storage.scratch import materialize

# Worker memory budget for one shard's vectors and hash tables, unless `shard_rows` is set.
SHARD_BYTES = 64 << 20

_ROTATION_ITERATIONS = 20
_QUERY_BLOCK_SIZE = 256
_ROWS_PER_VALUE, _PAGE_ROWS = 16, 8
_INITIAL_PROBE_RADIUS = 1


class SubstringTables:
    """One hash table per code substring, mapping substring values to row indices.

    The substring width targets about `_ROWS_PER_VALUE` rows per value. Row indices are stored in
    fixed-size pages, padded with a sentinel, so a probe can copy whole pages.
    """

    def __init__(self, codes: np.ndarray):
        self.width = int(
            np.clip(math.ceil(math.log2(len(codes) / _ROWS_PER_VALUE)), 4, 16)
        )
        self.count = -(-8 * codes.shape[1] // self.width)
        self.words = np.ascontiguousarray(codes.view(np.uint64).T)
        buckets = self._cells(codes).ravel()
        rows_per_bucket = np.bincount(buckets, minlength=self.count << self.width)
        self.sizes = -(-rows_per_bucket // _PAGE_ROWS)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.pages = np.full((self.sizes.sum(), _PAGE_ROWS), len(codes))
        slots = expand_ranges(_PAGE_ROWS * self.starts, rows_per_bucket)
        self.pages.put(slots, np.argsort(buckets) // self.count)

    def within(
        self, code: np.ndarray, get_radius: Callable[[], int]
    ) -> Iterator[np.ndarray]:
        """Yield batches of the row indices within the Hamming radius of `code`, without duplicates.

        Each batch probes with one more flipped bit. The radius may shrink between batches.
        """
        buckets = self._cells(code[None])[0]
        words = code.view(np.uint64)[:, None]
        seen = np.zeros(self.words.shape[1] + 1, bool)
        seen[-1] = True
        for flips in range(self.width + 1):
            # Any code still unseen before table t differs in at least `count * flips + t` bits.
            num_tables = (radius := get_radius()) - self.count * flips + 1
            if num_tables <= 0:
                return
            probes = (
                buckets[:num_tables, None] ^ _flip_masks(self.width, flips)
            ).ravel()
            pages = expand_ranges(self.starts.take(probes), self.sizes.take(probes))
            previously_seen = seen.copy()
            seen[self.pages.take(pages, axis=0).ravel()] = True
            new_rows = np.flatnonzero(seen != previously_seen)
            differing_bits = np.bitwise_count(self.words.take(new_rows, axis=1) ^ words)
            yield new_rows[differing_bits.sum(axis=0, dtype=np.uint32) <= radius]

    def _cells(self, codes: np.ndarray) -> np.ndarray:
        """Return a bucket id for each code and table.

        The high bits hold the table number and the low bits the substring (every `count`-th bit).
        """
        bits = np.unpackbits(codes, axis=1, count=self.count * self.width)
        planes = bits.reshape(len(codes), self.width, self.count)
        substrings = np.einsum("cpt,p->ct", planes, 1 << np.arange(self.width))
        return np.arange(self.count) << self.width | substrings


@dataclass(frozen=True)
class HashIndex:
    """Index whose `rows` hold `vec_id`, `vector` and `code` per valid vector; see `build_index`."""

    rows: DataFrame
    projection: np.ndarray
    shard_rows: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        margin: float = 2.0,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the approximate top `k` as `query_id`, `rank` (1-based), `vec_id` and `score`.

        A query's Hamming radius is the expected distance at the angle of its current k-th best
        match, plus `margin` standard deviations. At the default margin, a closer row is retrieved
        with about 98% probability regardless of the data. The score is the exact cosine similarity,
        with ties broken by the smaller id. Results exclude the query's own id and have fewer than
        `k` rows only if the index has no more. Queries that are invalid for indexing get no rows.
        """

        def probe(
            is_first_pass: bool, top_k: _TopKNeighbours, shard: _VectorBatch
        ) -> None:
            batches = shard.tables.within(top_k.code, partial(top_k.radius, margin))
            for rows in islice(
                batches, _INITIAL_PROBE_RADIUS + 1 if is_first_pass else None
            ):
                top_k.consider(rows)

        encoded = _materialize_with_codes(
            _filter_valid_vectors(queries, id_column, vector_column), self.projection
        )
        first_pass = materialize(
            _nearest(self._visit_shards(encoded, k, partial(probe, True)), k)
        )
        cutoffs = first_pass.where(F.col("rank") == k).selectExpr(
            "query_id vec_id", "score to_beat"
        )
        second_pass = self._visit_shards(
            encoded.join(cutoffs, "vec_id", "left"), k, partial(probe, False)
        )
        return _nearest(second_pass.unionByName(first_pass.drop("rank")).distinct(), k)

    def search_exactly(
        self,
        queries: DataFrame,
        k: int,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Return the exact top `k` by brute force, as the ground truth for `recall`."""

        def scan(top_k: _TopKNeighbours, shard: _VectorBatch) -> None:
            top_k.consider(np.arange(len(shard.ids)))

        encoded = _materialize_with_codes(
            _filter_valid_vectors(queries, id_column, vector_column), self.projection
        )
        return _nearest(self._visit_shards(encoded, k, scan), k)

    def _visit_shards(
        self, queries: DataFrame, k: int, search_fn: Callable
    ) -> DataFrame:
        num_cores = queries.sparkSession.sparkContext.defaultParallelism
        num_rows = self.rows.count()
        num_queries = queries.count()
        num_shards = max(
            math.ceil(num_rows / self.shard_rows), min(8, math.ceil(num_rows / 256)), 1
        )
        # More blocks mean more index replication, so only use smaller blocks to fill idle cores.
        blocks_to_fill_cores = min(
            num_cores // num_shards, num_queries // _QUERY_BLOCK_SIZE
        )
        num_blocks = max(
            math.ceil(num_queries / self.shard_rows), blocks_to_fill_cores, 1
        )
        # These partitions are small but CPU-heavy, so Spark must not coalesce them by size.
        num_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_tasks = min(2 * num_blocks * num_shards, num_partitions)

        def distribute(
            df: DataFrame, split_key: str, splits: int, replica_key: str, replicas: int
        ):
            hashed = df.withColumn(
                split_key, F.pmod(F.xxhash64("vec_id"), splits).cast("int")
            )
            replicated = hashed.withColumn(
                replica_key, F.explode(F.sequence(F.lit(0), F.lit(replicas - 1)))
            )
            return replicated.repartition(num_tasks, "block", "shard").groupBy(
                "block", "shard"
            )

        def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
            result = {"query_id": [], "vec_id": [], "score": []}
            batches = (
                (_VectorBatch(block), _VectorBatch(shard)) if block and shard else None
            )
            for query_index in range(len(block) if batches else 0):
                search_fn(
                    top_k := _TopKNeighbours(k, query_index, *batches), batches[1]
                )
                result["query_id"] += [top_k.query_id] * len(top_k.ids)
                result["vec_id"] += top_k.ids.tolist()
                result["score"] += top_k.scores.tolist()
            return pa.table(
                result, pa.schema(zip(result, [pa.int64(), pa.int64(), pa.float64()]))
            )

        return (
            distribute(queries, "block", num_blocks, "shard", num_shards)
            .cogroup(distribute(self.rows, "shard", num_shards, "block", num_blocks))
            .applyInArrow(search_shard, "query_id long, vec_id long, score double")
        )


def build_index(
    vectors: DataFrame,
    bits: int = 256,
    sample_rows: int = 8192,
    shard_rows: int | None = None,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> HashIndex:
    """Learn rotations from at most `sample_rows` vectors, then index all valid vectors.

    Rows are skipped if the id or vector is null, or if the vector is zero, contains a null or
    non-finite value, or does not have the most common dimension. For duplicate ids, the maximum
    vector is kept. Empty input produces an empty index. Each task holds about `shard_rows` indexed
    vectors (derived from `SHARD_BYTES` by default) and at most as many queries.
    """
    if bits < 64 or bits % 64:
        raise ValueError("Codes must have a multiple of 64 bits")
    valid_df = _filter_valid_vectors(vectors, id_column, vector_column)
    dim = valid_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 1
    same_dim_df = valid_df.where(F.size("vector") == dim)
    sample_hash = F.xxhash64(F.lit(seed), "vec_id")
    sample_rate = min(1.0, 1.1 * sample_rows / max(same_dim_df.count(), 1))
    sampled_df = same_dim_df.where(
        F.pmod(sample_hash, 1 << 52) < sample_rate * (1 << 52)
    )
    sample = sampled_df.orderBy(sample_hash, "vector").limit(sample_rows).toArrow()
    projection = learn_projection(_to_scaled_matrix(sample["vector"], dim), bits, seed)
    shard_rows = shard_rows or max(SHARD_BYTES // (8 * dim + 2 * bits), 1)
    return HashIndex(
        _materialize_with_codes(valid_df, projection), projection, shard_rows
    )


def learn_projection(sample: np.ndarray, bits: int, seed: int) -> np.ndarray:
    """Concatenate orthonormal frames, each rotated to reduce the sample's quantization error."""
    rng = np.random.default_rng(seed)
    dim = sample.shape[1]
    normalized = sample / np.linalg.norm(sample, axis=1, keepdims=True)
    centered = normalized - normalized.sum(axis=0) / max(len(normalized), 1)
    frames = []
    for start in range(0, bits, dim):
        frame = np.linalg.qr(rng.normal(size=(dim, min(dim, bits - start))))[0]
        # With too few dimensions or sample rows, all frames would converge to the same solution.
        for _ in range(_ROTATION_ITERATIONS if 32 <= dim < len(sample) else 0):
            u, _, vt = np.linalg.svd(
                centered.T @ np.sign(centered @ frame) + frame, False
            )
            frame = u @ vt
        frames.append(frame)
    return np.hstack(frames)


def recall(found: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours present in `found`, or 1 if `exact` is empty."""
    hits = found.select("query_id", "vec_id", F.lit(1).alias("hit"))
    hit_rate = exact.join(hits, ["query_id", "vec_id"], "left").agg(
        F.avg(F.zeroifnull("hit"))
    )
    return 1.0 if (value := hit_rate.first()[0]) is None else value


class _VectorBatch:
    """One index shard or query block, stored as NumPy arrays."""

    def __init__(self, table: pa.Table):
        self.ids = table["vec_id"].to_numpy()
        self.matrix = _to_scaled_matrix(table["vector"], len(table["vector"][0]))
        self.norms = np.sqrt((self.matrix * self.matrix).sum(axis=1))
        self.codes = (
            to_utf8_buffers(table["code"].combine_chunks())[0]
            .reshape(len(table), -1)
            .copy()
        )
        self.to_beat = np.full(len(table), -np.inf)
        if "to_beat" in table.column_names:
            self.to_beat = table["to_beat"].fill_null(-np.inf).to_numpy()

    @cached_property
    def tables(self) -> SubstringTables:
        return SubstringTables(self.codes)


class _TopKNeighbours:
    """The running top-k neighbours of one query within a shard."""

    def __init__(
        self, k: int, query_index: int, block: _VectorBatch, shard: _VectorBatch
    ):
        self.k = k
        self.shard = shard
        self.query_id = int(block.ids[query_index])
        self.vector = block.matrix[query_index]
        self.norm = block.norms[query_index]
        self.code = block.codes[query_index]
        self.to_beat = block.to_beat[query_index]
        self.ids = np.empty(0, np.int64)
        self.scores = np.empty(0)

    def consider(self, rows: np.ndarray) -> None:
        if not len(rows := rows[self.shard.ids[rows] != self.query_id]):
            return
        # Row-wise sums give identical vectors identical scores; a matrix product might not.
        dot_products = (self.shard.matrix[rows] * self.vector).sum(axis=1)
        scores = np.append(
            self.scores, dot_products / (self.shard.norms[rows] * self.norm)
        )
        ids = np.append(self.ids, self.shard.ids[rows])
        top_indices = np.lexsort((ids, -scores))[: self.k]
        top_indices = top_indices[scores[top_indices] >= self.to_beat]
        self.ids, self.scores = ids[top_indices], scores[top_indices]

    def radius(self, margin: float) -> int:
        bits = 8 * len(self.code)
        cosine = max([self.to_beat, *self.scores[self.k - 1 :]])
        p_flip = math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return min(
            bits,
            math.ceil(bits * p_flip + margin * math.sqrt(bits * p_flip * (1 - p_flip))),
        )


def _nearest(found: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    rank = F.row_number().over(window).alias("rank")
    return found.select("query_id", rank, "vec_id", "score").where(F.col("rank") <= k)


def _filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    vectors = df.select(F.col(id_column).cast("long"), vector_column).toDF(
        "vec_id", "vector"
    )
    is_valid_vector = F.forall("vector", is_finite) & F.exists(
        "vector", lambda value: value != 0
    )
    return vectors.where(F.col("vec_id").isNotNull() & is_valid_vector)


def _materialize_with_codes(valid_df: DataFrame, projection: np.ndarray) -> DataFrame:
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        signs = _to_scaled_matrix(vectors, len(projection)) @ projection > 0
        return pa.array(map(bytes, np.packbits(signs, axis=1)), pa.binary())

    same_dim_df = valid_df.where(F.size("vector") == len(projection))
    deduped = same_dim_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return materialize(
        deduped.withColumn("code", arrow_column(encode_vectors, "binary", "vector"))
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Stack vectors as rows, scaled by powers of two to preserve cosines and avoid overflow."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(-1, length)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@cache
def _flip_masks(width: int, flips: int) -> np.ndarray:
    return np.flatnonzero(np.bitwise_count(np.arange(1 << width)) == flips)
