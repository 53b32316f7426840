"""Near-duplicate document detection using MinHash, LSH banding and connected components.

1. Compute signatures in one pass over the texts. Documents with identical shingle sets are
   collapsed into a single node.
2. Assign signatures that match on an entire band to the same LSH bucket.
3. Compare each document with the most central member of each of its buckets and verify the best
   match. This connects a duplicate cluster of any size with one set comparison per member.
4. Exhaustively compare buckets that still contain multiple components, in bounded-size tiles: first
   by signature, then by shingle set for members whose signatures matched. Each tile emits a
   spanning forest rather than all pairs, and pairs within a bucket's largest component are skipped.
   Buckets oversized by shared boilerplate are first pruned of members with too much unique text.

Bucket sizes are never capped, and every link is verified against the full shingle sets.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farehouse.llm.arrays import iter_key_groups, to_utf8_buffers
from farehouse.llm.shingles import MinHasher, count_overlaps, shingle_sets
from farehouse.llm.workers import arrow_column
from farehouse.operators.components import connected_components
from farehouse.operators.joins import (
    broadcast_if_small,
    is_broadcastable,
    skew_join_condition,
)
from farehouse.storage.scratch import materialize

Tile = dict[str, np.ndarray]

_TILE_KEY = ("bucket", "left_block", "right_block")
_CANDIDATE_COLUMNS = ("bucket", "node", "component", "n_shingles")
# When sizing tiles, this many shingles count as one additional row.
_SHINGLES_PER_ROW = 1024


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of
    at least `threshold`. Banding and the signature check each have a false negative rate of at most
    `miss_rate` at the threshold, and much lower for more similar pairs. `block_rows` is the number
    of rows per tile side; it bounds memory usage and does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    hashes: int = 256
    miss_rate: float = 1e-5
    seed: int = 0
    block_rows: int = 1024

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle needs a word"
            )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The band count and band width, using the widest bands that satisfy `miss_rate`."""
        for band_width in range(self.hashes, 0, -1):
            for num_bands in range(1, self.hashes // band_width + 1):
                if (1 - self.threshold**band_width) ** num_bands <= self.miss_rate:
                    return num_bands, band_width
        raise ValueError(
            f"{self.hashes} hashes are too few for a threshold of {self.threshold}"
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum number of matching signature positions for a pair to be verified."""
        n, p = self.hashes, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1))
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def is_met(self, overlap, size_sum):
        """Check the Jaccard threshold from the overlap and summed set sizes, using integer math."""
        ratio = Fraction(self.threshold).limit_denominator(1_000_000)
        return overlap * ratio.denominator >= (size_sum - overlap) * ratio.numerator


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row of `docs`.

    `component_id` is the smallest id in the connected component, and that document is kept. Texts
    are compared in full. Rows with a null id, null text or no words are never linked and always
    kept. Each id is assumed to identify one text, so duplicate rows get the same result. Empty
    input returns no rows.
    """
    texts = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.col(text_column).cast("string").alias("text"),
    )
    sketches = materialize(_compute_sketches(texts, similarity))
    num_docs = sketches.count()
    is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    sketches = sketches.withColumn(
        "set_digest", F.when(is_eligible, F.col("set_digest"))
    )
    exact_duplicates = materialize(
        sketches.where(is_eligible)
        .groupBy("set_digest")
        .agg(F.min("doc_id").alias("first_copy"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    sketches = _join_on_skewed_key(
        sketches, broadcast_if_small(exact_duplicates), "set_digest", "left"
    ).withColumn("node", F.coalesce("first_copy", "doc_id"))

    distinct_sketches = sketches.where(is_eligible & (F.col("node") == F.col("doc_id")))
    candidates = materialize(_find_lsh_candidates(distinct_sketches, similarity))
    if not is_broadcastable(candidates) and 2 * candidates.count() < num_docs:
        # Filter once up front: each of up to three shingle set lookups would shuffle all texts.
        texts = materialize(_select_node_texts(candidates.select("node"), texts))
    components = connected_components(
        _find_links_to_centers(candidates, texts, similarity)
    )
    remaining_links = materialize(
        _find_remaining_links(candidates, components, texts, similarity)
    )
    if not remaining_links.isEmpty():
        components = connected_components(components.union(remaining_links))

    return _with_component(sketches, components).select(
        "doc_id",
        "n_shingles",
        F.col("component").alias("component_id"),
        F.col("component").eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the full rows kept by `find_near_duplicate_groups`, deduplicated by id."""
    groups = find_near_duplicate_groups(docs, similarity, id_column, text_column)
    duplicate_ids = materialize(
        groups.groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("rows"))
        .where("NOT kept OR rows > 1")
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return docs.join(broadcast_if_small(ids), docs[id_column] == ids["doc_id"], how)

    unique_docs = filter_by_ids(duplicate_ids, "anti")
    repeated_ids = duplicate_ids.where("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_ids, "semi").dropDuplicates([id_column])
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> pa.Array:
        hasher = MinHasher(similarity.hashes, similarity.seed)
        rows = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                hasher.signature(shingles),
            )
            for shingles in shingle_sets(batch, similarity.shingle_words)
        ]
        fields = {
            "n_shingles": pa.int64(),
            "set_digest": pa.binary(),
            "signature": pa.binary(),
        }
        return pa.array(rows, pa.struct(fields))

    schema = "struct<n_shingles: long, set_digest: binary, signature: binary>"
    sketches = texts.select(
        "doc_id", arrow_column(sketch_batch, schema, "text").alias("sketch")
    )
    return sketches.select("doc_id", "sketch.*")


def _find_lsh_candidates(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return nodes that share a bucket, with their `buckets` and `centrality` (summed sizes)."""
    num_bands, band_width = similarity.banding
    bucket_keys = [
        F.xxhash64(
            F.lit(band), F.substring("signature", band * band_width + 1, band_width)
        )
        for band in range(num_bands)
    ]
    members = sketches.select(
        "node", F.posexplode(F.array(*bucket_keys)).alias("band", "bucket")
    )
    shared_buckets = materialize(members.groupBy("bucket").count().where("count > 1"))
    nodes = (
        _join_on_skewed_key(members, broadcast_if_small(shared_buckets), "bucket")
        .groupBy("node")
        .agg(
            F.collect_set(F.struct("bucket", "band")).alias("buckets"),
            F.sum("count").alias("centrality"),
        )
    )
    node_sketches = sketches.select("node", "n_shingles", "signature")
    return node_sketches.join(nodes, "node").dropDuplicates(["node"])


def _find_links_to_centers(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def count_matches(left: pa.Array, right: pa.Array) -> pa.Array:
        equal = _decode_signatures(left, similarity) == _decode_signatures(
            right, similarity
        )
        return pa.array(equal.sum(axis=1, dtype=np.int32))

    def meets_threshold(left: pa.Array, right: pa.Array) -> pa.Array:
        results = [
            similarity.is_met(
                len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)
            )
            for a, b in zip(
                _decode_shingle_sets(left.to_pylist()),
                _decode_shingle_sets(right.to_pylist()),
            )
        ]
        return pa.array(results, pa.bool_())

    members = candidates.select("node", "centrality", "signature", F.inline("buckets"))
    centers = members.groupBy("bucket").agg(
        F.max(F.struct("centrality", "node", "signature")).alias("centre")
    )
    match_count = arrow_column(
        count_matches, "int", "signature", "centre.signature"
    ).alias("agreeing")
    best_center = F.max_by("centre.node", F.struct("agreeing", "centre.node"))
    pairs = materialize(
        _join_on_skewed_key(members, centers, "bucket")
        .where("node != centre.node")
        .select("node", "centre", match_count)
        .groupBy("node")
        .agg(best_center.alias("other"), F.max("agreeing").alias("agreeing"))
        .where(F.col("agreeing") >= similarity.least_agreement)
    )
    sets = _sets_of(
        pairs.select(F.explode(F.array("node", "other"))), texts, similarity
    )
    set_pairs = _join_on_skewed_key(
        _join_on_skewed_key(pairs, sets, "node"), sets.toDF("other", "others"), "other"
    )
    verified_pairs = set_pairs.where(
        arrow_column(meets_threshold, "boolean", "shingles", "others")
    )
    return verified_pairs.select("node", "other")


def _find_remaining_links(
    candidates: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Find links between components whose members share a bucket and are near duplicates."""
    members = materialize(_with_component(candidates, components)).select(
        "node", "component", "n_shingles", "signature", F.inline("buckets")
    )
    members = _prune_unmatchable_members(members, texts, similarity)
    tiles = _tiles(members, F.lit(1), similarity)
    matches = materialize(
        _map_tiles(tiles, _verify_signatures, _CANDIDATE_COLUMNS, similarity)
    )
    if matches.isEmpty():
        return components.limit(0)
    tiles = _tiles(matches, 1 + F.col("n_shingles") / _SHINGLES_PER_ROW, similarity)
    tiles = _join_on_skewed_key(
        tiles, _sets_of(matches.select("node"), texts, similarity), "node"
    )
    return _map_tiles(tiles, _confirm_links, ("node", "component"), similarity)


def _prune_unmatchable_members(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Remove members of oversized buckets that cannot match any other member.

    A shingle unique to one member cannot be in any intersection, so too many unique shingles rule
    out every match. This filter is exact and replaces a quadratic comparison with one aggregation.
    """
    oversized = materialize(
        _split_buckets_into_blocks(members, F.lit(1), similarity).where(
            F.col("outer") > 1
        )
    )
    if oversized.isEmpty():
        return members
    flagged = _join_on_skewed_key(
        members, oversized.selectExpr("bucket", "true AS crowd"), "bucket", "left"
    )

    def unpack_shingles(encoded: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(encoded)
        return pa.ListArray.from_arrays(offsets // 8, data.view(np.int64).copy())

    unique_shingle_counts = (
        _sets_of(flagged.where("crowd").select("node"), texts, similarity)
        .select(
            "node",
            F.explode_outer(arrow_column(unpack_shingles, "array<long>", "shingles")),
        )
        .groupBy("col")
        .agg(F.min("node").alias("node"), F.count("*").alias("owners"))
        .groupBy("node")
        .agg(F.count_if(F.col("owners") == 1).alias("own"))
    )
    max_overlap = F.col("n_shingles") - F.zeroifnull("own")
    may_link = F.isnull("crowd") | similarity.is_met(
        max_overlap, F.col("n_shingles") + max_overlap
    )
    with_counts = _join_on_skewed_key(
        flagged, materialize(unique_shingle_counts), "node", "left"
    )
    return with_counts.where(may_link).select(*members.columns)


def _split_buckets_into_blocks(
    members: DataFrame, room: Column, similarity: SimilarityConfig
) -> DataFrame:
    """Compute block counts for each bucket with multiple components, weighting members by `room`.

    `main` is the largest component, `inner` its block count, and `outer` the count for the rest.
    """
    component_sizes = members.groupBy("bucket", "component").agg(
        F.sum(F.ceil(room)).alias("room")
    )
    return (
        component_sizes.groupBy("bucket")
        .agg(
            F.max(F.struct("room", "component")).alias("main"),
            F.sum("room").alias("room"),
        )
        .where("room > main.room")
        .select(
            "bucket",
            F.col("main.component").alias("main"),
            F.ceil((F.col("room") - F.col("main.room")) / similarity.block_rows).alias(
                "outer"
            ),
            F.ceil(F.col("main.room") / similarity.block_rows).alias("inner"),
        )
    )


def _tiles(members: DataFrame, room: Column, similarity: SimilarityConfig) -> DataFrame:
    """Replicate bucket members into tiles so that every cross-component pair shares a tile.

    Members outside the bucket's largest component are hashed to the leading (outer) blocks, and the
    largest component to the rest. A tile pairs an outer block with itself or a later block.
    """
    in_main = F.col("component") == F.col("main")
    node_hash = F.xxhash64("node")
    outer, inner = F.col("outer"), F.col("inner")
    block = F.when(in_main, outer + F.pmod(node_hash, inner)).otherwise(
        F.pmod(node_hash, outer)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(in_main, outer).otherwise(outer + inner) - 1
    )
    return (
        _join_on_skewed_key(
            members, _split_buckets_into_blocks(members, room, similarity), "bucket"
        )
        .select(
            *members.columns,
            block.alias("block"),
            F.explode(partner_blocks).alias("partner"),
        )
        .withColumn("left_block", F.least("block", "partner"))
        .withColumn("right_block", F.greatest("block", "partner"))
        .drop("partner")
    )


def _map_tiles(
    tiles: DataFrame,
    compare: Callable,
    columns: tuple[str, ...],
    similarity: SimilarityConfig,
) -> DataFrame:
    """Apply `compare` to each tile and return the distinct integer rows it produces.

    Most tiles are small, so they are sent to Python in sorted batches rather than one at a time.
    """

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_key_groups(batches, _TILE_KEY):
            sides = [
                np.flatnonzero(tile["block"] == tile[side][0]) for side in _TILE_KEY[1:]
            ]
            if all(map(len, sides)) and len(
                results := compare(tile, *sides, similarity)
            ):
                yield pa.record_batch(
                    list(np.array(results, np.int64).T), names=columns
                )

    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = tiles.repartition(num_partitions, *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY
    )
    return sorted_df.mapInArrow(
        compare_tiles, ", ".join(f"{c} long" for c in columns)
    ).distinct()


def _verify_signatures(
    tile: Tile, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
):
    """Return members with a cross-component signature match, skipping pairs from earlier bands."""
    signatures = np.frombuffer(b"".join(tile["signature"]), np.uint8).reshape(
        -1, similarity.hashes
    )
    component = tile["component"]
    band = tile["band"][0]
    width = similarity.banding[1]
    right_signatures = np.ascontiguousarray(signatures[right].T)
    is_candidate = np.zeros(len(component), bool)
    for row in left:
        equal = right_signatures == signatures[row][:, None]
        matches = equal.sum(axis=0, dtype=np.uint16) >= similarity.least_agreement
        matches &= component[right] != component[row]
        if matches.any():
            in_earlier_band = (
                equal[: band * width].reshape(band, width, len(right)).all(1).any(0)
            )
            matched_rows = right[matches & ~in_earlier_band]
            is_candidate[matched_rows] = True
            is_candidate[row] |= len(matched_rows) > 0
    return np.column_stack([tile[name][is_candidate] for name in _CANDIDATE_COLUMNS])


def _confirm_links(
    tile: Tile, left: np.ndarray, right: np.ndarray, similarity: SimilarityConfig
):
    """Return a spanning forest of the tile's components, linked by exact Jaccard similarity."""
    sizes = tile["n_shingles"]
    component = tile["component"].copy()
    overlaps = count_overlaps(
        _decode_shingle_sets(tile["shingles"][left]),
        _decode_shingle_sets(tile["shingles"][right]),
    )
    links = []
    for row, matches in zip(
        left, similarity.is_met(overlaps, sizes[left, None] + sizes[right])
    ):
        row_component, matched_components = component[row], component[right[matches]]
        if len(
            to_merge := np.unique(
                matched_components[matched_components != row_component]
            )
        ):
            links += [(other, row_component) for other in to_merge]
            component[np.isin(component, to_merge)] = row_component
    return links


def _sets_of(
    nodes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize `node` and `shingles` for `nodes` only, as shingle sets are larger than texts."""

    def encode_shingle_sets(batch: pa.Array) -> pa.Array:
        sets = shingle_sets(batch, similarity.shingle_words)
        return pa.array([shingles.tobytes() for shingles in sets], pa.binary())

    node_texts = _select_node_texts(nodes, texts)
    deduped = node_texts.groupBy(F.col("doc_id").alias("node")).agg(
        F.max("text").alias("text")
    )
    shingles = arrow_column(encode_shingle_sets, "binary", "text")
    return materialize(deduped.select("node", shingles.alias("shingles")))


def _select_node_texts(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    return texts.join(
        broadcast_if_small(nodes.toDF("doc_id").distinct()), "doc_id", "semi"
    )


def _decode_shingle_sets(encoded: Iterable[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(shingles, np.uint64) for shingles in encoded]


def _decode_signatures(column: pa.Array, similarity: SimilarityConfig) -> np.ndarray:
    return to_utf8_buffers(column)[0].reshape(-1, similarity.hashes)


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = _join_on_skewed_key(df, components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _join_on_skewed_key(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join on a key that may be skewed in `df`."""
    condition = skew_join_condition(F.col(key), F.col("_key"))
    return df.join(lookup.withColumnRenamed(key, "_key"), condition, how).drop("_key")
