"""Partition documents into shards of similar byte size using a k-d tree over their metadata.

Documents with similar metadata are co-located, so filtering by language or length range reads few
shards. The tree is built level by level. The weighted medians of all nodes in a level are computed
together, by iteratively refining histograms over a table that excludes the text.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from farehouse.llm.ordering import with_rank
from farehouse.operators.joins import skew_join_condition
from farehouse.storage.scratch import materialize

# Storage overhead per document in bytes, on top of its text.
ROW_OVERHEAD = 8
# A group of identical texts is never split if it takes up at most this fraction of a shard.
WHOLE_GROUP_SHARE = 0.01

# Bit widths of the sort key fields, from high to low: coordinate, text hash, id hash.
_COORDINATE_BITS = 16
_TEXT_BITS = 26
_ID_BITS = 20
# Total histogram buckets collected per pass, and the minimum number per node.
_CELLS, _LEAST_CELLS = 8192, 16


@dataclass
class _SplitSearch:
    """Search state for the key that splits shards `first` to `stop - 1` into two halves.

    The key lies between `low` and `high`, and the lower half still needs `missing` bytes.
    """

    first: int
    stop: int
    dimension: int
    low: int
    high: int
    missing: float
    cut: int | None = None

    @property
    def middle(self) -> int:
        return (self.first + self.stop) // 2

    def narrow(self, buckets: Iterable[Row]) -> None:
        """Narrow the search range to the bucket containing the weighted median.

        A single-key bucket ends the search and goes to whichever half gives the better balance.
        """
        for bucket in sorted(buckets, key=lambda bucket: bucket.low):
            if bucket.size >= self.missing:
                break
            self.missing -= bucket.size
        self.low, self.high = bucket.low, bucket.high
        if bucket.low == bucket.high:
            self.cut = (
                bucket.high if 2 * self.missing >= bucket.size else bucket.low - 1
            )


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[Column | str],
    shards: int | None = None,
    target_bytes: int = 1 << 30,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Assign each row to a shard, returning `doc_id`, `size`, `text_crc32`, `shard` and `slot`.

    Nodes are split along their widest dimension until they hold `target_bytes`, or `1 / shards` of
    the total bytes if `shards` is given. Numeric dimensions are min-max scaled; others are treated
    as categorical. `slot` numbers a shard's rows from 0 in a deterministic pseudorandom order.

    Identical texts all use the minimum metadata point of their group and share a shard. To keep
    ties from skewing the shards, a group may be split, but only if it exceeds both the size of the
    largest document and `WHOLE_GROUP_SHARE` of a shard.

    Null text is treated as empty. Null and non-finite numbers are treated as the minimum of their
    dimension. Duplicate rows share a shard but get separate slots. With too few documents some
    shards stay empty, and empty input returns no rows.
    """
    if not dimensions or target_bytes < 1 or (shards is not None and shards < 1):
        raise ValueError(
            "Sharding needs a dimension and a positive number of shards or bytes"
        )
    content = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    points = materialize(
        docs.select(
            F.col(id_column).alias("doc_id"),
            (F.length(content).cast("long") + ROW_OVERHEAD).alias("size"),
            F.crc32(content).alias("text_crc32"),
            F.xxhash64(content).alias("text_hash"),
            F.array(*[_coordinate(docs, dimension) for dimension in dimensions]).alias(
                "point"
            ),
        )
    )
    stats = points.agg(
        F.max("size").alias("largest"), *_extent_aggregates("point", len(dimensions))
    ).first()
    total_bytes = stats.size or 1
    shards = shards or -(-total_bytes // target_bytes)
    max_group_bytes = max(stats.largest or 0, WHOLE_GROUP_SHARE * total_bytes / shards)

    # Each tree node is identified by its first shard.
    assigned = materialize(_with_sort_keys(points, stats, max_group_bytes)).withColumn(
        "shard", F.lit(0)
    )
    nodes = {0: shards}
    while nodes := {first: stop for first, stop in nodes.items() if stop - first > 1}:
        splits = _find_splits(assigned, nodes, len(dimensions), shards)
        assigned = _apply_splits(assigned, splits, shards)
        nodes = {s.first: s.middle for s in splits} | {s.middle: s.stop for s in splits}
    assigned = assigned.select("doc_id", "size", "text_crc32", "shard")
    return with_rank(assigned, "slot", "shard", by=["doc_id", "text_crc32"])


def write_shards(
    docs: DataFrame, assignment: DataFrame, path: str, id_column: str = "doc_id"
) -> None:
    """Write each document as a `document` struct to Parquet, partitioned by shard.

    A large shard is written by multiple tasks, each handling a sorted range of slots. Rows with the
    same id are assumed to be duplicates.
    """
    structs = docs.select(F.col(id_column).alias("id"), F.struct("*").alias("document"))
    joined = assignment.join(
        structs.dropDuplicates(["id"]), F.col("doc_id").eqNullSafe(F.col("id"))
    )
    ordered = joined.select("shard", "slot", "document").orderBy("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)


def _coordinate(docs: DataFrame, dimension: Column | str) -> Column:
    value = F.col(dimension) if isinstance(dimension, str) else dimension
    if not isinstance(docs.select(value).schema[0].dataType, NumericType):
        return F.xxhash64(value).cast("double")
    number = value.cast("double")
    return F.when(F.abs(number) < float("inf"), number)


def _extent_aggregates(array_column: str, num_dimensions: int) -> list[Column]:
    """Build aggregate expressions for the total bytes and the min and max of each dimension."""
    values = [F.col(array_column)[dimension] for dimension in range(num_dimensions)]
    return [
        F.sum("size").alias("size"),
        F.array(*map(F.min, values)).alias("lows"),
        F.array(*map(F.max, values)).alias("highs"),
    ]


def _with_sort_keys(points: DataFrame, stats: Row, max_group_bytes: float) -> DataFrame:
    """Add `keys`, with one sort key per dimension. Rows with equal keys always share a shard."""
    groups = (
        points.groupBy(F.col("text_hash").alias("group"))
        .agg(
            F.count("*").alias("copies"),
            F.sum("size").alias("bytes"),
            F.min("point").alias("at"),
        )
        .where("copies > 1")
    )
    joined = points.join(
        groups, skew_join_condition(F.col("text_hash"), F.col("group")), "left"
    )
    salt = F.when(
        F.col("bytes") > max_group_bytes, F.pmod(F.xxhash64("doc_id"), 1 << _ID_BITS)
    )
    tiebreaker = F.shiftleft(
        F.pmod("text_hash", 1 << _TEXT_BITS), _ID_BITS
    ) + salt.otherwise(0)

    def build_sort_key(dimension: int) -> Column:
        low = stats.lows[dimension] or 0.0
        high = stats.highs[dimension] or 0.0
        value = F.coalesce(F.coalesce("at", "point")[dimension], F.lit(low))
        # Halve before subtracting to avoid overflow with very large doubles.
        scaled = (value / 2 - low / 2) / ((high / 2 - low / 2) or 1.0)
        quantized = F.floor(scaled * ((1 << _COORDINATE_BITS) - 1))
        return F.shiftleft(quantized, _TEXT_BITS + _ID_BITS) + tiebreaker

    keys = F.array(*map(build_sort_key, range(len(stats.lows))))
    return joined.select("doc_id", "size", "text_crc32", keys.alias("keys"))


def _find_splits(
    assigned: DataFrame, nodes: dict[int, int], num_dimensions: int, shards: int
) -> list[_SplitSearch]:
    """Find the weighted median along the widest dimension of each non-empty node.

    A node with an odd number of shards is split in proportion to its children's shard counts.
    """
    splits = []
    for node in (
        assigned.groupBy("shard")
        .agg(*_extent_aggregates("keys", num_dimensions))
        .collect()
    ):
        if node.shard in nodes:
            first, stop = node.shard, nodes[node.shard]
            widest = max(
                range(num_dimensions), key=lambda d: node.highs[d] - node.lows[d]
            )
            lower_half_bytes = node.size * ((stop - first) // 2) / (stop - first)
            low, high = node.lows[widest], node.highs[widest]
            splits.append(
                _SplitSearch(first, stop, widest, low, high, lower_half_bytes)
            )
    while pending := [split for split in splits if split.cut is None]:
        buckets_by_node = {split.first: [] for split in pending}
        for bucket in _histograms(assigned, pending, shards).collect():
            buckets_by_node[bucket.shard].append(bucket)
        for split in pending:
            split.narrow(buckets_by_node[split.first])
    return splits


def _histograms(
    assigned: DataFrame, splits: list[_SplitSearch], shards: int
) -> DataFrame:
    num_buckets = max(_CELLS // len(splits), _LEAST_CELLS)
    low = _lookup_by_node({s.first: s.low for s in splits}, shards)
    high = _lookup_by_node({s.first: s.high for s in splits}, shards)
    width = _lookup_by_node(
        {s.first: (s.high - s.low) // num_buckets + 1 for s in splits}, shards
    )
    key = F.col("key")
    return (
        assigned.withColumn("key", _split_key(splits, shards))
        .withColumn("key", F.when(key.between(low, high), key))
        .groupBy("shard", F.call_function("div", key - low, width))
        .agg(
            F.sum("size").alias("size"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .where(F.col("low").isNotNull())
    )


def _apply_splits(
    assigned: DataFrame, splits: list[_SplitSearch], shards: int
) -> DataFrame:
    """Reassign each row to the lower or upper child of its node."""
    threshold = _lookup_by_node({s.first: s.cut for s in splits}, shards)
    upper_half = _lookup_by_node({s.first: s.middle for s in splits}, shards).cast(
        "int"
    )
    child = F.when(_split_key(splits, shards) > threshold, upper_half).otherwise(
        F.col("shard")
    )
    # Using explode stops the optimizer from inlining each level's expression into the next.
    return assigned.withColumn("shard", F.explode(F.array(child)))


def _split_key(splits: list[_SplitSearch], shards: int) -> Column:
    return F.get(
        "keys",
        _lookup_by_node({s.first: s.dimension for s in splits}, shards).cast("int"),
    )


def _lookup_by_node(values: dict[int, int], shards: int) -> Column:
    """Return the value for the row's node, or null. The lookup table is one literal in the plan."""
    serialized = ",".join(str(values.get(first, "")) for first in range(shards))
    return F.get(
        F.split(F.lit(serialized), ",").try_cast("array<long>"), F.col("shard")
    )
