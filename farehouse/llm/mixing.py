"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

Blocks are allocated to sources by highest quotient and assigned to shards in allocation order, so
each shard has integer quotas close to the overall proportions. A source fills its blocks from its
documents in a seeded random order, and starts a new epoch in the same order only after all its
documents have been used.

When there are too many sources for the driver, such as the hosts of a web crawl, apportionment runs
on the executors: every quotient that reaches a common divisor gets a block. This still selects the
highest quotients, but the total block count follows from the divisor instead of being fixed.
"""

import heapq
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.arrays import to_utf8_buffers
from farehouse.llm.ordering import with_running_total, with_sorted_rank
from farehouse.llm.workers import arrow_column
from farehouse.operators.joins import broadcast_if_small
from farehouse.storage.scratch import materialize

# Maximum number of quotas (one per source and shard) to compute on the driver and broadcast.
BROADCAST_QUOTAS = 250_000

_QUOTA_SCHEMA = pa.schema(
    {
        "quota_source": pa.string(),
        "source_size": pa.int64(),
        "target": pa.float64(),
        "quotas": pa.list_(
            pa.struct(
                {
                    "shard": pa.int32(),
                    "blocks": pa.int64(),
                    "start": pa.int64(),
                    "stop": pa.int64(),
                }
            )
        ),
    }
)


@dataclass(frozen=True)
class Mixture:
    """Configuration for mixing sources.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence that
    is cycled over the sources in code point order, nulls last. The total word budget is `volume`
    times the corpus word count. Each source is capped at `max_epochs` times its own word count, and
    any excess is redistributed among the other sources.

    The block size is `block_words`, reduced as needed so that one block is at most `tolerance`
    times the smallest target.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    shards: int = 24
    block_words: int = 2048
    tolerance: float = 0.002
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=-1) < 0 or self.volume < 0:
            raise ValueError(
                "A mixture needs weights and a volume, none of them negative"
            )
        if min(self.max_epochs, self.shards, self.block_words) < 1:
            raise ValueError(
                "A mixture needs at least one epoch, one shard and one word per block"
            )

    def weights_of(self, sources: Sequence[str | None]) -> list[float]:
        if isinstance(self.weights, Mapping):
            return [self.weights.get(source, 0) for source in sources]
        return list(islice(cycle(self.weights), len(sources)))

    def block_for(self, smallest_target: float) -> int:
        return int(np.clip(smallest_target * self.tolerance, 1, self.block_words))


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""

    def count_words(texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(texts)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = offsets[offsets < len(data)]
        is_word_start[text_starts] = in_word[text_starts]
        counts = [
            np.count_nonzero(is_word_start[a:b]) for a, b in zip(offsets, offsets[1:])
        ]
        return pa.array(counts, pa.int64())

    return arrow_column(count_words, "long", text)


def allocate_capped_shares(
    total: Fraction, weights: Sequence[float], caps: Sequence[int]
) -> list[Fraction]:
    """Allocate `total` in proportion to `weights`, redistributing any excess over a cap."""
    shares = [Fraction(0)] * len(weights)
    nonzero_weights = {
        i: Fraction(weight) for i, weight in enumerate(weights) if weight
    }
    remaining_weight = sum(nonzero_weights.values())
    for i in sorted(nonzero_weights, key=lambda i: caps[i] / nonzero_weights[i]):
        shares[i] = min(
            Fraction(caps[i]), total * nonzero_weights[i] / remaining_weight
        )
        total = total - shares[i]
        remaining_weight = remaining_weight - nonzero_weights[i]
    return shares


def apportion_sainte_lague(
    weights: np.ndarray, num_blocks: int, caps: np.ndarray
) -> np.ndarray:
    """Allocate each block to the source with the highest quotient `weights / (2 * allocated + 1)`.

    Ties go to the lowest index, and no source exceeds its cap. Guaranteed blocks are allocated first
    using a common divisor, so the cost depends on the number of sources rather than blocks.
    """
    blocks_per_weight = max(num_blocks - len(weights), 0) / (weights.sum() or 1)
    allocated = np.minimum(
        np.floor(weights * blocks_per_weight + 0.5).astype(np.int64), caps
    )
    eligible = np.flatnonzero((weights > 0) & (allocated < caps))
    heap = sorted((-weights[i] / (2 * allocated[i] + 1), i) for i in eligible)
    for _ in range(num_blocks - allocated.sum()):
        if not heap:
            break
        _, i = heapq.heappop(heap)
        allocated[i] += 1
        if allocated[i] < caps[i]:
            heapq.heappush(heap, (-weights[i] / (2 * allocated[i] + 1), i))
    return allocated


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Build a sampling plan with one row per row of `docs`, listing the word ranges to include.

    The columns are `doc_id`, `source`, the word counts `size` and `source_size`, the source's
    `target`, `slices`, and `taken` (the total slice length). Each slice holds a `shard`, an `epoch`,
    and the `start` and `length` of a word range in the document.

    Null is treated as a separate source. Null texts and texts with no words get no slices. Duplicate
    rows count as separate documents, and empty input produces an empty plan. The plan is
    deterministic for a given seed.
    """
    sizes = materialize(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.col(source_column).cast("string").alias("source"),
            word_count(F.col(text_column).cast("string")).alias("size"),
        )
    )
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    max_sources = BROADCAST_QUOTAS // mixture.shards
    if (
        len(source_sizes := dict(sources.orderBy("source").take(max_sources + 1)))
        <= max_sources
    ):
        quotas = F.broadcast(_apportion(docs.sparkSession, source_sizes, mixture))
    else:
        quotas = materialize(_apportion_by_divisor(sources, mixture))

    size, position = F.col("size"), F.col("position")
    doc_positions = with_running_total(
        sizes,
        "position",
        "source",
        _sampling_hash("doc_id", mixture),
        size,
        ties=["doc_id", "size"],
    )

    def build_slices(epoch: Column) -> Column:
        offset = position + epoch * F.col("source_size")

        def intersect_quota(quota: Column) -> Column:
            start = F.greatest(quota["start"], offset)
            stop = F.least(quota["stop"], offset + size)
            return F.struct(
                quota["shard"].alias("shard"),
                epoch.alias("epoch"),
                (start - offset).alias("start"),
                (stop - start).alias("length"),
            )

        return F.filter(
            F.transform("quotas", intersect_quota), lambda x: x["length"] > 0
        )

    slices = F.flatten(
        F.transform(F.sequence(F.lit(0), F.lit(mixture.max_epochs - 1)), build_slices)
    )
    sampled_words = F.aggregate(
        "slices", F.lit(0).cast("long"), lambda acc, x: acc + x["length"]
    )
    return (
        doc_positions.join(quotas, F.col("source").eqNullSafe(F.col("quota_source")))
        .select(
            "doc_id", "source", "size", "source_size", "target", slices.alias("slices")
        )
        .withColumn("taken", sampled_words)
    )


def mix_documents(
    docs: DataFrame,
    mixture: Mixture,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row of `docs` as many times as `plan_mix` samples it, preserving all columns.

    Texts are never split: the document in which a source's last block ends is included if at least
    half of it is sampled. Rows with the same source and ID get the same number of copies. Texts with
    no words are dropped.

    The plan is reduced to one sampling hash threshold per source and epoch. Only these thresholds
    are joined to the texts, which avoids shuffling the texts unless there are too many thresholds
    to broadcast.
    """
    plan = plan_mix(docs, mixture, id_column, text_column, source_column).where(
        "size > 0"
    )
    num_copies = F.floor(F.col("taken") / F.col("size") + 0.5).cast("int")
    thresholds = (
        plan.select(
            "source", "doc_id", F.posexplode(F.array_repeat(F.lit(0), num_copies))
        )
        .groupBy("source", "pos")
        .agg(F.max(_sampling_hash("doc_id", mixture)).alias("last_draw"))
    )
    thresholds = broadcast_if_small(materialize(thresholds))
    nonblank_docs = docs.where(F.col(text_column).rlike(r"[^\x20\x09-\x0D]"))
    same_source = (
        nonblank_docs[source_column].cast("string").eqNullSafe(thresholds["source"])
    )
    is_sampled = (
        _sampling_hash(nonblank_docs[id_column], mixture) <= thresholds["last_draw"]
    )
    return nonblank_docs.join(thresholds, same_source & is_sampled).select(
        nonblank_docs["*"]
    )


def _sampling_hash(doc_id: Column | str, mixture: Mixture) -> Column:
    return F.xxhash64(F.lit(mixture.seed), doc_id)


def _apportion(
    spark: SparkSession, sizes: dict[str | None, int], mixture: Mixture
) -> DataFrame:
    """Compute each source's target and its per-shard block count and word range in sampling order."""
    sources = sorted(sizes, key=lambda source: (source is None, source))
    caps = [mixture.max_epochs * sizes[source] for source in sources]
    total = Fraction(mixture.volume) * sum(sizes.values())
    targets = np.array(
        allocate_capped_shares(total, mixture.weights_of(sources), caps), np.float64
    )

    block_size = mixture.block_for(min(targets[targets > 0], default=0))
    num_blocks = round(targets.sum() / block_size)
    block_caps = np.array(caps, np.int64) // block_size
    # Allocations never shrink as the total grows, so consecutive differences give the shard quotas.
    shard_offsets = [
        num_blocks * shard // mixture.shards for shard in range(mixture.shards + 1)
    ]
    allocations = np.array(
        [
            apportion_sainte_lague(targets, offset, block_caps)
            for offset in shard_offsets
        ]
    ).T.tolist()
    quotas = [
        [
            (shard, b - a, a * block_size, b * block_size)
            for shard, (a, b) in enumerate(zip(bounds, bounds[1:]))
        ]
        for bounds in allocations
    ]
    columns = [sources, [sizes[source] for source in sources], targets, quotas]
    return spark.createDataFrame(pa.table(columns, schema=_QUOTA_SCHEMA))


def _apportion_by_divisor(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Build a quota table like `_apportion`, but on the executors, for any number of sources."""
    weighted = materialize(_with_weights(sources, mixture))
    cap = mixture.max_epochs * F.col("source_size")
    target = F.least(
        cap, _solve_words_per_weight(weighted, cap, mixture.volume) * F.col("weight")
    )
    block_size = mixture.block_for(
        weighted.where(target > 0).agg(F.min(target)).first()[0] or 0
    )

    def count_blocks_before(shard: Column) -> Column:
        quotient = target * shard / (mixture.shards * block_size)
        return F.least(F.floor(quotient + 0.5), F.floor(cap / block_size))

    def build_quota(shard: Column) -> Column:
        start_block = count_blocks_before(shard)
        stop_block = count_blocks_before(shard + 1)
        return F.struct(
            shard.alias("shard"),
            (stop_block - start_block).alias("blocks"),
            (start_block * block_size).alias("start"),
            (stop_block * block_size).alias("stop"),
        )

    quotas = F.transform(F.sequence(F.lit(0), F.lit(mixture.shards - 1)), build_quota)
    return weighted.select("source", "source_size", target, quotas).toDF(
        *_QUOTA_SCHEMA.names
    )


def _with_weights(sources: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        pairs = [(source, float(weight)) for source, weight in mixture.weights.items()]
        weights_df = sources.sparkSession.createDataFrame(
            pairs, "named string, weight double"
        )
        joined = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
        )
        return joined.select(*sources.columns, F.zeroifnull("weight").alias("weight"))
    pattern = F.lit([float(weight) for weight in mixture.weights])
    weight = pattern[(F.col("rank") % len(mixture.weights)).cast("int")]
    ranked = with_sorted_rank(sources, "rank", F.asc_nulls_last("source"))
    return ranked.select(*sources.columns, weight.alias("weight"))


def _solve_words_per_weight(weighted: DataFrame, cap: Column, volume: float) -> float:
    """Solve for words per unit weight, iteratively redistributing the excess from capped sources."""
    words_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= words_per_weight * F.col("weight")
        num_capped, remaining_words, remaining_weight = weighted.agg(
            F.count_if(is_capped),
            volume * F.sum("source_size") - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            return words_per_weight
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped
