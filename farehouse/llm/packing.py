"""Pack documents into training sequences using bulk-synchronous best-fit bin packing.

Pending pieces are ranked within each length, and gaps (the unused space in open sequences) within
each remaining capacity, `room`. Each superstep then:

1. Selects the pieces at least a third as long as the longest, saving shorter ones to fill gaps
   later, and opens new sequences according to a lower bound on how many they need.
2. Matches pieces, longest first, to the smallest gaps that fit them. Only row counts are exchanged
   between ranges.
3. Resolves assignments among equal-sized gaps by rank: each gap computes the ranks of its pieces.
4. Materializes the gaps with their remaining capacity.

A gap that receives pieces shrinks by at least half, unless no remaining piece fits, so few steps
are needed at any scale. Pieces and gaps stay on the executors and carry no token ids. Documents are
split only if they exceed the capacity; see Ding et al., "Fewer Truncations Improve Language
Modeling" (2024).
"""

import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farehouse.llm.ordering import with_rank
from farehouse.llm.tokens import ID_TYPE, text_encoder
from farehouse.llm.workers import arrow_column
from farehouse.operators.frames import union_all
from farehouse.storage.scratch import materialize

_PIECE_KEY = ["doc_id", "piece", "ids_crc32"]
_RANK_BUCKETS = 1024


class GapAssignment(NamedTuple):
    """An assignment of equal-length pieces to a range of equal-sized gaps.

    Every gap of size `room` ranked in `[first_gap, stop_gap)` receives `each` pieces of `length`,
    in rank order from `first_piece`. They follow the `used` tokens placed earlier in the same step.
    """

    room: int
    first_gap: int
    stop_gap: int
    used: int
    length: int
    first_piece: int
    each: int


_ASSIGNMENTS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(GapAssignment._fields, pa.int64()))
)
_BUCKET_ASSIGNMENTS_TYPE = pa.struct(
    {"room": pa.int64(), "strip": pa.int64(), "matches": _ASSIGNMENTS_TYPE}
)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize full texts into rows of `doc_id`, `piece`, `start`, `length` and `ids_crc32`.

    `end_id` is appended to every document, so a null or empty text yields just that token. Only
    documents longer than `capacity` are split: the first piece holds the remainder and the rest are
    full-length. The checksum covers the little-endian 32-bit token ids, which `with_ids` adds as
    the `ids` column. Duplicate rows are treated as separate documents. `tokenizer_file` only needs
    to be readable on the driver.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    fields = {"start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64()}
    piece_type = pa.struct(fields | {"ids": pa.list_(pa.int32())})

    def split_into_pieces(ids: np.ndarray) -> Iterator[tuple]:
        tokens = np.append(ids, ID_TYPE.type(end_id))
        start = 0
        for stop in range(len(ids) % capacity + 1, len(tokens) + 1, capacity):
            piece = tokens[start:stop]
            yield start, len(piece), zlib.crc32(piece), (
                piece.view("<i4") if with_ids else None
            )
            start = stop

    def tokenize(texts: pa.Array) -> pa.Array:
        encoded = text_encoder(tokenizer_json.value).encode(texts)
        return pa.array(
            [list(split_into_pieces(ids)) for ids in encoded], pa.list_(piece_type)
        )

    schema = (
        "array<struct<start: long, length: long, ids_crc32: long, ids: array<int>>>"
    )
    pieces = arrow_column(tokenize, schema, F.col(text_column).cast("string"))
    pieces_df = (
        docs.select(F.col(id_column).alias("doc_id"), pieces.alias("pieces"))
        .select("doc_id", F.posexplode_outer("pieces").alias("piece", "part"))
        .select("doc_id", "piece", "part.*")
    )
    return pieces_df if with_ids else pieces_df.drop("ids")


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each row from `tokenize_into_pieces` a `sequence_id` and an `offset` in that sequence.

    Each sequence holds at most `capacity` contiguous tokens. Equal-length pieces are assigned in a
    fixed order, so the result is deterministic. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces_df = materialize(pieces.drop("sequence_id", "offset"))
    pending = _histogram(pieces_df, "length", capacity)
    placed = np.zeros_like(pending)
    gaps = _empty_sequences(spark, 0, 0, capacity)
    num_sequences = 0
    steps = [_fill_gaps(gaps, [], capacity)]

    while pending.any():
        gaps = gaps.where(F.col("room") >= int(np.flatnonzero(pending)[0]))
        gap_counts = _histogram(gaps, "room", capacity)
        selected = pending * (
            3 * np.arange(capacity + 1) >= np.flatnonzero(pending)[-1]
        )
        num_new_sequences = min_sequences_needed(selected, gap_counts)
        gap_counts[capacity] += num_new_sequences
        gaps = gaps.union(
            _empty_sequences(spark, num_sequences, num_new_sequences, capacity)
        )
        num_sequences += num_new_sequences

        matches = match_best_fit_decreasing(selected, placed, gap_counts)
        for match in matches:
            count = (match.stop_gap - match.first_gap) * match.each
            pending[match.length] -= count
            placed[match.length] += count
        steps.append(materialize(_fill_gaps(gaps, matches, capacity)))
        gaps = steps[-1].select("sequence_id", "room")

    runs = union_all(steps).select("sequence_id", F.inline("taken"))
    placements = runs.withColumn(
        "nth", F.explode(F.sequence(F.lit(0), F.col("each") - 1))
    ).select(
        "length",
        (F.col("first_piece") + F.col("nth")).alias("_rank"),
        "sequence_id",
        (F.col("offset") + F.col("nth") * F.col("length")).alias("offset"),
    )
    ranked = with_rank(pieces_df, "_rank", "length", by=_PIECE_KEY)
    return ranked.join(placements, ["length", "_rank"]).select(
        *pieces_df.columns, "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces with token ids into `ids`, `doc_ids` and `offsets` per sequence."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.flatten("pieces.ids").alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def min_sequences_needed(pending: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on new sequences, given histograms of piece lengths and gap sizes.

    For each length, all pieces at least that long must fit by both token count and piece count.
    """
    capacity = len(pending) - 1
    sizes = np.arange(len(pending))
    bound = 0
    for length in np.flatnonzero(pending):
        excess_tokens = (pending[length:] - gap_counts[length:]) @ sizes[length:]
        excess_pieces = pending[length:].sum() - gap_counts[length:] @ (
            sizes[length:] // length
        )
        bound = max(
            bound,
            -(-excess_tokens // capacity),
            -(-excess_pieces // (capacity // length)),
        )
    return int(bound)


def match_best_fit_decreasing(
    pending: np.ndarray, placed: np.ndarray, gap_counts: np.ndarray
) -> list[GapAssignment]:
    """Match ranges of pieces, longest first, to the smallest free gaps that fit them.

    Each gap receives as many equal-length pieces as fit. A gap that could hold more than remain
    carries over to the next length. There are at most five matches per size for any row count.
    """
    matches = []
    # Stack of free gap ranges as (room, first rank, stop rank, tokens used), smallest gap on top.
    free_gaps: list[tuple[int, int, int, int]] = []
    for length in range(len(pending) - 1, 0, -1):
        if gap_counts[length]:
            free_gaps.append((length, 0, int(gap_counts[length]), 0))
        next_piece = int(placed[length])
        stop_piece = int(placed[length] + pending[length])
        while free_gaps and next_piece < stop_piece:
            room, first, stop, used = free_gaps.pop()
            per_gap = min((room - used) // length, stop_piece - next_piece)
            fill_stop = min(stop, first + (stop_piece - next_piece) // per_gap)
            matches.append(
                GapAssignment(room, first, fill_stop, used, length, next_piece, per_gap)
            )
            next_piece += (fill_stop - first) * per_gap
            if fill_stop < stop:
                free_gaps.append((room, fill_stop, stop, used))
            if room - used - per_gap * length >= length:
                free_gaps.append((room, first, fill_stop, used + per_gap * length))
    return matches


def _fill_gaps(
    gaps: DataFrame, matches: list[GapAssignment], capacity: int
) -> DataFrame:
    """Return each gap with its remaining `room` and its assigned runs of pieces in `taken`."""
    # Bucket matches by gap rank so that each gap scans only a few unrelated matches.
    width = (
        sum(match.stop_gap - match.first_gap for match in matches) // _RANK_BUCKETS + 1
    )
    matches_by_bucket: dict[tuple[int, int], list[GapAssignment]] = {}
    for match in matches:
        for bucket in range(
            match.first_gap // width, (match.stop_gap - 1) // width + 1
        ):
            matches_by_bucket.setdefault((match.room, bucket), []).append(match)
    lookup = pa.array(
        [(*key, group) for key, group in matches_by_bucket.items()],
        _BUCKET_ASSIGNMENTS_TYPE,
    )
    lookup = F.broadcast(
        gaps.sparkSession.createDataFrame(pa.Table.from_struct_array(lookup))
    )
    rank = F.col("rank")

    def to_piece_run(match: Column) -> Column:
        first_piece = match["first_piece"] + (rank - match["first_gap"]) * match["each"]
        return F.struct(
            match["length"].alias("length"),
            first_piece.alias("first_piece"),
            match["each"].alias("each"),
            (capacity - match["room"] + match["used"]).alias("offset"),
        )

    gap_matches = F.filter(
        "matches", lambda m: (m["first_gap"] <= rank) & (rank < m["stop_gap"])
    )
    remaining = F.aggregate(
        "taken", F.col("room"), lambda acc, r: acc - r["length"] * r["each"]
    )
    return (
        with_rank(gaps, "rank", "room", by=["sequence_id"])
        .withColumn("strip", F.expr(f"rank div {width}"))
        .join(lookup, ["room", "strip"], "left")
        .withColumn("taken", F.transform(gap_matches, to_piece_run))
        .select("sequence_id", F.coalesce(remaining, "room").alias("room"), "taken")
    )


def _empty_sequences(
    spark: SparkSession, first_id: int, count: int, capacity: int
) -> DataFrame:
    sequence_ids = spark.range(first_id, first_id + count).toDF("sequence_id")
    return sequence_ids.withColumn("room", F.lit(capacity).cast("long"))


def _histogram(df: DataFrame, size_column: str, capacity: int) -> np.ndarray:
    counts = np.zeros(capacity + 1, np.int64)
    size_bin = F.when(
        F.col(size_column).between(1, capacity), F.col(size_column)
    ).otherwise(0)
    for size, count in df.groupBy(size_bin).count().collect():
        counts[size] = count
    if counts[0]:
        raise ValueError(
            f"{counts[0]} rows have no {size_column} between 1 and {capacity}"
        )
    return counts
