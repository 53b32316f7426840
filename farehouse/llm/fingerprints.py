"""Quartile bucket digests: locality-sensitive hashes that give similar texts similar fingerprints.

The method follows Oliver, Cheng and Chen, "TLSH - A Locality Sensitive Hash" (2013), with custom
hash functions and layout. Six byte triplets from each five-byte sliding window are hashed into
buckets, and each bucket count is quantized to its quartile. Digest layout, in hexadecimal digits:

    checksum (2)  log of the length (2)  q1/q3 (1)  q2/q3 (1)  high bits (64)  low bits (64)
"""

import zlib
from functools import reduce
from itertools import combinations
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from farehouse.llm.arrays import iter_chunks
from farehouse.llm.workers import arrow_column

BUCKETS = 256
# Digests of unrelated texts differ by about 1.6 per bucket, and more if their lengths differ.
MAX_DISTANCE = 3 * BUCKETS

_WINDOW_BYTES = 5
# A triplet is the last byte of a window plus two earlier bytes. Each has its own odd multiplier.
_TRIPLETS = list(combinations(range(_WINDOW_BYTES - 1), 2))
_HASH_MULTIPLIERS = np.array(
    [0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1, 0xCC9E2D51], np.uint32
)
_LENGTH_BASE = 1.3
_HEADER_DIGITS = 6
_CHUNK_BYTES = 1 << 16


def quartile_digest(text: Column | str) -> Column:
    """Compute the digest of the full text's UTF-8 bytes as 134 hexadecimal digits.

    There are no length or entropy requirements on the input. Identical texts produce identical
    digests, and null is treated as the empty string.
    """
    return arrow_column(_digests, "string", text)


def digest_distance(left: Column | str, right: Column | str) -> Column:
    """Return the digest distance, from 0 (identical) to `MAX_DISTANCE`, or null if either is null.

    Each bucket adds the difference between its quartiles, or 6 for lowest versus highest. Each
    header field adds 1 if it differs by one, otherwise 12 per step. A checksum mismatch adds 1.
    """

    def parse_fields(start: int, digits: int) -> list[Column]:
        parts = (F.substring(digest, start + 1, digits) for digest in (left, right))
        return [F.conv(part, 16, 10).cast("long") for part in parts]

    def abs_diff(start: int, digits: int) -> Column:
        left_value, right_value = parse_fields(start, digits)
        return F.abs(left_value - right_value)

    costs = [F.sign(abs_diff(0, 2)).cast("long")]
    for diff in (abs_diff(2, 2), abs_diff(4, 1), abs_diff(5, 1)):
        costs.append(diff * F.when(diff > 1, 12).otherwise(1))
    for start in range(_HEADER_DIGITS, _HEADER_DIGITS + BUCKETS // 4, 8):
        (left_high, right_high), (left_low, right_low) = parse_fields(
            start, 8
        ), parse_fields(start + BUCKETS // 4, 8)
        high_xor = left_high.bitwiseXOR(right_high)
        low_xor = left_low.bitwiseXOR(right_low)
        two_apart = high_xor.bitwiseAND(F.bitwise_not(low_xor))
        outer_quartile_mask = F.bitwise_not(left_high.bitwiseXOR(left_low))
        three_apart = high_xor.bitwiseAND(low_xor).bitwiseAND(outer_quartile_mask)
        costs += [
            F.bit_count(low_xor),
            2 * F.bit_count(two_apart),
            5 * F.bit_count(three_apart),
        ]
    capped_distance = F.least(reduce(add, costs), F.lit(MAX_DISTANCE))
    return F.when(F.isnotnull(left) & F.isnotnull(right), capped_distance)


def digest_similarity(left: Column | str, right: Column | str) -> Column:
    """Convert the digest distance to a similarity score from 0 to 1, where 1 means identical."""
    return 1.0 - digest_distance(left, right) / MAX_DISTANCE


def _digests(texts: pa.Array) -> pa.Array:
    digests = []
    for chunk in iter_chunks(texts, _CHUNK_BYTES, max_rows=256):
        encoded = chunk.cast(pa.large_binary()).fill_null(b"").to_pylist()
        digests += [
            row.tobytes().hex() for row in _encode(encoded, _count_triplets(encoded))
        ]
    return pa.array(digests, pa.string())


def _count_triplets(texts: list[bytes]) -> np.ndarray:
    """Return the bucket counts for each text. Windows at the start of a text are zero-padded."""
    padding = _WINDOW_BYTES - 1
    data = np.frombuffer(bytes(padding).join([b"", *texts, b""]), np.uint8)
    # Texts alternate with padding. Windows that end in padding go to an extra, discarded row.
    offsets = np.cumsum(
        [0, *(length for text in texts for length in (len(text), padding))]
    )
    segment_rows = np.full(2 * len(texts), len(texts))
    segment_rows[::2] = np.arange(len(texts))
    counts = np.zeros((len(texts) + 1) * BUCKETS, np.int64)
    for start in range(0, offsets[-1], 2 * _CHUNK_BYTES):
        stop = min(start + 2 * _CHUNK_BYTES, offsets[-1])
        row_offsets = np.repeat(
            segment_rows * BUCKETS, np.diff(offsets.clip(start, stop))
        )
        first = data[start : stop + padding].astype(np.uint32)
        second, third = first << 8, first[padding:] << 16
        for (a, b), multiplier in zip(_TRIPLETS, _HASH_MULTIPLIERS):
            hashes = first[a : a + len(third)] | second[b : b + len(third)] | third
            hashes *= multiplier
            counts += np.bincount(row_offsets + (hashes >> 24), minlength=len(counts))
    return counts.reshape(-1, BUCKETS)[:-1]


def _encode(texts: list[bytes], counts: np.ndarray) -> np.ndarray:
    sorted_counts = np.sort(counts, axis=1)
    q1, q2, q3 = (
        sorted_counts[:, [quartile * BUCKETS // 4 - 1]] for quartile in (1, 2, 3)
    )
    quartiles = (counts > q1).astype(np.uint8) + (counts > q2) + (counts > q3)
    checksums = [zlib.crc32(text) & 0xFF for text in texts]
    log_lengths = np.log1p([len(text) for text in texts]) // np.log(_LENGTH_BASE)
    ratios = 16 * (15 * q1 // q3.clip(1)) + 15 * q2 // q3.clip(1)
    bit_planes = [np.packbits(quartiles & bit, axis=1) for bit in (2, 1)]
    return np.column_stack([checksums, log_lengths, ratios, *bit_planes]).astype(
        np.uint8
    )
