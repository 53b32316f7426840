"""Word shingle sets as sorted 64-bit hashes, with MinHash signatures and exact overlap counts."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from farehouse.llm.arrays import iter_chunks

_CHUNK_BYTES = 5 << 20
_BLOCK_SIZE = 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct hashes of each text's `width`-word shingles.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width` words
    produces a single shingle, and a text with no words produces an empty set.
    """
    for chunk in iter_chunks(texts, _CHUNK_BYTES):
        word_hashes, offsets = _hash_words(chunk)
        shingle_hashes = _hash_shingles(word_hashes, width)
        for start, stop in zip(offsets, offsets[1:]):
            if stop - start >= width:
                ordered = np.sort(shingle_hashes[start : stop - width + 1])
                yield ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
            else:
                yield _hash_shingles(word_hashes[start:stop], max(stop - start, 1))


class MinHasher:
    """Computes MinHash signatures from `count` multiply-add hash functions, one byte per minimum.

    The probability that two signatures match at a given position is at least the Jaccard similarity
    of their sets (Li and Koenig, "b-Bit Minwise Hashing", 2010).
    """

    def __init__(self, count: int, seed: int):
        factors, self.terms = np.random.default_rng(seed).integers(
            1 << 32, size=(2, count), dtype=np.uint32
        )
        self.factors = factors | 1

    def signature(self, shingles: np.ndarray) -> bytes:
        keys = shingles.astype(np.uint32)[:, None]
        minima = np.full(len(self.factors), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(keys), _BLOCK_SIZE):
            hashed = keys[start : start + _BLOCK_SIZE] * self.factors
            hashed += self.terms
            np.minimum(minima, hashed.min(axis=0), out=minima)
        return (minima * _HASH_MULTIPLIER >> 56).astype(np.uint8).tobytes()


def count_overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size for every pair of left and right shingle sets."""
    indexes = [_build_inverted_index(sets) for sets in (left, right)]
    shared = np.intersect1d(indexes[0][0], indexes[1][0])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(shared), 4 * _BLOCK_SIZE):
        block = shared[start : start + 4 * _BLOCK_SIZE]
        left_matrix, right_matrix = (
            _build_membership_matrix(*index, len(sets), block)
            for index, sets in zip(indexes, (left, right))
        )
        overlaps += (left_matrix @ right_matrix.T).astype(np.int64)
    return overlaps


def _build_inverted_index(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    return shingles[order], np.repeat(np.arange(len(sets)), list(map(len, sets)))[order]


def _build_membership_matrix(
    shingles: np.ndarray, set_ids: np.ndarray, num_sets: int, block: np.ndarray
):
    """Build a binary matrix with one row per set and one column per shingle in `block`."""
    span = slice(
        shingles.searchsorted(block[0]), shingles.searchsorted(block[-1], "right")
    )
    columns = block.searchsorted(shingles[span])
    in_block = block[columns] == shingles[span]
    matrix = np.zeros((num_sets, len(block)), np.float32)
    matrix[set_ids[span][in_block], columns[in_block]] = 1
    return matrix


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, list[int]]:
    """Return the hashes of all words in order, and the offsets that delimit each text."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    codes = encoded.indices.to_numpy()
    offsets = words.offsets.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_idx = np.flatnonzero(codes == encoded.dictionary.index(b"").as_py())
    return (
        hashes[np.delete(codes, empty_idx)],
        (offsets - empty_idx.searchsorted(offsets)).tolist(),
    )


def _hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    hashes = np.zeros(max(len(word_hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes ^= hashes >> 29
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + len(hashes)]
    return hashes
