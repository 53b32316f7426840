"""Language identification using kernel ridge regression with a string kernel.

The kernel counts the distinct character n-grams, of lengths up to `MAX_NGRAM_LENGTH`, shared by two
texts, normalized so that self-similarity is 1 (Ionescu, Popescu and Cahill, 2014). The Nystrom
method (Williams and Seeger, 2001) restricts the solution to the span of a few landmark texts, so
training only requires aggregating sums on the executors and solving one small linear system.
"""

import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farehouse.llm.arrays import iter_chunks, decode_strings
from farehouse.llm.workers import arrow_column
from farehouse.storage.scratch import materialize, scratch_scope

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Number of hash slots for n-grams. Together with `MAX_LANGUAGES`, this bounds the model size.
NGRAM_SLOTS = 1 << 20
MAX_LANGUAGES = 256

_BATCH_BYTES = 1 << 17
_BATCH_ROWS = 64
_BLOCK_COLUMNS = 1 << 13
_TRAINING_TASKS = 8
_SAMPLE_HASH_RANGE = 1 << 52
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """One-vs-rest language classifier with one regression per language.

    The landmark coefficients are premultiplied with their n-gram features, so `weights` has one row
    per slot in `vocabulary` and a single matrix product scores a batch against all landmarks.
    """

    languages: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and its regression `score`, clipped to [0, 1].

        The full text is the only input. Texts unlike the training data score near 0, and ties go
        to the first language in code point order. Null texts and texts with no letters return
        `und` with score 0, as do all texts if the model had no training data.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)

        def predict_language(texts: pa.Array) -> pa.Array:
            return broadcast_model.value.predict_batch(texts)

        return arrow_column(
            predict_language, "struct<lang: string, score: double>", text
        )

    def predict_batch(self, texts: pa.Array) -> pa.StructArray:
        labels, scores = [], []
        for chunk in iter_chunks(texts, _BATCH_BYTES, _BATCH_ROWS):
            batch = decode_strings(chunk)
            raw_scores = _NgramPresenceMatrix(batch).times(
                self.vocabulary, self.weights.__getitem__
            )
            for text, row in zip(batch, raw_scores):
                can_classify = self.languages and any(map(str.isalpha, text))
                labels.append(
                    self.languages[row.argmax()] if can_classify else UNDETERMINED
                )
                scores.append(row.max() if can_classify else 0.0)
        columns = [
            pa.array(labels, pa.string()),
            pa.array(np.clip(scores, 0, 1).round(6)),
        ]
        return pa.StructArray.from_arrays(columns, ["lang", "score"])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 16_000,
    landmarks: int = 512,
    ridge: float = 0.01,
    seed: int = 0,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a language classifier on labelled rows whose text contains at least one letter.

    Full texts are sampled by hash, stratified by language. Each language gets an equal share of
    `max_examples` in expectation, at least one example, and an equal share of `landmarks`. Examples
    are deduplicated. If there are no usable rows, the returned model has no languages.
    """
    labelled = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), text_column), _SAMPLE_HASH_RANGE).alias("draw"),
        F.col(text_column).cast("string").alias("text"),
        F.col(label_column).cast("string").alias("label"),
    ).where(F.col("label").isNotNull() & F.col("text").rlike(r"\p{L}"))
    thresholds = _compute_sampling_thresholds(labelled, max_examples)
    if len(thresholds) > MAX_LANGUAGES:
        raise ValueError(f"{label_column} has more than {MAX_LANGUAGES} values")
    if not thresholds:
        return LanguageModel([], np.empty(0, np.int32), np.empty((0, 0)))

    languages = sorted(thresholds)
    with scratch_scope(docs.sparkSession):
        examples = materialize(_sample_examples(labelled, thresholds))
        basis = _choose_landmarks(examples, max(landmarks // len(languages), 1), seed)
        normal_equations = _compute_normal_equations(examples, basis, languages)
    gram = normal_equations[:, : basis.count]
    rhs = normal_equations[:, basis.count :]

    # Whitening makes the landmarks orthonormal, which reduces this to ordinary ridge regression.
    eigenvalues, eigenvectors = np.linalg.eigh(basis.own_kernel())
    component_mask = eigenvalues > 1e-4
    whitening = eigenvectors[:, component_mask] / np.sqrt(eigenvalues[component_mask])
    regularized_gram = whitening.T @ gram @ whitening + ridge * np.eye(
        component_mask.sum()
    )
    coefficients = whitening @ np.linalg.solve(regularized_gram, whitening.T @ rhs)
    weights = np.vstack([block @ coefficients for block in basis.blocks()])
    return LanguageModel(languages, basis.vocabulary, weights)


class _NgramPresenceMatrix:
    """Binary n-gram matrix with one row per text and one column per hash slot seen in the batch."""

    def __init__(self, texts: list[str]):
        joined = "".join(f" {text} " for text in texts)
        offsets = np.cumsum([0, *(len(text) + 2 for text in texts)])
        code_points = _build_case_fold_table().take(
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        )
        keep_mask = code_points != _SPACE
        keep_mask[1:] |= code_points[:-1] != _SPACE
        keep_mask[offsets[:-1]] = True
        code_points = code_points[keep_mask]
        lengths = np.add.reduceat(keep_mask, offsets[:-1], dtype=np.intp)

        is_present = np.zeros(NGRAM_SLOTS + 1, bool)
        for slots in _ngram_slots(code_points, lengths):
            is_present[slots] = True
        self.slots = np.flatnonzero(is_present[:-1])
        width = len(self.slots) + 1
        slot_to_column = np.empty(NGRAM_SLOTS + 1, np.int32)
        slot_to_column[np.append(self.slots, NGRAM_SLOTS)] = np.arange(width)
        row_offsets = np.repeat(np.arange(len(texts)) * width, lengths)
        flat_matrix = np.zeros(len(texts) * width, bool)
        for slots in _ngram_slots(code_points, lengths):
            flat_matrix[row_offsets[: len(slots)] + slot_to_column.take(slots)] = True
        self.matrix = flat_matrix.reshape(len(texts), width)[:, :-1]

    def times(self, vocabulary: np.ndarray, get_rows: Callable) -> np.ndarray:
        """Multiply the L2-normalized rows by a matrix with one row per slot in `vocabulary`."""
        _, columns, rows = np.intersect1d(
            self.slots, vocabulary, True, return_indices=True
        )
        product = 0
        for start in range(0, max(len(rows), 1), _BLOCK_COLUMNS):
            block = slice(start, start + _BLOCK_COLUMNS)
            factor = get_rows(rows[block])
            product += (
                self.matrix.take(columns[block], axis=1).astype(factor.dtype) @ factor
            )
        return product / np.sqrt([[np.count_nonzero(row)] for row in self.matrix])


class _Landmarks:
    """Bit-packed n-gram features of the landmark texts, one bit per vocabulary slot and landmark."""

    def __init__(self, landmark_slots: list[np.ndarray]):
        self.count = len(landmark_slots)
        self.vocabulary = np.unique(np.concatenate(landmark_slots))
        self.scale = np.float32([len(slots) for slots in landmark_slots]) ** -0.5
        self.bits = np.zeros((len(self.vocabulary), -(-self.count // 8)), np.uint8)
        for index, slots in enumerate(landmark_slots):
            self.bits[np.searchsorted(self.vocabulary, slots), index // 8] |= (
                128 >> index % 8
            )

    def rows_at(self, rows: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=self.count) * self.scale

    def blocks(self) -> Iterator[np.ndarray]:
        for start in range(0, len(self.vocabulary), _BLOCK_COLUMNS):
            yield self.rows_at(slice(start, start + _BLOCK_COLUMNS)).astype(np.float64)

    def kernel(self, texts: list[str]) -> np.ndarray:
        # Shared n-gram counts are exact in float32, so apply the scaling after the matrix product.
        overlap = _NgramPresenceMatrix(texts).times(self.vocabulary, self._present_at)
        return overlap * self.scale

    def own_kernel(self) -> np.ndarray:
        return sum(block.T @ block for block in self.blocks())

    def _present_at(self, rows: np.ndarray) -> np.ndarray:
        return np.unpackbits(self.bits[rows], axis=1, count=self.count).astype(
            np.float32
        )


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that lowercases letters and combining marks and maps the rest to space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    # Only the first four Unicode planes contain letters.
    for character in map(chr, range(4 << 16)):
        if unicodedata.category(character)[0] in "LM":
            table[ord(character)] = ord(character.lower()[0])
    return table


def _ngram_slots(code_points: np.ndarray, lengths: np.ndarray) -> Iterator[np.ndarray]:
    """For each n, yield the hash slot of the n-gram at every position.

    N-grams that cross a text boundary get the sentinel value `NGRAM_SLOTS`.
    """
    ends = np.cumsum(lengths)
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ (hashes[:-1] >> 15) ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        slots = (hashes >> 12).astype(np.intp)
        invalid_starts = (ends[:, None] - np.arange(1, offset + 1)).ravel()
        slots[invalid_starts[(invalid_starts >= 0) & (invalid_starts < len(slots))]] = (
            NGRAM_SLOTS
        )
        yield slots


def _compute_sampling_thresholds(
    labelled: DataFrame, max_examples: int
) -> dict[str, int]:
    """Return the maximum hash value to include in the sample for each language."""
    label_stats = (
        labelled.groupBy("label")
        .agg(F.count("*"), F.min("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    return {
        label: max(
            min_hash,
            min(
                _SAMPLE_HASH_RANGE * max_examples // (len(label_stats) * count),
                _SAMPLE_HASH_RANGE,
            ),
        )
        for label, count, min_hash in label_stats
    }


def _sample_examples(labelled: DataFrame, thresholds: dict[str, int]) -> DataFrame:
    threshold_map = F.map_from_arrays(
        F.lit(list(thresholds)), F.lit(list(thresholds.values()))
    )
    return (
        labelled.where(F.col("draw") <= threshold_map[F.col("label")])
        .select("text", "label")
        .distinct()
    )


def _choose_landmarks(examples: DataFrame, per_language: int, seed: int) -> _Landmarks:
    def extract_slots(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_NgramPresenceMatrix([text]).slots for text in decode_strings(texts)],
            pa.list_(pa.int32()),
        )

    sample_hash = F.xxhash64(F.lit(seed), "label", "text").alias("draw")
    rank = F.row_number().over(Window.partitionBy("label").orderBy("draw"))
    ranked = examples.select("label", sample_hash).withColumn("rank", rank)
    hashes = [row.draw for row in ranked.where(F.col("rank") <= per_language).collect()]
    slots = arrow_column(extract_slots, "array<int>", "text").alias("slots")
    selected = (
        examples.where(sample_hash.isin(hashes))
        .select(sample_hash, slots)
        .toArrow()
        .sort_by("draw")
    )
    return _Landmarks([row.values.to_numpy() for row in selected["slots"]])


def _compute_normal_equations(
    examples: DataFrame, basis: _Landmarks, languages: list[str]
) -> np.ndarray:
    """Compute K'[K Y], where K is the example-landmark kernel matrix and Y the one-hot labels."""
    broadcast_basis = examples.sparkSession.sparkContext.broadcast(basis)
    shape = (basis.count, basis.count + len(languages))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            chunks = iter_chunks(batch["text"], 2 * _BATCH_BYTES, 2 * _BATCH_ROWS)
            kernel = np.vstack(
                [
                    broadcast_basis.value.kernel(decode_strings(chunk))
                    for chunk in chunks
                ]
            )
            labels = batch["label"].to_numpy(zero_copy_only=False)
            total += kernel.T @ np.hstack(
                [kernel, labels[:, None] == np.array(languages, object)]
            )
        yield pa.record_batch({"total": [total.tobytes()]})

    partial_sums = (
        examples.repartition(_TRAINING_TASKS)
        .mapInArrow(sum_partition, "total binary")
        .collect()
    )
    broadcast_basis.unpersist()
    return sum(np.frombuffer(row.total).reshape(shape) for row in partial_sums)
