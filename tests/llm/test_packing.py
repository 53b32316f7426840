import bisect
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from farehouse.llm import tokens
from farehouse.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
    match_best_fit_decreasing,
)
from farehouse.llm.tokens import TextEncoder
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.rows import make_df


def make_pieces(spark, lengths: list[int]):
    rows = [(doc_id, 0, length, 0) for doc_id, length in enumerate(lengths)]
    return make_df(spark, "doc_id long, piece int, length long, ids_crc32 long", rows)


def count_gapless_sequences(packed_rows: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id] <= capacity - row.length
        sequence_lengths[row.sequence_id] += row.length
    return len(sequence_lengths)


def best_fit_decreasing(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect.bisect_left(free_space, length)
        bisect.insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_full_text_tokenization(tokenizer_file, name, monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 100)
    rng = random.Random(14)
    path = Path(tokenizer_file).with_name(name)
    parts = [*"    \n\t\r\x1c\x85\xa0\u1680\u2003\u205f\u3000", *"aé1!.,|'🚗\0"]
    parts += ["'s", "the", "<|endoftext|>"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(parts, k=rng.randint(0, 25))) for _ in range(3000)),
    ]
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoder = TextEncoder(path.read_text("utf-8"))
    for batch in (slice(None), slice(0, 2), slice(4, 5), slice(100, 200)):
        encoded = encoder.encode(pa.array(texts, pa.string())[batch])
        assert [ids.tolist() for ids in encoded] == expected[batch]


def test_documents_round_trip_through_packed_sequences(spark, tokenizer_file):
    rng, capacity = random.Random(15), 256
    texts = [*EDGE_CASE_TEXTS, " a" * 255, " a" * 256]
    texts += [prose(rng, rng.randint(1, 150)) for _ in range(40)]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    docs = with_conflicting_columns(
        make_documents(spark, rows + rows[-2:]), "piece length offset ids pieces"
    )
    packed = pack_pieces(
        tokenize_into_pieces(docs, tokenizer_file, capacity, with_ids=True), capacity
    )
    pieces = packed.collect()
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    assert count_gapless_sequences(pieces, capacity) == len(sequences)

    tokenizer = Tokenizer.from_file(tokenizer_file)
    expected = []
    for row in rows + rows[-2:]:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        stops = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            checksum = zlib.crc32(np.array(ids[start:stop], "<u4"))
            expected.append(
                (row["doc_id"], piece, start, stop - start, checksum, ids[start:stop])
            )
    actual = [
        (*r[:5], sequences[r.sequence_id][r.offset : r.offset + r.length])
        for r in pieces
    ]
    assert_same_rows(actual, expected)


def test_sequence_count_is_close_to_sequential_best_fit(spark):
    rng = random.Random(16)
    lengths = [min(int(rng.lognormvariate(6, 1)) + 1, 2048) for _ in range(4000)] + [
        700
    ] * 2000
    packed = pack_pieces(make_pieces(spark, lengths)).collect()
    assert sorted(row.doc_id for row in packed) == list(range(len(lengths)))
    assert count_gapless_sequences(packed, 2048) <= 1.005 * best_fit_decreasing(
        lengths, 2048
    )


def test_assigns_pieces_to_best_fitting_bins_longest_first():
    piece_counts, bin_counts = (
        np.bincount(s, minlength=11) for s in ([6, 5, 5, 2], [4, 6, 7, 9])
    )
    matches = match_best_fit_decreasing(piece_counts, np.zeros(11, int), bin_counts)
    assert [(m.length, m.first_piece, m.room) for m in matches] == [
        (6, 0, 6),
        (5, 0, 7),
        (5, 1, 9),
        (2, 0, 4),
    ]


def test_handles_empty_input_and_rejects_invalid_lengths(spark, tokenizer_file):
    assert (
        pack_pieces(
            tokenize_into_pieces(make_documents(spark, []), tokenizer_file)
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 rows have no length between 1 and 8"):
        pack_pieces(make_pieces(spark, [3, 9, None]), capacity=8)
