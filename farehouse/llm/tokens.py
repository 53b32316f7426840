"""Encode full texts as token ids using a `tokenizers` definition file.

A byte-level BPE tokenizer never merges across a boundary where whitespace follows non-whitespace or
punctuation follows a letter. Texts are split into words at these boundaries, each worker encodes
only the words missing from its cache, and the ids are assembled with array operations. The result
is identical to encoding the unsplit text. For any other kind of tokenizer, texts are not split.
"""

import json
import os
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from farehouse.llm.arrays import iter_chunks, decode_strings, to_utf8_buffers

ID_TYPE = np.dtype("<u4")

_CHUNK_BYTES = 5 << 20
_WORDS_PER_CALL = 4096
# Word cache size limit per worker. When exceeded, the least frequently used half is evicted.
_REMEMBERED_WORDS = 500_000
# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xc2"


class TextEncoder:
    """Encodes texts as `Tokenizer.encode(text, add_special_tokens=False)` does."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _encodes_words_separately(config)
        added_token_chars = set(
            "".join(token["content"] for token in config["added_tokens"])
        )
        self._punctuation = "".join(
            set(string.punctuation) - added_token_chars
        ).encode()
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_binary())
        self._uses = np.empty(0, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, or an empty array for a null."""
        for chunk in iter_chunks(texts, _CHUNK_BYTES if self._by_word else 1 << 20):
            encode = self._encode_by_word if self._by_word else self._encode_whole
            ids, offsets = encode(chunk)
            yield from np.split(ids.view(ID_TYPE), offsets[1:-1] // ID_TYPE.itemsize)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids as one byte buffer, and the byte offsets that delimit each text."""
        encodings = self._tokenizer.encode_batch_fast(
            decode_strings(texts), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        offsets = np.cumsum([0, *map(len, ids)]) * ID_TYPE.itemsize
        return np.fromiter(chain.from_iterable(ids), ID_TYPE).view(np.uint8), offsets

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = to_utf8_buffers(texts)
        word_offsets = _word_bounds(data, text_offsets, self._punctuation)
        ids, id_offsets = to_utf8_buffers(
            self._look_up(_to_binary_array(data, word_offsets))
        )
        return ids, id_offsets[word_offsets.searchsorted(text_offsets)]

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            most_frequent = np.argsort(-self._uses)[: _REMEMBERED_WORDS // 2]
            self._words, self._ids = self._words.take(most_frequent), self._ids.take(
                most_frequent
            )
            self._uses = self._uses[most_frequent]
        # Cached words come first, so they keep their dictionary indices and new words are appended.
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        codes = encoded.indices[len(self._words) :]
        misses = encoded.dictionary[len(self._words) :]
        new_ids = [
            _to_binary_array(*self._encode_whole(w))
            for w in iter_chunks(misses, 1 << 20, _WORDS_PER_CALL)
        ]
        counts = np.bincount(codes.to_numpy(), minlength=len(encoded.dictionary))
        counts[: len(self._uses)] += self._uses
        self._words, self._ids = encoded.dictionary, pa.concat_arrays(
            [self._ids, *new_ids]
        )
        self._uses = counts
        return self._ids.take(codes)


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a tokenizer's JSON definition, cached per worker across tasks."""
    # Spark gives each task one core, so tokenizer threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TextEncoder(definition)


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _encodes_words_separately(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not config["model"].get("dropout")
        and not any(
            any(map(str.isspace, token["content"]))
            or token["rstrip"]
            or token["single_word"]
            for token in config["added_tokens"]
        )
    )


def _word_bounds(
    data: np.ndarray, text_offsets: np.ndarray, punctuation: bytes
) -> np.ndarray:
    """Return the byte offsets of text boundaries and of word boundaries that no token can span."""

    def is_in(values: np.ndarray, choices: bytes) -> np.ndarray:
        table = bytes(byte in choices for byte in range(256))
        return np.frombuffer(values.tobytes().translate(table), bool)

    positions = 2 + np.flatnonzero(is_in(data[2:], b" \t\r\n" + punctuation))
    prev = data[positions - 1]
    after_text = (prev > 0x20) & (
        (prev < 0x80) | ~is_in(data[positions - 2], _UNICODE_SPACE_BYTES)
    )
    after_letter = is_in(prev, string.ascii_letters.encode())
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = np.where(data[positions] <= 0x20, after_text, after_letter)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
