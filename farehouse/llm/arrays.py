"""Helpers for processing Arrow text columns with NumPy. Nulls are treated as empty strings."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their `len(texts) + 1` boundary offsets."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_strings(texts: pa.Array) -> list[str]:
    """Decode the texts to Python strings, replacing invalid UTF-8 with U+FFFD."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return [text.decode(errors="replace") if text else "" for text in encoded]


def iter_chunks(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[pa.Array]:
    """Yield consecutive chunks within both limits. A text over `max_bytes` gets its own chunk."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        max_stop = np.searchsorted(
            ends, (ends[start - 1] if start else 0) + max_bytes, "right"
        )
        stop = min(max(int(max_stop), start + 1), start + max_rows)
        yield texts[start:stop]
        start = stop


def iter_key_groups(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[dict[str, np.ndarray]]:
    """Group consecutive rows by `key` and yield each group's columns. Keys must not be null."""
    pending: dict[str, np.ndarray] = {}
    for batch in filter(len, batches):
        columns = {
            name: batch[name].to_numpy(zero_copy_only=False)
            for name in batch.schema.names
        }
        columns |= {
            name: np.append(values, columns[name]) for name, values in pending.items()
        }
        key_changed = np.any(
            [columns[name][1:] != columns[name][:-1] for name in key], axis=0
        )
        starts = [0, *np.flatnonzero(key_changed) + 1]
        for start, stop in zip(starts, starts[1:]):
            yield {name: values[start:stop] for name, values in columns.items()}
        pending = {name: values[starts[-1] :] for name, values in columns.items()}
    if pending:
        yield pending


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(
        ends[-1] if len(ends) else 0
    )
