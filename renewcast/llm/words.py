"""Array operations on batches of texts, shared by the operators that read every word.

A batch of texts arrives as one Arrow string column, which is a byte buffer and
offsets. Words are found with array operations over the whole buffer, and each
distinct word of a batch is handled once, however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

CHUNK_BYTES = 4 << 20
_MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_chunks(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about ``chunk_bytes``; null texts are empty.

    A chunk always holds whole texts, so one very long text makes one large chunk.
    """
    column = column.fill_null("").cast(pa.large_string())
    if not len(column):
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.empty(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + chunk_bytes, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)


def find_words(data: np.ndarray, offsets: np.ndarray, word: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of bytes other than space and \\x09-\\x0D, or of those marked in ``word``, never across texts."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if word is None:
        word = (data != 32) & ((data < 9) | (data > 13))
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    start = word.copy()
    start[1:] &= ~word[:-1]
    start[inner] = word[inner]
    end = word.copy()
    end[:-1] &= ~word[1:]
    end[inner - 1] = word[inner - 1]
    return np.flatnonzero(start), np.flatnonzero(end) + 1


def encode_pieces(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Number the distinct byte strings data[start:end]; returns each piece's number and the strings."""
    bounds = np.empty(2 * len(starts) + 1, np.int64)
    bounds[0:-1:2], bounds[1::2], bounds[-1] = starts, ends, ends[-1] if len(ends) else 0
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), 2 * len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
    ).dictionary_encode()
    return pieces.indices.to_numpy()[::2], pieces.dictionary


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, equal on every machine."""
    if not len(starts):
        return np.empty(0, np.uint64)
    index, values = encode_pieces(data, starts, ends)
    distinct = np.array([v.decode("latin-1") for v in values.to_pylist()], dtype=object)
    return pd.util.hash_array(distinct, categorize=False)[index]


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its runs of ``size`` words.

    ASCII capitals count as small letters. A text with fewer words gives the hash of
    its whole word sequence; one without words gives an empty array.
    """
    for _, data, offsets in text_chunks(column):
        data = ascii_lower(data)
        starts, ends = find_words(data, offsets)
        hashes = word_hashes(data, starts, ends)
        rows = np.searchsorted(starts, offsets)
        runs = np.zeros(max(len(hashes) - size + 1, 0), np.uint64)
        for k in range(size):
            runs = runs * _MIX + hashes[k:k + len(runs)]
        runs = mix(runs)
        for a, b in zip(rows[:-1], rows[1:]):
            if b - a >= size:
                yield np.unique(runs[a:b - size + 1])
            elif b > a:
                whole = np.uint64(b - a)
                with np.errstate(over="ignore"):
                    for h in hashes[a:b]:
                        whole = whole * _MIX + h
                yield mix(np.array([whole], np.uint64))
            else:
                yield np.empty(0, np.uint64)


def shared_rows(*columns: str, proven: str | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows of whole numbers sorted by ``columns``: the distinct rows whose first column also occurs in another one.

    Rows with a positive number in the column ``proven`` are known to have such a partner elsewhere and always stay.
    Holds one batch at a time, however many rows share a value.
    """
    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = np.empty((len(columns), 0), np.int64)
        joined = False  # whether the row carried over already has a partner

        def out(keep: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c[:len(keep)][keep]) for c in rows], names=list(columns))

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = np.concatenate([rows, np.stack([batch.column(c).to_numpy() for c in columns])], axis=1)
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(0)
            rows = rows[:, new]
            same = rows[0, 1:] == rows[0, :-1]
            keep = np.zeros(rows.shape[1], bool)
            keep[1:] |= same
            keep[:-1] |= same
            keep[0] |= joined
            if proven:
                keep |= rows[columns.index(proven)] > 0
            joined = bool(keep[-1])
            yield out(keep[:-1])
            rows = rows[:, -1:]
        if rows.shape[1]:
            yield out(np.array([joined]))
    return keep_shared
