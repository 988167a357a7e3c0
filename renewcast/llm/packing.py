"""Packing tokenized documents into fixed-length training sequences with minimum bin slack.

Documents are tokenized and cut into full windows and one rest each. Only the number of
rests per length decides how they are combined, so the search works on a histogram with
one entry per length, whatever the size of the corpus: the longest rest left is put into a
window, and a subset-sum over a bitset finds the rests that fill it closest to capacity.
The counts of that filling are repeated as often as the histogram allows. The rests
of each length are then numbered, and their numbers give their places.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.llm.storage import stored
from renewcast.llm.words import encode_pieces, text_chunks

WINDOW = 2048
END_OF_DOCUMENT = 1
# Pieces numbered in one group.
GROUP_ROWS = 20_000
# The splitting rule of byte-level BPE vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteBpe:
    """Encodes texts exactly as a byte-level BPE tokenizer file of the ``tokenizers`` library does.

    The splitting rule never lets a token reach from a visible character into the white
    space after it. Texts are cut there, and each distinct cut is encoded once per batch.
    """

    def __init__(self, tokenizer_json: str):
        self.library = tokenizers.Tokenizer.from_str(tokenizer_json)
        parsed = json.loads(tokenizer_json)
        self.special = [t["content"] for t in parsed.get("added_tokens", [])]
        # Vocabulary files spell each byte as a visible character: itself where it is one, else from U+0100 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(b for b in range(256) if b not in visible)}
        ranks = {bytes(byte_of[c] for c in token): rank for token, rank in parsed["model"]["vocab"].items() if token not in self.special}
        self.fast = tiktoken.Encoding("vocabulary", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[bytes, np.ndarray] = {}

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for _, data, offsets in text_chunks(texts):
            if any(s.encode() in data.tobytes() for s in self.special):
                for a, b in zip(offsets[:-1], offsets[1:]):
                    yield np.array(self.library.encode(data[a:b].tobytes().decode(), add_special_tokens=False).ids, np.uint32)
                continue
            starts = self._cuts(data, offsets)
            index, values = encode_pieces(data, starts, np.r_[starts[1:], len(data)][:len(starts)])
            encoded = [self._encode_piece(v) for v in values.to_pylist()]
            sizes = np.array([len(e) for e in encoded], np.int64)
            begins = np.cumsum(sizes) - sizes
            lengths = sizes[index]
            ends = np.cumsum(lengths)
            flat = np.concatenate([*encoded, np.empty(0, np.uint32)])
            ids = flat[np.repeat(begins[index] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)]
            at = np.r_[0, ends][np.searchsorted(starts, offsets)]
            for a, b in zip(at[:-1], at[1:]):
                yield ids[a:b]

    def _encode_piece(self, piece: bytes) -> np.ndarray:
        ids = self.known.get(piece)
        if ids is None:
            ids = np.array(self.fast.encode_ordinary(piece.decode()), np.uint32)
            if len(self.known) < 500_000:  # a cache only: later pieces are encoded each time they come
                self.known[piece] = ids
        return ids

    @staticmethod
    def _cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Starts of texts, and white space after a byte that surely ends a visible character."""
        if not len(data):
            return np.empty(0, np.int64)
        space = (data == 32) | ((data >= 9) & (data <= 13))
        cut = np.zeros(len(data), bool)
        cut[1:] = space[1:] & (data[:-1] > 32) & (data[:-1] < 127)
        # Two-byte letters from U+00C0 on; U+0085 and U+00A0, which are white space, begin with another byte.
        cut[2:] |= space[2:] & (data[1:-1] >= 128) & (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        return np.flatnonzero(cut)


def _piece_maker(tokenizer_json: str, window: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(tokenizer_json)
        for batch in batches:
            row, start, total, ids = [], [], [], []
            held = 0

            def out() -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(start, pa.int64()),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "length", "doc_tokens", "ids"])

            for n, tokens in enumerate(bpe.encode(batch.column("text"))):
                tokens = np.append(tokens, np.uint32(end)).astype("<u4")
                for at in range(0, len(tokens), window):
                    row.append(n)
                    start.append(at)
                    total.append(len(tokens))
                    ids.append(tokens[at:at + window].tobytes())
                held += len(tokens)
                if held > 1 << 21:
                    yield out()
                    row, start, total, ids, held = [], [], [], [], 0
            yield out()
    return make


def tokenize(docs: DataFrame, tokenizer_path: str, window: int = WINDOW, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Token pieces of at most ``window`` ids: doc_id, start, length, doc_tokens, ids (little-endian 32-bit).

    Each text's ids are followed by ``end``. Null and empty texts give that one id. Other
    columns of ``docs`` are ignored.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _piece_maker(Path(tokenizer_path).read_text(encoding="utf-8"), window, end),
        "doc_id long, start long, length long, doc_tokens long, ids binary")


def fill_window(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length to put into one window: the longest, and those that leave least slack with it."""
    lengths = sorted((n for n, c in counts.items() if c), reverse=True)
    room = capacity - lengths[0]
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in lengths:
        available = min(counts[length] - (length == lengths[0]), room // length)
        if available <= 0:
            continue
        steps.append((length, available, reach))
        part = 1
        while available:
            take = min(part, available)
            reach |= reach << (take * length) & mask
            available -= take
            part *= 2
        if reach >> room & 1:
            break
    total = reach.bit_length() - 1
    used = {lengths[0]: 1}
    for length, available, before in reversed(steps):
        taken = next(k for k in range(available + 1) if total >= k * length and before >> (total - k * length) & 1)
        if taken:
            used[length] = used.get(length, 0) + taken
            total -= taken * length
    return used


def plan_windows(counts: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Fillings and how often each is used, until every piece has a place."""
    left, plan = dict(counts), []
    while any(left.values()):
        used = fill_window(left, capacity)
        times = min(left[n] // k for n, k in used.items())
        for n, k in used.items():
            left[n] -= k * times
        plan.append((used, times))
    return plan


def _places(plan: list[tuple[dict[int, int], int]]) -> np.ndarray:
    """Rows (length, first number, pieces per window, first sequence, offset), sorted by length and number."""
    rows, taken, sequence = [], {}, 0
    for used, times in plan:
        offset = 0
        for length, count in sorted(used.items(), reverse=True):
            first = taken.get(length, 0)
            rows.append((length, first, count, sequence, offset))
            taken[length] = first + count * times
            offset += length * count
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def assign_sequences(pieces: DataFrame, capacity: int = WINDOW) -> DataFrame:
    """Give every piece a ``sequence_id`` and its gapless ``offset`` there; ``pieces`` must be stored.

    Pieces have ``doc_id``, ``start`` and a ``length`` of 1 to ``capacity``; other columns are kept, but
    for earlier places. Pieces that repeat an id and a start get a place each.
    """
    groups = max(16, pieces.count() // GROUP_ROWS)
    pieces = pieces.drop("sequence_id", "offset").withColumn("_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    sizes = stored(pieces.groupBy("length", "_group").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = {r["length"]: r["pieces"] for r in sizes.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    places = _places(plan_windows(histogram, capacity))
    before = sizes.withColumn("_earlier", F.sum("pieces").over(Window.partitionBy("length").orderBy("_group")) - F.col("pieces"))
    number = F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "start"))
    numbered = (pieces.withColumn("_number", number - 1).join(before.drop("pieces"), ["length", "_group"])
                .withColumn("_number", F.col("_number") + F.col("_earlier")).drop("_group", "_earlier"))
    keys = places[:, 0] << 48 | places[:, 1]

    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        at = np.searchsorted(keys, length.to_numpy() << 48 | number.to_numpy(), "right") - 1
        length, first, count, sequence, offset = places[at].T
        turn, slot = np.divmod(number.to_numpy() - first, np.maximum(count, 1))
        return pa.StructArray.from_arrays([pa.array(sequence + turn), pa.array(offset + slot * length)], ["sequence_id", "offset"])

    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.drop("_group").columns, "_place.*")


def pack_documents(docs: DataFrame, tokenizer_path: str, window: int = WINDOW) -> DataFrame:
    """Tokenize and pack ``docs``: one row per piece with its ids, sequence and offset."""
    return assign_sequences(stored(tokenize(docs, tokenizer_path, window), "pieces"), window)
