"""Removing passages that occur more than once anywhere in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts elsewhere is a repeat.
A suffix array of a corpus takes more than ten times its size, and its common prefixes say more
than whether strings of one length repeat. So no suffixes are sorted: equal strings are found
by joining hashes.

1. Of the hashes of neighbouring runs of ``SEED`` bytes, each string of ``LENGTH`` bytes marks the
   smallest, the leftmost of equals. Equal strings mark the same place, so a string can only
   repeat where the hash of its mark does.
2. All strings with one mark lie side by side. Where the hash of that whole stretch repeats, all of
   them do. A mark found twice by one task is known to repeat. The task sends one row to where the mark is
   looked up and spreads the others, so a passage that much of the corpus shares fills no single task.
3. Only at the ends of repeats do stretches with equal marks differ. There the hashes of the
   strings themselves are compared, one for each place.

Rows are brought together by Spark's sorting, which spills to disk; a task holds one batch of rows at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.storage import stored
from renewcast.llm.words import mix, shared_rows, text_chunks

LENGTH = 400
SEED = 250
# Parts over which the rows of a frequent mark are spread.
PARTS = 1024
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))


class PassageHashes:
    """Hashes of any substring of a byte array in constant time each."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        powers, self.inverse = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, _INVERSE, np.uint64)
        powers[0] = self.inverse[0] = 1
        np.multiply.accumulate(powers, out=powers)
        np.multiply.accumulate(self.inverse, out=self.inverse)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of each ``width`` neighbouring values."""
    n = len(values)
    if n < width:
        return values[:0]
    padded = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, seed: int) -> dict[str, np.ndarray]:
    """Runs of string starts that share a mark: text number, first and last start in it, mark and stretch hashes."""
    hashes = PassageHashes(data)
    names = ("text", "first", "last", "mark", "stretch")
    if len(data) < length:
        return {c: np.empty(0, np.int64) for c in names}
    seeds = hashes.of(slice(0, len(data) - seed + 1), slice(seed, len(data) + 1))
    order = (seeds >> np.uint64(32)) << np.uint64(32) | np.arange(len(seeds), dtype=np.uint64)
    marks = (sliding_minimum(order, length - seed + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(marks), bool)
    new[1:] = marks[1:] != marks[:-1]
    new[offsets[offsets < len(marks)]] = True
    # Starts whose string would run past the end of its text.
    ends = offsets[1:]
    new[np.maximum(ends - length + 1, offsets[:-1])[np.maximum(ends - length + 1, offsets[:-1]) < len(marks)]] = True
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(marks)] - 1
    text = np.searchsorted(offsets, first, "right") - 1
    inside = last + length <= offsets[text + 1]
    first, last, text = first[inside], last[inside], text[inside]
    mark = marks[first]
    stretch = mix(hashes.of(first, last + length) + (mark - first).astype(np.uint64))
    return {"text": text, "first": first - offsets[text], "last": last - offsets[text], "mark": seeds[mark].view(np.int64), "stretch": stretch.view(np.int64)}


STRETCH_COLUMNS = ("mark", "stretch", "text_key", "first", "last", "part")


def _find_stretches(length: int, seed: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The stretches of each text, with a ``part``: 0 where this task saw the mark once, 1 for the row that
    stands for a mark seen more often, and from 2 on for the other rows of such a mark."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent = np.empty(0, np.int64)
        for batch in batches:
            _, distinct = np.unique(batch.column("text_key").to_numpy(), return_index=True)
            batch = batch.take(pa.array(np.sort(distinct)))
            keys = batch.column("text_key").to_numpy()
            for row, data, offsets in text_chunks(batch.column("text"), 1 << 20):
                found = stretches(data, offsets, length, seed)
                text_key, mark = keys[row + found["text"]], found["mark"]
                marks, first, number, count = np.unique(mark, return_index=True, return_inverse=True, return_counts=True)
                known = np.isin(marks, frequent, assume_unique=True)
                part = np.where((known | (count > 1))[number], 2 + text_key % PARTS, 0)
                new = (count > 1) & ~known
                part[first[new]] = 1
                frequent = np.concatenate([frequent, marks[new]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (mark, found["stretch"], text_key, found["first"], found["last"], part)], names=list(STRETCH_COLUMNS))
    return find


def _list_strings(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The hash and place of each string in the given stretches; of those known to repeat, an empty place stands for all."""
    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, places = batch.column("text_key").to_pylist(), batch.column("stretches").to_pylist()
            for row, data, offsets in text_chunks(batch.column("text"), 1 << 20):
                hashes = PassageHashes(data)
                out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
                for text in range(len(offsets) - 1):
                    for s in places[row + text]:
                        start = np.arange(s["first"], s["last"] + 1)
                        string = hashes.of(start + offsets[text], start + offsets[text] + length).view(np.int64)
                        if s["repeats"]:
                            out.append((string, np.zeros(len(start), np.int64), np.full(len(start), -1)))
                        else:
                            out.append((string, np.full(len(start), keys[row + text]), start))
                if out:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], names=["string", "text_key", "start"])
    return strings


def find_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Repeated ranges of each distinct text: text_key (its hash) and ``ranges`` of bytes, which may overlap."""
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").filter(F.octet_length("text") >= length)
    schema = ", ".join(f"{c} long" for c in STRETCH_COLUMNS)
    # Rows of part 0 and 1 meet at their mark; the others are known to repeat.
    marked = stored(
        texts.mapInArrow(_find_stretches(length, seed), schema)
        .repartition("mark", F.greatest("part", F.lit(1))).sortWithinPartitions(*STRETCH_COLUMNS)
        .mapInArrow(shared_rows(*STRETCH_COLUMNS, proven="part"), schema).drop("part"),
        "shared-marks")
    kinds = stored(marked.groupBy("mark", "stretch").agg(F.count("*").alias("places"), F.min(F.struct("text_key", "first", "last")).alias("at")), "stretches")
    whole = marked.join(kinds.filter("places > 1").select("mark", "stretch"), ["mark", "stretch"]).select(
        "text_key", F.col("first").alias("start"), (F.col("last") + length).alias("end"))

    differing = kinds.groupBy("mark").agg(F.count("*").alias("stretches"), F.min("places").alias("least")).filter("stretches > 1 and least = 1")
    unsure = (kinds.join(differing.select("mark"), "mark")
              .groupBy("at.text_key").agg(F.collect_list(F.struct("at.first", "at.last", (F.col("places") > 1).alias("repeats"))).alias("stretches")))
    strings = (texts.join(unsure.hint("merge"), "text_key").select("text_key", "text", "stretches")
               .mapInArrow(_list_strings(length), "string long, text_key long, start long")
               .repartition("string").sortWithinPartitions("string", "text_key", "start")
               .mapInArrow(shared_rows("string", "text_key", "start"), "string long, text_key long, start long"))
    single = strings.filter("start >= 0").select("text_key", "start", (F.col("start") + length).alias("end"))

    copies = (texts.select("text_key", F.octet_length("text").cast("long").alias("end")).groupBy("text_key", "end").agg(F.count("*").alias("copies"))
              .filter("copies > 1").select("text_key", F.lit(0).cast("long").alias("start"), "end"))
    return stored(whole.unionByName(single).unionByName(copies).groupBy("text_key")
                  .agg(F.collect_list(F.struct("start", "end")).alias("ranges")), "repeats")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, ranges in zip(batch.column("text"), batch.column("ranges")):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            if ranges.is_valid and len(data):
                at = ranges.values
                depth = np.zeros(len(data) + 1, np.int64)
                np.add.at(depth, at.field("start").to_numpy(), 1)
                np.add.at(depth, at.field("end").to_numpy(), -1)
                gone = np.cumsum(depth)[:-1] > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                data = data[~gone]
            else:
                removed.append(0)
                spans.append(0)
            kept.append(data.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_bytes"), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, length: int = LENGTH, seed: int = SEED) -> DataFrame:
    """Cut all repeated passages of ``length`` bytes or more out of every text, first occurrences included.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes, which
    need not be valid UTF-8 where a cut splits a character. Null texts are empty; other columns are ignored.
    Rows are told apart by their texts only, so null and repeated ids do no harm.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    repeats = find_repeats(docs, length, seed)
    return (docs.withColumn("text_key", F.xxhash64("text")).join(repeats.hint("merge"), "text_key", "left")
            .select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "text", "ranges")
            .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
