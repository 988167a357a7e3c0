"""Ranked lexical search for many queries at once, sharing the work on terms that queries have in common.

Documents are reduced to counts of the queries' terms once. Then the term lists of the queries are
mined for neighbours that several of them share. Each shared pair becomes a node whose score for a
document is the sum of its two parts; nodes are paired again until no two queries share a pair. For
a run of documents, the scores of all nodes are computed level by level along this graph, each
node once, and a query adds up the few nodes that are left of it.

Queries go in blocks of bounded size, each against all documents. Every task keeps only the best documents
of each query.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.llm.storage import stored
from renewcast.llm.words import ascii_lower, encode_pieces, find_words, text_chunks

BLOCK_QUERIES = 5_000
BLOCK_CHARS = 16 << 20
# Scores held at once for a run of documents.
HELD_SCORES = 8 << 20
RANKED = "item_id long, doc_id long, score long"

Batches = Iterator[pa.RecordBatch]


def find_terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, pa.Array, np.ndarray]]:
    """For runs of rows: the first row, the number of each term in ``values``, ``values``, and where each text's terms begin.

    Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased.
    """
    for first, data, offsets in text_chunks(texts):
        data = ascii_lower(data)
        term = (data >= 128) | ((data >= 97) & (data <= 122)) | ((data >= 48) & (data <= 57))
        starts, ends = find_words(data, offsets, term)
        index, values = encode_pieces(data, starts, ends)
        yield first, index, values, np.searchsorted(starts, offsets)


def term_lists(texts: list[str | None]) -> list[list[bytes]]:
    """The terms of each text, repeats included."""
    found = []
    for _, index, values, at in find_terms(pa.array(texts, pa.string())):
        names = values.to_pylist()
        found += [[names[i] for i in index[a:b]] for a, b in zip(at[:-1], at[1:])]
    return found


def _counter(vocabulary: dict[bytes, int]) -> Callable[[Batches], Batches]:
    def count(batches: Batches) -> Batches:
        for batch in batches:
            for first, index, values, at in find_terms(batch.column("text")):
                number = np.array([vocabulary.get(v, -1) for v in values.to_pylist()], np.int64)[index]
                row = np.repeat(np.arange(len(at) - 1), np.diff(at))
                keys, counts = np.unique((row << 32 | number)[number >= 0], return_counts=True)
                bounds = pa.array(np.searchsorted(keys >> 32, np.arange(len(at))).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(at) - 1), pa.array(np.diff(at)),
                     pa.ListArray.from_arrays(bounds, pa.array((keys & 0xFFFFFFFF).astype(np.int32))),
                     pa.ListArray.from_arrays(bounds, pa.array(counts.astype(np.int32)))],
                    names=["doc_id", "length", "terms", "counts"])
    return count


@dataclass(frozen=True)
class SharingPlan:
    """Nodes 0 to ``leaves`` are terms. Each level adds nodes that are the sum of two earlier ones."""

    leaves: int
    levels: list[tuple[np.ndarray, np.ndarray]]
    nodes: np.ndarray  # what is left of all queries, one after the other
    starts: np.ndarray  # where each query's nodes begin

    @property
    def size(self) -> int:
        return self.leaves + sum(len(left) for left, _ in self.levels)

    def evaluate(self, leaves: np.ndarray) -> np.ndarray:
        """Scores (query, document) from the scores (term, document)."""
        held = np.empty((self.size, leaves.shape[1]), np.int64)
        held[:self.leaves] = leaves
        at = self.leaves
        for left, right in self.levels:
            held[at:at + len(left)] = held[left] + held[right]
            at += len(left)
        return np.add.reduceat(held[self.nodes], self.starts, axis=0)


def share_terms(queries: list[list[int]], leaves: int) -> SharingPlan:
    """Mine term lists, none of them empty, for what they share; repeated terms count as often as they occur.

    Terms are put in the order of how many queries hold them, so that shared sets become neighbours. Each
    round pairs all neighbours that occur more than once and at least halves every list wholly shared.
    """
    common = Counter(t for q in queries for t in set(q))
    lists = [sorted(q, key=lambda t: (-common[t], t)) for q in queries]
    levels, size = [], leaves
    while True:
        pairs = Counter(pair for nodes in lists for pair in zip(nodes, nodes[1:]))
        new: dict[tuple[int, int], int] = {}
        for n, nodes in enumerate(lists):
            out, at = [], 0
            while at < len(nodes):
                pair = tuple(nodes[at:at + 2])
                if pairs[pair] > 1:
                    out.append(new.setdefault(pair, size + len(new)))
                    at += 2
                else:
                    out.append(nodes[at])
                    at += 1
            lists[n] = out
        if not new:
            break
        levels.append(tuple(np.array(side) for side in zip(*new)))
        size += len(new)
    sizes = np.array([len(nodes) for nodes in lists])
    return SharingPlan(leaves, levels, np.array([x for nodes in lists for x in nodes]), np.cumsum(sizes) - sizes)


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each item by score, ties to the smaller document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    keep = np.arange(len(item)) - np.searchsorted(item, item) < top
    return item[keep], score[keep], doc[keep]


def _ranker(plan: SharingPlan, weights: np.ndarray, docs: int, total: int, ids: np.ndarray, top: int) -> Callable[[Batches], Batches]:
    run = max(64, HELD_SCORES // (plan.size + len(plan.nodes) + len(ids)))

    def rank(batches: Batches) -> Batches:
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.ones(len(ids), np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, run):
                part = batch.slice(at, run)
                terms, counts = part.column("terms"), part.column("counts")
                row = np.repeat(np.arange(part.num_rows), np.diff(terms.offsets.to_numpy()))
                term, tf = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                spread = 100 - 25 + 25 * part.column("length").to_numpy() * docs // total
                leaves = np.zeros((plan.leaves, part.num_rows), np.int64)
                leaves[term, row] = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * spread[row]))
                scores = plan.evaluate(leaves)
                item, column = np.nonzero(scores >= least[:, None])
                new = item, scores[item, column], part.column("doc_id").to_numpy()[column]
                best = _best(*(np.concatenate(x) for x in zip(best, new)), top)
                places = np.bincount(best[0], minlength=len(ids))
                full = places == top
                least[full] = best[1][np.cumsum(places)[full] - 1]
        yield pa.RecordBatch.from_arrays([pa.array(ids[best[0]]), pa.array(best[2]), pa.array(best[1])], names=["item_id", "doc_id", "score"])
    return rank


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """Queries in blocks of bounded size, passed through the driver one block at a time."""
    block, chars = [], 0
    for item_id, text in items.toLocalIterator():
        block.append((item_id, text))
        chars += len(text)
        if len(block) >= BLOCK_QUERIES or chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def _rank_block(docs: DataFrame, block: list[tuple[int, str]], top: int) -> DataFrame | None:
    lists = term_lists([text for _, text in block])
    asked = [(item_id, terms) for (item_id, _), terms in zip(block, lists) if terms]
    if not asked:
        return None
    vocabulary = {term: n for n, term in enumerate(sorted({t for _, terms in asked for t in terms}))}
    counted = stored(docs.mapInArrow(_counter(vocabulary), "doc_id long, length long, terms array<int>, counts array<int>")
                     .where("length > 0"), "term-counts")
    totals = counted.agg(F.count("*"), F.sum("length")).first()
    if not totals[0]:
        return None
    held = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row for each term of the block
    weights = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * held.get(n, 0) + 1))) for n in range(len(vocabulary))])
    plan = share_terms([[vocabulary[t] for t in terms] for _, terms in asked], len(vocabulary))
    ids = np.array([item_id for item_id, _ in asked], np.int64)
    return counted.where("doc_id is not null").mapInArrow(_ranker(plan, weights, *totals, ids, top), RANKED)


def search(docs: DataFrame, items: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` best documents for each item's text: item_id, rank (from 1), doc_id, score; ties to the smaller doc_id.

    Takes doc_id and text of ``docs``, item_id and text of ``items``; other columns are ignored. A term's part in
    a score grows with its count in the document and falls with the document's length and with the number of documents
    that hold it; all but the logarithm is whole-number arithmetic. Null and empty texts have no terms and no rank. Documents
    without an id are counted but not returned, items without one are left out, and repeated items are
    one item. Texts under one id are ranked together. Repeated documents are ranked each.
    """
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    found = [rows for block in _blocks(items) if (rows := _rank_block(docs.select("doc_id", "text"), block, top)) is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("item_id").orderBy(F.col("score").desc(), "doc_id"))
    ranked = reduce(DataFrame.union, found).withColumn("rank", place).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", "doc_id", "score")
