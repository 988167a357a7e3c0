"""Near-duplicate documents by an exact similarity join on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a
percentage. All such links are found without comparing all pairs:

1. The hashes of a set are dealt into blocks and XORed within each block. A pair
   similar enough differs in at most ``d`` shingles, ``d`` following from the set
   sizes, so with ``d + 1`` blocks at least one XOR is equal on both sides. The
   number of blocks is fixed per band of set sizes; a document also takes part in
   the next bands that its partners can fall in. A few spare blocks allow empty blocks,
   which tell nothing, to be left out.
2. Documents sharing a block meet. Each carries a short parity sketch of its
   set; the Hamming distance of two sketches is never more than the number of
   shingles they differ in, so pairs too far apart are dropped at once. Sketches
   that grow with the sets then do the same for long documents.
3. What is left is verified on the full texts.

Documents with equal sets are one node throughout. Large groups of near copies are
first joined along a spanning forest of their closest pairs, and only pairs that
this leaves in different components are looked at again: every link between
components is found, but not each of the links inside one is spelled out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.components import connected_components
from renewcast.llm.storage import stored, temporary_tables
from renewcast.llm.words import mix, shared_rows, shingle_sets

SKETCH_BITS = 2048
# Documents of one block compared in one step; larger groups are compared tile by tile.
TILE = 1024


def most_different(total: np.ndarray | int, percent: int) -> np.ndarray | int:
    """The most shingles in which two sets of ``total`` shingles together may differ and still link."""
    return (100 - percent) * total // (100 + percent)


def size_bands(size: int, percent: int) -> list[tuple[int, int, int]]:
    """(band, blocks, spare blocks) for each size band in which a set of ``size`` shingles can meet a partner.

    Bands grow by a quarter each; a pair meets in the band of its larger set.
    """
    low, band, found = 1, 0, []
    largest_partner = size * 100 // percent
    while low <= largest_partner:
        high = max(low, low * 5 // 4)
        if high >= size:
            different = int(most_different(2 * high, percent))
            spare = (different + 7) // 8
            found.append((band, different + 1 + spare, spare))
        low, band = high + 1, band + 1
    return found


def block_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The XOR of each block's hashes, made unique per band and block.

    More blocks than spare ones are equal in a pair that links. A set with no more empty blocks than
    that thus has an equal one that is not empty, and need not give the empty ones.
    """
    keys = []
    for band, blocks, spare in size_bands(len(shingles), percent):
        # The hashes are sorted, so dealing them out by their leading bits keeps blocks together.
        block = ((shingles >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        present = np.flatnonzero(np.diff(block, prepend=block[0] + np.uint64(1)))
        xor = np.zeros(blocks, np.uint64)
        xor[block[present]] = np.bitwise_xor.reduceat(mix(shingles), present)
        named = mix(xor + mix(np.arange(blocks, dtype=np.uint64) + np.uint64(band << 32)))
        keys.append(named[block[present]] if blocks - len(present) <= spare else named)
    return np.concatenate(keys)


def parity_sketch(shingles: np.ndarray, size: int = SKETCH_BITS) -> bytes:
    """``size`` bits, each telling whether an odd number of the hashes fall on it."""
    bits = (shingles & np.uint64(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(bits, minlength=size) & 1).astype(np.uint8)).tobytes()


def long_sketch(shingles: np.ndarray) -> bytes:
    """A parity sketch of at least four bits for each shingle."""
    return parity_sketch(shingles, max(64, 1 << int(4 * len(shingles) - 1).bit_length()))


def sketch_distance(a: bytes, b: bytes) -> int:
    """Hamming distance of two sketches; the longer one is folded to the length of the other."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    size = min(len(x), len(y))
    x, y = (np.bitwise_xor.reduce(z.reshape(-1, size), axis=0) for z in (x, y))
    return int(np.bitwise_count(x ^ y).sum())


def node_of(shingles: np.ndarray) -> int:
    """A 63-bit name for a set; equal sets have equal names."""
    with np.errstate(over="ignore"):
        total = mix(shingles).sum(dtype=np.uint64) ^ np.bitwise_xor.reduce(shingles)
    return int(mix(np.array([total + np.uint64(len(shingles))], np.uint64))[0] >> np.uint64(1))


def _profiler(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches, keys = [], [], [], []
            for shingles in shingle_sets(batch.column("text"), words):
                sizes.append(len(shingles))
                nodes.append(node_of(shingles) if len(shingles) else None)
                sketches.append(parity_sketch(shingles) if len(shingles) else None)
                keys.append(block_keys(shingles, percent).view(np.int64) if len(shingles) else np.empty(0, np.int64))
            offsets = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.array(sketches, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys or [np.empty(0, np.int64)])))],
                names=["doc_id", "n_shingles", "node", "sketch", "keys"])
    return profile


def _forest(distance: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges of a minimum spanning forest over the allowed pairs (Prim's algorithm)."""
    n = len(distance)
    far = np.iinfo(np.int32).max
    weight = np.where(allowed, distance, far).astype(np.int32)
    best, parent = np.full(n, far, np.int32), np.full(n, -1)
    left = np.ones(n, bool)
    a, b = [], []
    for _ in range(n):
        v = int(np.argmin(np.where(left, best, far))) if (best[left] < far).any() else int(np.argmax(left))
        left[v] = False
        if best[v] < far:
            a.append(int(parent[v]))
            b.append(v)
        closer = left & (weight[v] < best)
        best[closer], parent[closer] = weight[v][closer], v
    return np.array(a, int), np.array(b, int)


def _comparer(percent: int, forest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compares the sketches within each group of rows with equal (key, tile)."""

    def close(rows: dict[str, np.ndarray], i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance = np.bitwise_count(rows["sketch"][i] ^ rows["sketch"][j]).sum(-1, dtype=np.int32)
        a, b = rows["n_shingles"][i], rows["n_shingles"][j]
        return distance, ((distance <= most_different(a + b, percent)) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
                          & (rows["component"][i] != rows["component"][j]))

    def pairs(rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        n = len(rows["node"])
        starts = np.flatnonzero(np.r_[True, (rows["key"][1:] != rows["key"][:-1]) | (rows["tile"][1:] != rows["tile"][:-1])])
        sizes = np.diff(np.r_[starts, n])
        two = starts[sizes == 2]
        _, linked = close(rows, two, two + 1)
        a, b = [two[linked]], [two[linked] + 1]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            at = np.arange(start, start + size)
            strips = [close(rows, at[k:k + 64, None], at[None, :]) for k in range(0, size, 64)]
            distance, allowed = (np.concatenate(x) for x in zip(*strips))
            i, j = _forest(distance, allowed) if forest else np.nonzero(np.triu(allowed))
            a.append(at[i])
            b.append(at[j])
        a, b = rows["node"][np.concatenate(a)], rows["node"][np.concatenate(b)]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b))], names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            new = {c: batch.column(c).to_numpy() for c in ("key", "tile", "node", "n_shingles", "component")}
            new["sketch"] = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
            held = {c: np.concatenate([held[c], x]) for c, x in new.items()} if held else new
            last = (held["key"] == held["key"][-1]) & (held["tile"] == held["tile"][-1])
            cut = int(np.argmax(last))
            if cut:
                yield pairs({c: x[:cut] for c, x in held.items()})
                held = {c: x[cut:] for c, x in held.items()}
        if held:
            yield pairs(held)
    return compare


def _siever(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sieve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            most = most_different(batch.column("size_a").to_numpy() + batch.column("size_b").to_numpy(), percent)
            sketches = [batch.column(c).to_pylist() for c in ("sketch_a", "sketch_b")]
            keep = [sketch_distance(a, b) <= m for a, b, m in zip(*sketches, most)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return sieve


def _own_texts(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds long sketches, and drops texts that only share their id with the text that a node stands for."""
    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(node_of(x), len(x), long_sketch(x)) if len(x) else (None, 0, None) for x in shingle_sets(batch.column("text"), words)]
            same = pa.array([f[0] == node for f, node in zip(found, batch.column("node").to_pylist())], pa.bool_())
            sizes, sketches = pa.array([f[1] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("text"), sizes, sketches],
                                             names=["node", "text", "n_shingles", "long_sketch"]).filter(same)
    return own


def _verifier(words: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(shingle_sets(batch.column("text_a"), words), shingle_sets(batch.column("text_b"), words)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return verify


def _candidates(shared: DataFrame, nodes: DataFrame, percent: int, forest: bool) -> DataFrame:
    """Pairs of nodes (a, b) that share a block, are close enough by their sketches and lie in different components."""
    tiles = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("node"), tiles).cast("int")
    sizes = shared.groupBy("key").agg(F.count("*").alias("members"))
    tiled = (shared.join(sizes, "key").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
             .withColumn("tile", F.least("own", "other").cast("long") * (1 << 31) + F.greatest("own", "other")))
    return (tiled.select("key", "tile", "node").join(nodes, "node")
            .select("key", "tile", "node", "n_shingles", "component", "sketch")
            .repartition("key", "tile").sortWithinPartitions("key", "tile", "node")
            .mapInArrow(_comparer(percent, forest), "a long, b long").distinct())


def link_documents(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles`` (distinct runs of ``words`` words; a shorter text
    counts as one) and ``component_id``, the smallest ``doc_id`` reachable over links.
    Null texts and texts without words have no shingles and link with nothing. Rows
    repeating a ``doc_id`` are compared by their own texts. An empty table gives an empty result.
    """
    with temporary_tables(docs.sparkSession) as store:
        return stored(_linked(docs.select("doc_id", "text"), words, percent, store), "near-copies")


def _linked(docs: DataFrame, words: int, percent: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    profiles = store(docs.mapInArrow(
        _profiler(words, percent), "doc_id long, n_shingles long, node long, sketch binary, keys array<long>"), "profiles")
    keys = profiles.filter("node is not null").select("node", F.explode("keys").alias("key"))
    shared = store(keys.repartition("key").sortWithinPartitions("key", "node")
                    .mapInArrow(shared_rows("key", "node"), "key long, node long"), "shared-blocks")
    met = shared.select("node").distinct()
    nodes = store(
        profiles.join(met.hint("merge"), "node").groupBy("node").agg(
            F.min("doc_id").alias("first_doc"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")),
        "nodes")
    close = store(_candidates(shared, nodes.withColumn("component", F.col("node")), percent, forest=True), "close-pairs")
    # One shuffle of the texts, by the same plan at every size, brings those that met to their nodes.
    paired = close.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "first_doc"), "node")
    texts = store(docs.join(paired.withColumnRenamed("first_doc", "doc_id").hint("merge"), "doc_id").select("node", "text")
                   .mapInArrow(_own_texts(words), "node long, text string, n_shingles long, long_sketch binary"), "paired-texts")

    def side(table: DataFrame, name: str, **columns: str) -> DataFrame:
        return table.select(F.col("node").alias(name), *[F.col(c).alias(f"{new}_{name}") for new, c in columns.items()]).hint("merge")

    def verified(pairs: DataFrame) -> DataFrame:
        sketches = {"size": "n_shingles", "sketch": "long_sketch"}
        sieved = (pairs.join(side(texts, "a", **sketches), "a").join(side(texts, "b", **sketches), "b")
                  .mapInArrow(_siever(percent), "a long, b long"))
        return store(sieved.join(side(texts, "a", text="text"), "a").join(side(texts, "b", text="text"), "b")
                      .mapInArrow(_verifier(words, percent), "a long, b long").distinct(), "links")

    links = verified(close)
    components = connected_components(links, store)
    grouped = nodes.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    rest = verified(_candidates(shared, grouped, percent, forest=False).join(close, ["a", "b"], "left_anti"))
    if not rest.isEmpty():
        components = connected_components(links.union(rest), store)

    labelled = (profiles.select("doc_id", "n_shingles", "node").join(components, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    first = labelled.filter("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (labelled.join(first, "component", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group that ``link_documents`` finds: the one with the smallest ``doc_id``.

    Columns are those of ``docs``. Rows that repeat a ``doc_id`` stay or go together.
    """
    dropped = link_documents(docs, words, percent).filter("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(dropped.hint("merge"), "doc_id", "left_anti").select(docs.columns)
