"""Mixing document sources to target weights by iterative proportional fitting (raking).

The corpus is summed into cells of source, language and topic. Raking scales the cells'
token weights, within bounds, until every marginal meets its target, and each document is then sampled
with the probability that its cell's weight gives. Every value of a marginal has its own target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.llm.storage import set_aside, stored
from renewcast.llm.words import ascii_lower, find_words, text_chunks, word_hashes

MARGINS = ("source", "lang", "topic")
OTHER = "other"
PROFILE_BUCKETS = 512
PROFILE_STEPS = 65_535
DRAWS = 1 << 40
# Cells whose rates are sent to every task; more of them are joined by a shuffle.
MOST_BROADCAST = 100_000
# Topic centres that move less than this between two rounds have settled.
SETTLED = 3e-5


def word_profiles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word counts, unit-length profiles of hashed words) for runs of texts."""
    for _, data, offsets in text_chunks(texts):
        starts, ends = find_words(ascii_lower(data), offsets)
        bucket = (word_hashes(ascii_lower(data), starts, ends) % np.uint64(PROFILE_BUCKETS)).astype(np.int64)
        rows = np.searchsorted(starts, offsets)
        counts = np.diff(rows)
        text = np.repeat(np.arange(len(counts)), counts)
        profile = np.sqrt(np.bincount(text * PROFILE_BUCKETS + bucket, minlength=len(counts) * PROFILE_BUCKETS)
                          .reshape(len(counts), PROFILE_BUCKETS))
        yield counts, profile / np.maximum(np.linalg.norm(profile, axis=1, keepdims=True), 1e-12)


def _packed_profiles(texts: pa.Array) -> pa.Array:
    tokens, profiles = [np.empty(0, np.int64)], []
    for counts, profile in word_profiles(texts):
        tokens.append(np.maximum(counts, 1))
        profiles += [row.tobytes() for row in np.rint(profile * PROFILE_STEPS).astype(np.uint16)]
    return pa.StructArray.from_arrays([pa.array(np.concatenate(tokens)), pa.array(profiles, pa.binary())], ["tokens", "profile"])


def with_profiles(docs: DataFrame) -> DataFrame:
    """``docs`` with ``tokens`` (its words, at least 1) and ``profile``, its word profile in whole steps of 1 / PROFILE_STEPS."""
    rows = docs.select(*[c for c in docs.columns if c not in ("tokens", "profile")])
    return rows.withColumn("_words", F.arrow_udf(_packed_profiles, "tokens long, profile binary")("text")).select(*rows.columns, "_words.*")


def _unpacked(profiles: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(profiles.to_pylist()), np.uint16).reshape(-1, PROFILE_BUCKETS)


def _likeness(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return profiles.astype(np.float32) @ (centres.T / PROFILE_STEPS).astype(np.float32)


def first_centres(profiles: DataFrame, topics: int) -> np.ndarray:
    """Profiles of up to ``topics`` documents, each drawn from all with a chance that grows with its distance from those before."""
    centres = np.zeros((0, PROFILE_BUCKETS))
    for turn in range(topics):
        def draw(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            best: list[tuple[float, bytes]] = []
            for batch in batches:
                rows = _unpacked(batch.column("profile"))
                distance = 1 - _likeness(rows, centres).max(1, initial=0)
                chance = (batch.column("draw").to_numpy().astype(float) + 1) / (DRAWS + 1)
                late = np.where((distance > 1e-3) & rows.any(1), -np.log(chance) / np.maximum(distance, 1e-3), np.inf)
                if len(rows) and np.isfinite(late.min()):
                    best = [min([*best, *((late.min(), rows[n].tobytes()) for n in np.flatnonzero(late == late.min()))])]
            yield pa.RecordBatch.from_arrays([pa.array([b[0] for b in best], pa.float64()), pa.array([b[1] for b in best], pa.binary())],
                                             names=["late", "profile"])

        drawn = profiles.select("profile", F.pmod(F.xxhash64("profile", F.lit(turn)), F.lit(DRAWS)).alias("draw"))
        first = drawn.mapInArrow(draw, "late double, profile binary").orderBy("late", "profile").first()
        if first is None:
            break
        centre = np.frombuffer(bytes(first["profile"]), np.uint16).astype(float)
        centres = np.vstack([centres, centre / np.linalg.norm(centre)])
    return centres if len(centres) else np.zeros((1, PROFILE_BUCKETS))


def fit_topics(profiles: DataFrame, topics: int = 8, rounds: int = 20) -> np.ndarray:
    """Topic centres by spherical k-means over the ``profile`` of every row.

    Each round reads all rows; only the sums per centre come back. They are whole numbers, so the
    order in which tasks finish doesn't change them.
    """
    centres = first_centres(profiles, topics)
    for _ in range(rounds):
        def add(batches: Iterator[pa.RecordBatch], centres: np.ndarray = centres) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centres.shape, np.int64)
            for batch in batches:
                rows = _unpacked(batch.column("profile"))
                nearest = _likeness(rows, centres).argmax(1)
                for k in range(len(centres)):
                    sums[k] += rows[nearest == k].sum(0, dtype=np.int64)
            places = np.flatnonzero(sums)
            yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64()), pa.array(sums.ravel()[places])], names=["place", "amount"])

        summed = profiles.select("profile").mapInArrow(add, "place long, amount long").groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
        sums = np.zeros(centres.size)
        sums[summed["place"].to_numpy(np.int64)] = summed["amount"].to_numpy(float)
        sums = sums.reshape(centres.shape)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(length > 0, sums / np.maximum(length, 1), centres)
        still = np.abs(moved - centres).max() < SETTLED
        centres = moved
        if still:
            break
    return centres


def with_topics(profiled: DataFrame, centres: np.ndarray) -> DataFrame:
    """``profiled`` with ``topic``, the centre nearest to its ``profile``, in place of the profile."""
    @F.arrow_udf("string")
    def topic(profiles: pa.Array) -> pa.Array:
        return pa.array([f"topic-{t}" for t in _likeness(_unpacked(profiles), centres).argmax(1)], pa.string())

    return profiled.withColumn("topic", topic("profile")).drop("profile")


def margin_sums(weights: np.ndarray, places: np.ndarray, values: int) -> np.ndarray:
    """The weight of each value of a margin; ``places`` tells which value each cell has."""
    return np.bincount(places, weights, values).astype(float)


def rake(weights: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], rounds: int = 200, tolerance: float = 1e-9,
         least: np.ndarray | float = 0.0, most: float = np.inf) -> np.ndarray:
    """Scale cell weights until the sums over the cells of each value match its target share.

    ``places`` has, for each margin, the value that each cell belongs to. Targets of values without
    any weight are shared out among the others. No cell's share is scaled by less than ``least`` or more
    than ``most``. Where the bounds or missing cells make the targets contradict each other, the last
    round's weights are returned, which keep to the bounds.
    """
    shares = weights / max(weights.sum(), 1e-300)
    fitted, lowest, highest = shares, shares * least, shares * min(most, 1e300)
    for _ in range(rounds):
        worst = 0.0
        for at, target in zip(places, targets):
            sums = margin_sums(fitted, at, len(target))
            wanted = np.where(sums > 0, target, 0)
            wanted = wanted / max(wanted.sum(), 1e-300)
            factor = np.divide(wanted, sums, out=np.zeros_like(sums), where=sums > 0)
            worst = max(worst, float(np.abs(wanted - sums).max(initial=0)))
            fitted = np.clip(fitted * factor[at], lowest, highest)
        if worst < tolerance:
            break
    return fitted


def beyond_strays(weights: np.ndarray, strays: float) -> np.ndarray:
    """Which weights are not among the smallest ones that together hold up to ``strays`` of the total."""
    order = np.argsort(weights, kind="stable")
    large = np.empty(len(weights), bool)
    large[order] = np.cumsum(weights[order]) > strays * weights.sum()
    return large


def keep_rates(weights: np.ndarray, places: list[np.ndarray], targets: list[np.ndarray], decisive: list[np.ndarray], strays: float,
               tolerance: float = 0.01) -> np.ndarray:
    """Each cell's sampling rate, at most 1, that brings the margins to the target shares.

    The largest factor of any cell sets the rate of all others, so a few documents in an unusual
    cell could cost most of the corpus. Factors are therefore bounded. The bound is at least what the
    most wanted ``decisive`` value needs. It grows while that brings the margins closer to their
    targets by more than ``tolerance`` of all tokens, up to what independent margins or the cells beyond the smallest
    need, which together hold ``strays`` of the weight. Those smallest cells give what they can within it.
    """
    shares = [margin_sums(weights, at, len(t)) / max(weights.sum(), 1e-300) for at, t in zip(places, targets)]
    needs = [np.divide(t, s, out=np.zeros_like(s), where=s > 0) for t, s in zip(targets, shares)]
    least = np.ones(len(weights))
    for at, need in zip(places, needs):
        least = least * np.minimum(need, 1)[at]

    def factors(fitted: np.ndarray) -> np.ndarray:
        return np.divide(fitted * weights.sum(), weights, out=np.zeros_like(fitted), where=weights > 0)

    def miss(fitted: np.ndarray) -> float:
        total = max(fitted.sum(), 1e-300)
        return max(float(np.abs(margin_sums(fitted, at, len(t)) / total - t).sum()) / 2 for at, t in zip(places, targets))

    largest = [max(1.0, float(need[d].max(initial=0))) for need, d in zip(needs, decisive)]
    large = factors(rake(weights, places, targets))[beyond_strays(weights, strays)]
    bounds = np.geomspace(max(largest), max(float(np.prod(largest)), float(large.max(initial=0))), 12)
    fits = [rake(weights, places, targets, least=least, most=bound) for bound in bounds]
    closest = min(map(miss, fits))
    rate = factors(next(f for f in fits if miss(f) <= closest + tolerance))
    return rate / max(rate.max(initial=0), 1e-300)


def tempered(shares: np.ndarray, power: float) -> np.ndarray:
    """Shares evened out by an exponent under 1: large values lose weight to small ones."""
    raised = np.where(shares > 0, shares, 0) ** power * (shares > 0)
    return raised / max(raised.sum(), 1e-300)


def _target(values: np.ndarray, shares: np.ndarray, given: dict[str, float] | None, power: float) -> np.ndarray:
    if given is None:
        return tempered(shares, power)
    named = np.isin(values, list(given))
    rest = np.where(named, 0, shares)
    return np.array([given.get(v, 0.0) for v in values]) * named + given.get(OTHER, 0.0) * rest / max(rest.sum(), 1e-300)


def sampling_rates(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = 0.85,
                   strays: float = 0.02) -> DataFrame:
    """``docs`` with the ``keep_probability`` that brings the sampled tokens to the target shares.

    ``docs`` has source, lang, topic and tokens. ``targets`` gives shares by margin and value, ``other``
    standing for all values not named; a margin not given takes its present shares, evened out by
    ``power``. Every value has a target of its own, however small it is. The probabilities are as
    large as the targets allow: the most wanted cell is kept whole. The smallest values and cells, up to
    ``strays`` of the tokens together, don't lower the others' probabilities; where only they could
    meet a target, it is met as nearly as the rest allows. Nulls count as an empty value.

    The cells, one for each combination of source, language and topic, are fitted on the driver: a source is a
    collection of documents, so their number doesn't grow with the documents.
    """
    value = {m: F.coalesce(F.col(m).cast("string"), F.lit("")) for m in MARGINS}
    cells = docs.groupBy(*[value[m].alias(m) for m in MARGINS]).agg(F.sum("tokens").cast("double").alias("tokens")).toPandas()
    cells = cells.sort_values(list(MARGINS), ignore_index=True)
    tokens = cells["tokens"].fillna(0).to_numpy(float)
    places, wanted, decisive = [], [], []
    for margin in MARGINS:
        values, at = np.unique(cells[margin].to_numpy(object).astype(str), return_inverse=True)
        shares = margin_sums(tokens, at, len(values)) / max(tokens.sum(), 1e-300)
        given = (targets or {}).get(margin)
        places.append(at)
        wanted.append(_target(values, shares, given, power))
        decisive.append(beyond_strays(shares, strays) | np.isin(values, list(given or {})))
    rates = keep_rates(tokens, places, wanted, decisive, strays)

    names = [f"{m}_class" for m in MARGINS]
    rows = [(*key, float(rate)) for *key, rate in zip(*(cells[m] for m in MARGINS), rates)]
    rated = docs.sparkSession.createDataFrame(rows, ", ".join(f"{n} string" for n in names) + ", keep_probability double")
    kept = [c for c in docs.columns if c != "keep_probability"]
    if len(rows) <= MOST_BROADCAST:
        rated = F.broadcast(rated)
    return docs.select(*kept, *[value[m].alias(n) for m, n in zip(MARGINS, names)]).join(rated, names).select(*kept, "keep_probability")


def sampled(seed: int = 1) -> F.Column:
    """Whether a document is in the sample: a fixed draw from its id and the seed against its probability."""
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return draw < F.col("keep_probability")


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, power: float = 0.85, seed: int = 1) -> DataFrame:
    """The sampled rows of ``docs``, columns unchanged."""
    rows = set_aside(docs, "tokens", "profile", "topic", "keep_probability", *[f"{m}_class" for m in MARGINS])
    profiled = stored(with_profiles(rows), "word-profiles")
    rated = sampling_rates(with_topics(profiled, fit_topics(profiled)), targets, power)
    return rated.filter(sampled(seed)).select(*rows.columns).toDF(*docs.columns)
