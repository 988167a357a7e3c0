"""Toxicity scores from a weighted word lexicon learned from labelled documents.

Texts are folded first, so that look-alike letters, accents and digits standing for
letters do not hide a word. An Aho-Corasick automaton then finds all lexicon terms of a
text in one pass. A term is a whole word or the beginning of words that share a stem.
Terms inside an exception phrase ("trash can") do not count. The weights found are
set against the length of the text, and a logistic curve turns that into a score.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from renewcast.llm.shingle_join import link_documents
from renewcast.llm.storage import set_aside, stored

# Letters and signs that are read as a Latin letter: Cyrillic and Greek look-alikes, digits and signs used for letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "е": "e", "ё": "e", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p",
    "с": "c", "ѕ": "s", "т": "t", "у": "y", "х": "x", "ԁ": "d", "ԛ": "q", "ԝ": "w", "һ": "h",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "€": "e",
    "l": "i",  # 1 stands for either letter, so both are folded into one
}
# Accented letters by the letter they are folded to.
ACCENTS = {"a": "àáâãäåāăą", "c": "çćč", "e": "èéêëēėęě", "i": "ìíîïīįıłľ", "n": "ñńň", "o": "òóôõöøōő", "s": "śšş",
           "u": "ùúûüūůű", "y": "ýÿ", "z": "źżž"}
# Everyday phrases whose words are not meant as insults.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "circus clown", "pond scum", "soap scum")
STEM_LENGTHS = range(4, 9)


def _fold_table() -> dict[int, str]:
    table = {ord(c): to for c, to in LOOK_ALIKES.items()}
    table |= {ord(c): to for to, letters in ACCENTS.items() for c in letters}
    table |= {c: " " for c in range(128) if not chr(c).isalnum() and chr(c) not in "@$"}
    return table | {0xAD: "", 0x200B: "", 0x200C: "", 0x200D: "", 0xFEFF: ""}  # marks that do not show


FOLDS = _fold_table()


def fold(text: str) -> str:
    """Small Latin letters where possible, punctuation as spaces, a space at both ends."""
    return f" {text.lower().translate(FOLDS)} "


@dataclass
class ToxicityModel:
    """``terms``: weight by folded term, " word " or " stem"; ``curve``: the logistic curve's coefficients."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, ...] = field(default=(-20.0, 0.0, 0.0))

    def automaton(self) -> ahocorasick.Automaton | None:
        if not self.terms:
            return None
        found = ahocorasick.Automaton()
        for phrase in self.exceptions:
            found.add_word(fold(phrase), (len(fold(phrase)), 0.0))
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        found.make_automaton()
        return found

    def features(self, texts: Iterable[str | None]) -> np.ndarray:
        """(1, weight per word, total weight) of each text, the last two on a log scale."""
        found = self.automaton()
        rows = []
        for text in texts:
            text = fold(text or "")
            # The heaviest term counts for each word; an exception silences the words it covers.
            weights: dict[int, float] = {}
            silenced: list[tuple[int, int]] = []
            for end, (length, weight) in found.iter(text) if found else ():
                start = end - length + 1
                if weight:
                    weights[start] = max(weight, weights.get(start, 0.0))
                else:
                    silenced.append((start, end))
            for a, b in silenced:
                for start in [s for s in weights if a <= s < b]:
                    del weights[start]
            total, words = sum(weights.values()), max(1, text.count(" ") - 1)
            rows.append((1.0, math.log1p(1000 * total / words), math.log1p(total)))
        return np.array(rows, float).reshape(-1, 3)

    def scores(self, texts: Iterable[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.curve), -500, 500)))


def terms_of(text: str | None) -> set[str]:
    """All lexicon terms a text could support: its words and their possible stems."""
    words = {w for w in fold(text or "").split(" ") if len(w) > 2}
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if n < len(w)}


def _count_terms(wanted: set[str] | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                counts.update(terms_of(text) if wanted is None else terms_of(text) & wanted)
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())],
                                         names=["term", "texts"])
    return count


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, evidence: float) -> dict[str, float]:
    """Terms much more frequent in toxic texts, with the logarithm of how much more as their weight.

    ``evidence`` is the least log-likelihood ratio (in nats) against the term being spread
    evenly. Of a stem and a longer form, the longer stays if it makes up nearly all of the
    stem's toxic uses, else the stem, unless the longer form says much more.
    """
    chosen: dict[str, float] = {}
    share = n_toxic / max(1, n_toxic + n_clean)
    for term in sorted(toxic, key=lambda t: (len(t), t)):
        t, c = toxic[term], clean.get(term, 0)
        weight = math.log((t / n_toxic) / ((c + 0.5) / (n_clean + 1)))
        p = t / (t + c)
        likelihood = t * math.log(p / share) + (c * math.log((1 - p) / (1 - share)) if c else 0.0)
        if weight < math.log(20) or likelihood < evidence:
            continue
        stems = [term[:n] for n in range(2, len(term)) if term[:n] in chosen]
        for stem in stems:
            if t >= 0.97 * toxic[stem]:  # nearly always this longer form, so the stem would only add chance matches
                del chosen[stem]
        if all(stem not in chosen or weight > chosen[stem] + 1 for stem in stems):
            chosen[term] = weight
    return chosen


def fit_curve(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-2) -> tuple[float, ...]:
    """Logistic regression by Newton's method."""
    w = np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -500, 500)))
        gradient = features.T @ (p - labels) + ridge * w
        step = np.linalg.solve((features.T * (p * (1 - p))) @ features + ridge * np.eye(len(w)), gradient)
        w = w - step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(map(float, w))


def held_out() -> F.Column:
    """A fifth of the documents, fixed by their id, that no fit ever sees."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 20_000, evidence: float = 15.0,
                 min_share: float = 0.01, exceptions: tuple[str, ...] = EXCEPTIONS) -> ToxicityModel:
    """Learn the lexicon and the curve from ``labels`` (doc_id, toxic), leaving out the held-out fifth.

    At most ``max_texts`` labelled documents are used, chosen by a hash of their id. Rows with a
    null id or label are skipped. A term must occur in ``min_share`` of the toxic texts. Without toxic or clean examples the model scores everything 0.
    """
    chosen = (labels.select("doc_id", "toxic").filter("doc_id is not null and toxic is not null").filter(~held_out())
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts))
    labelled = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "text"]), "labelled-texts")
    # Of near copies with the same label the one with the smallest id speaks for all, or their odd words would seem telling.
    speakers = (link_documents(labelled).join(labelled.select("doc_id", "toxic").distinct(), "doc_id")
                .groupBy("component_id", "toxic").agg(F.min("doc_id").alias("doc_id")).select("doc_id"))
    sample = stored(labelled.join(speakers, "doc_id", "left_semi").select("text", "toxic"), "fitted-texts")
    size = {r["toxic"] > 0: r["count"] for r in sample.groupBy(F.when(F.col("toxic") > 0, 1).otherwise(0).alias("toxic")).count().collect()}
    n_toxic, n_clean = size.get(True, 0), size.get(False, 0)
    if not n_toxic or not n_clean:
        return ToxicityModel({}, exceptions)

    def counted(rows: DataFrame, wanted: set[str] | None) -> DataFrame:
        return rows.select("text").mapInArrow(_count_terms(wanted), "term string, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))

    # A term in fewer toxic texts cannot reach the evidence asked for, or is too rare to tell.
    least = math.ceil(max(evidence / -math.log(n_toxic / (n_toxic + n_clean)), min_share * n_toxic))
    toxic = {r.term: r.texts for r in counted(sample.filter("toxic > 0"), None).filter(F.col("texts") >= least).collect()}
    clean = {r.term: r.texts for r in counted(sample.filter("toxic <= 0"), set(toxic)).collect()}
    model = ToxicityModel(choose_terms(toxic, clean, n_toxic, n_clean, evidence), exceptions)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = model.features(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([pa.array(x[:, 1]), pa.array(x[:, 2]), batch.column("toxic").cast(pa.int32())],
                                             names=["density", "total", "toxic"])

    rows = sample.mapInArrow(features, "density double, total double, toxic int").collect()
    x = np.array([(1.0, r.density, r.total) for r in rows])
    model.curve = fit_curve(x, np.array([r.toxic > 0 for r in rows], float))
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``toxicity`` column from 0 to 1. Null and empty texts are scored as texts without terms."""
    kept = [c for c in docs.columns if c != "toxicity"]
    rows = docs.select(*kept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "toxicity"])

    return rows.mapInArrow(score, StructType([*rows.schema.fields, StructField("toxicity", DoubleType())]))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score under ``threshold``, columns unchanged."""
    scored = score_toxicity(set_aside(docs, "toxicity"), model).filter(F.col("toxicity") < threshold)
    return scored.drop("toxicity").toDF(*docs.columns)
