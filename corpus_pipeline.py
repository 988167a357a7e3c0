"""Turns raw documents into packed training sequences, stage by stage.

Toxic documents go, one document of each group of near copies stays, live-looking
credentials are blanked out, sources are sampled to evened-out weights, and what is left is
tokenized and packed. Every stage writes its result to the session's shared work folder, and
the next one starts from those files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renewcast.llm import mixing, packing, secret_scan, shingle_join, toxicity
from renewcast.llm.queries import tokenizer_path
from renewcast.llm.storage import read_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leaves out documents that the toxicity model, fitted on the corpus's labels, rejects."""
    model = toxicity.fit_toxicity(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def remove_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one document of each group whose five-word shingles are at least 80% alike."""
    return shingle_join.drop_near_copies(docs)


def blank_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replaces credentials that only a few owners hold."""
    return secret_scan.redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Samples documents so that large sources, languages and topics lose weight to small ones."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token pieces with their places in the training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_copies", remove_near_copies),
    ("secrets", blank_secrets),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``source_dir``; returns the packed pieces."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
