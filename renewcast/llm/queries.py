"""Corpus jobs over the text tables: each takes (spark, source_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.llm import (mixing, packing, repeated_passages, secret_scan, shared_search, shingle_join, topk_search, toxicity, trie_bpe,
                           warc, winnowing)
from renewcast.llm.storage import new_folder, read_table, stored


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return shingle_join.link_documents(read_table(spark, source_dir, "documents"), words=3, percent=90)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each token piece of every document lies in the training sequences, with a checksum of its ids."""
    pieces = packing.tokenize(read_table(spark, source_dir, "documents"), tokenizer_path())
    return packing.assign_sequences(stored(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, and whether it was held out from fitting."""
    docs = read_table(spark, source_dir, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", toxicity.held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def credentials(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials found in every document, with opaque keys added where only a few owners hold them."""
    rows = secret_scan.judge(secret_scan.scan(read_table(spark, source_dir, "documents")))
    base = F.filter("spans", lambda s: s["rank"] < len(secret_scan.BASE_KINDS))
    live = F.filter("spans", lambda s: F.array_contains(F.col("live_hashes"), s["value_hash"]))
    reported = F.filter("spans", lambda s: (s["rank"] < len(secret_scan.BASE_KINDS)) | F.array_contains(F.col("live_hashes"), s["value_hash"]))
    counts = [secret_scan.count_kind(F.col("spans"), rank).alias(f"n_{kind[0]}") for rank, kind in enumerate(secret_scan.BASE_KINDS)]
    return rows.select("doc_id", *counts, F.sha2(secret_scan.spelled(base), 256).alias("base_sha256"),
                       secret_scan.spelled(reported).alias("spans"), secret_scan.spelled(live).alias("live_spans"), "owners", "repositories")


def mixing_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's sampling probability under evened-out source, language and topic shares, and whether it is drawn."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "source", "lang", "text")
    profiled = stored(mixing.with_profiles(docs).drop("text"), "word-profiles")
    rated = mixing.sampling_rates(mixing.with_topics(profiled, mixing.fit_topics(profiled)))
    return rated.withColumn("sampled", mixing.sampled())


def largest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors with the largest integer inner product for every fiftieth vector."""
    scaled = F.transform("embedding", lambda x: F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x.cast("double")).cast("double")))
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", scaled.alias("vector"))
    return topk_search.top_products(vectors, vectors.filter("vec_id % 50 = 0"))


def fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint, that of the text with its last third replaced from the next document, and how alike they are."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = winnowing.with_next(docs, ["text", "kept"], lambda rows: winnowing.with_fingerprint(rows, "text", "kept"))
    rows = rows.withColumn("n_chars", F.length("text").cast("long")).withColumn("cut", F.floor(F.col("n_chars") / 3).cast("int"))
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - F.col("cut")), F.substring("next_text", F.lit(1), F.col("cut")))
    rows = winnowing.with_fingerprint(rows.withColumn("edited", edited).drop("text", "next_text"), "edited", "edited_kept")
    return rows.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), winnowing.spelled(F.col("kept")).alias("fingerprint"),
                       winnowing.spelled(F.col("edited_kept")).alias("edited_fingerprint"),
                       winnowing.likeness(F.col("kept"), F.col("edited_kept")).alias("near_edited"),
                       winnowing.likeness(F.col("kept"), F.col("next_kept")).alias("near_next"))


def without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that also occur elsewhere."""
    cut = repeated_passages.remove_repeats(read_table(spark, source_dir, "documents"))
    return cut.withColumn("kept_sha256", F.sha2("kept", 256)).withColumn("text", F.make_valid_utf8(F.col("kept").cast("string"))).drop("kept")


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records as read back from them."""
    folder = new_folder(spark, "archives")
    warc.write_archives(read_table(spark, source_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's number of tokens in a vocabulary of whole words, with digests of its ids and of the text they decode to."""
    rows = trie_bpe.encode_documents(read_table(spark, source_dir, "documents"), tokenizer_path("word_bpe_49k.json"), decoded=True)
    return rows.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 documents that rank highest for the terms of each benchmark item."""
    return shared_search.search(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
