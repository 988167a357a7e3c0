"""Encoding along a trie against the tokenizer library, on texts made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest
import tokenizers

from renewcast.llm import trie_bpe

TEXTS = [
    "The cat can't catch cattle, categories or CATALOGUES!!", "  spaces\tand\nlines  ", None, "", " ", "foo<|endoftext|>bar <|STARTOFTEXT|>",
    "ΌΣΟΣ İstanbul ǅ é ́a", "no break\u0085next x\x1cy", "</w> a</w>b", "日本語テキスト １２３ ½", "a" * 4000, "ab" * 30_000 + "é" * 999, "👍🏽 \x00\x7f",
]


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_text_equal_the_library(spark, vocabulary):
    rows = [(n, text, 1, "clash") for n, text in enumerate(TEXTS * 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int, decoded string")
    library = tokenizers.Tokenizer.from_file(vocabulary)
    encoded = trie_bpe.encode_documents(docs, vocabulary, decoded=True)
    got = encoded.collect()
    assert trie_bpe.decode_documents(encoded.drop("decoded"), vocabulary).collect() == got
    assert len(got) == len(rows)
    for r in got:
        ids = library.encode(rows[r.doc_id][1] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids and r.n_tokens == len(ids)
        assert r.decoded == library.decode(ids, skip_special_tokens=False)
    assert trie_bpe.encode_documents(docs.limit(0), vocabulary).collect() == []


def test_random_words_equal_the_library(vocabulary):
    draw = np.random.default_rng(8)
    words = ["".join(draw.choice(list("aeinrst"), draw.integers(1, 12))) for _ in range(3000)]
    with open(vocabulary, encoding="utf-8") as file:
        encoded = dict(trie_bpe.TrieBpe(file.read()).encode_words(words))
    library = tokenizers.Tokenizer.from_file(vocabulary)
    assert all(encoded[w] == library.encode(w, add_special_tokens=False).ids for w in words)
