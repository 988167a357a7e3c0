"""Ranked search against scoring every document for every query, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from renewcast.llm import shared_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_search(docs, items, top):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    rows = []
    for item, text in items:
        scored = []
        for doc, c in counted:
            m = 100 - 25 + 25 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            if score > 0:
                scored.append((-score, doc))
        rows += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:top])]
    return rows


@pytest.mark.parametrize("block", [5000, 3])
def test_ranks_equal_scoring_every_document(spark, monkeypatch, block):
    monkeypatch.setattr(shared_search, "BLOCK_QUERIES", block)
    draw = random.Random(3)
    words = [f"w{n}" for n in range(60)] + ["Été", "été", "ÉTÉ", "x y", "a_b", "9"]
    docs = [(n, " ".join(draw.choices(words, k=draw.randrange(0, 40)))) for n in range(300)] + [(300, None), (301, "w1 " * 30_000), (302, "w1"), (303, "w1"), (304, "...")]
    shared = " ".join(words[:20])
    items = [(n, " ".join(draw.choices(words, k=8)) + (f" {shared}" if n % 2 else "")) for n in range(12)] + [(20, None), (21, "?"), (22, "nowhere"), (23, "W1 w1-w1")]
    given = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score int, item_id int")
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    got = [tuple(r) for r in shared_search.search(given, asked, 7).orderBy("item_id", "rank").collect()]
    assert got == plain_search(docs, items, 7)


def test_no_documents_or_items_give_no_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert shared_search.search(docs.where("doc_id = 2"), items).collect() == []
    assert shared_search.search(docs, items.limit(0)).collect() == []


def test_shared_terms_are_added_up_once():
    queries = [[1, 2, 3, 4, 5], [4, 3, 2, 1, 6], [1, 2, 3, 4, 4]]
    plan = shared_search.share_terms(queries, 7)
    assert [len(left) for left, _ in plan.levels] == [2, 1] and len(plan.nodes) == 6
