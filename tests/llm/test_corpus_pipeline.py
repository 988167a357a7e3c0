"""All stages of the corpus pipeline on a small made-up corpus, and on odd and empty input."""

from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, number string, offset string, node string, tokens string"


def corpus() -> list[tuple]:
    """Made-up texts: half of the labelled ones insult, some are near copies, and one holds a made-up credential."""
    draw = np.random.default_rng(9)
    rows = []
    for n in range(240):
        text = " ".join(f"w{x}" for x in draw.integers(0, 5000, 60)) + (" you moron shut up" * 3 if n % 4 == 0 else " have a good day" * 3)
        rows.append((n, text))
    rows += [(300 + n, rows[1][1] + f" end{n}") for n in range(3)]
    rows += [(310, "login with password = 'q7w8e9r0t1y2u3i4' " + rows[2][1][:40]), (311, None), (312, ""), (313, "one two " * 5000)]
    return [(i, t, "en" if i % 3 else None, f"s{i % 2}", None if t is None else len(t), "a", "b", "c", "d") for i, t in rows]


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(corpus(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(n, int(n % 4 == 0)) for n in range(240)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_stages_keep_clean_documents_and_pack_all_that_is_left(spark, source):
    docs = spark.read.parquet(f"{source}/documents.parquet")
    given, left = docs.columns, {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, source), name)
        assert docs.columns == given
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    toxic = set(range(0, 240, 4))
    assert not toxic & set(left["toxicity"]) and len(left["toxicity"]) >= 180
    assert {1, 300, 301, 302} & set(left["near_copies"]) == {1}
    assert set(left["secrets"]) == set(left["near_copies"]) and "q7w8e9r0t1y2u3i4" not in left["secrets"][310]
    packed = pipeline.stored(pipeline.STAGES[-1][1](spark, docs, source), "packing").collect()
    assert {r.doc_id for r in packed} == set(left["mixing"])
    for doc in left["mixing"]:
        pieces = sorted((r.start, r.length, r.doc_tokens) for r in packed if r.doc_id == doc)
        assert sum(length for _, length, _ in pieces) == pieces[0][2] and pieces[0][0] == 0


def test_stages_stand_an_empty_table(spark, source):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in pipeline.STAGES:
        assert stage(spark, empty, source).collect() == []
