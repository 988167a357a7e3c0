"""Laws of the classifier: probabilities, persistence, label coding and metrics."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from renewcast.operators import analytics
from renewcast.operators import model as mdl
from renewcast.operators import sampling as smp
from renewcast.schemas import MODEL_INPUTS


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up model rows where cancelling terms have more cancelled orders."""
    rng = random.Random(3)
    rows = []
    for i in range(240):
        cancel = i % 2 == 0
        rows.append((i, "cancel" if cancel else "renew", rng.choice(["new", "renew"]), rng.randint(3, 6) if cancel else rng.randint(0, 2),
                     rng.randint(5, 25), rng.random() * 5, rng.random() < 0.5))
    df = spark.createDataFrame(rows, "user_subscription_id long, actual_Y string, subscription_type string, total_cancel long,"
                                     " delivered_orders long, avg_rating double, last_failed_order boolean")
    for c in MODEL_INPUTS:
        if c not in df.columns:
            df = df.withColumn(c, F.lit(False) if c in ("last_order_OTIF", "last_order_issue") else F.lit(0).cast("long"))
    df = df.withColumn("otif_late", F.lit(0.0))
    coding = smp.fit_type_coding(df)
    return coding.transform(df).withColumn(smp.TYPE_CODE, F.col(smp.TYPE_CODE).cast("int")), coding


def test_fit_score_round_trip(spark, planted, scratch):
    rows, coding = planted
    model = mdl.fit_classifier(rows, coding, seed=7, maxIter=5)
    scored = mdl.score(model, rows, keep=["user_subscription_id", "actual_Y"])
    bad = scored.where((F.abs(F.col("cancel_prob") + F.col("renew_prob") - 1) > 1e-9)
                       | ~F.col("predicted_Y").isin("cancel", "renew")
                       | ((F.col("cancel_prob") > 0.5) & (F.col("predicted_Y") != "cancel")))
    assert bad.count() == 0
    accuracy = scored.where(F.col("predicted_Y") == F.col("actual_Y")).count() / scored.count()
    assert accuracy > 0.8
    mdl.save_model(model, scratch + "/model")
    again = mdl.score(mdl.load_model(scratch + "/model"), rows, keep=["user_subscription_id"])
    a = sorted(scored.select("user_subscription_id", "predicted_Y", "cancel_prob").collect())
    b = sorted(again.select("user_subscription_id", "predicted_Y", "cancel_prob").collect())
    assert a == b


def test_type_coding_is_kept_for_a_batch_of_one_type(spark, planted):
    rows, coding = planted
    model = mdl.fit_classifier(rows, coding, seed=7, maxIter=3)
    renew_only = rows.where(F.col("subscription_type") == "renew").drop(smp.TYPE_CODE)
    coded = model.stages[0].transform(renew_only).select(smp.TYPE_CODE).distinct().collect()
    assert [r[0] for r in coded] == [1.0]


def test_metrics_match_brute_force(spark):
    pairs = [("cancel", "cancel"), ("cancel", "renew"), ("renew", "renew"), ("renew", "renew"), ("renew", "cancel"),
             ("cancel", "cancel")]
    df = spark.createDataFrame(pairs, "actual_Y string, predicted_Y string")
    got = {r["positive_label"]: r for r in mdl.classification_metrics(df).collect()}
    for p in ("cancel", "renew"):
        tp = sum(a == p and q == p for a, q in pairs)
        fp = sum(a != p and q == p for a, q in pairs)
        fn = sum(a == p and q != p for a, q in pairs)
        precision, recall = 100 * tp / (tp + fp), 100 * tp / (tp + fn)
        r = got[p]
        assert r["rows"] == len(pairs)
        assert r["accuracy"] == pytest.approx(100 * sum(a == q for a, q in pairs) / len(pairs))
        assert r["precision"] == pytest.approx(precision) and r["recall"] == pytest.approx(recall)
        assert r["f1"] == pytest.approx(2 * precision * recall / (precision + recall))


def test_metrics_zero_over_zero_is_zero(spark):
    df = spark.createDataFrame([("renew", "renew")], "actual_Y string, predicted_Y string")
    r = {x["positive_label"]: x for x in mdl.classification_metrics(df).collect()}["cancel"]
    assert (r["precision"], r["recall"], r["f1"], r["accuracy"]) == (0.0, 0.0, 0.0, 100.0)


def test_the_planted_behaviour_is_the_most_important(planted):
    rows, coding = planted
    weights = dict(mdl.feature_importance(mdl.fit_classifier(rows, coding, seed=7, maxIter=3)))
    assert tuple(weights) == MODEL_INPUTS and sum(weights.values()) == pytest.approx(1)
    assert max(weights, key=weights.get) == "total_cancel" and weights["otif_late"] == 0


def test_drift_of_inputs_per_scoring_date(spark):
    rows = spark.createDataFrame(
        [(1, "cancel", "new", 2, True), (1, "renew", "renew", 4, False), (1, "renew", "renew", None, None), (2, "renew", "new", None, True)],
        "as_of int, actual_Y string, subscription_type string, total_cancel int, last_failed_order boolean")
    drift = analytics.input_drift(rows, ("subscription_type", "total_cancel", "last_failed_order"))
    assert drift.columns == ["as_of", "rows", "cancelled", "share_new", "mean_total_cancel", "mean_last_failed_order"]
    assert sorted(map(tuple, drift.collect())) == [(1, 3, 1, pytest.approx(1 / 3), 3.0, 0.5), (2, 1, 0, 1.0, None, 1.0)]
