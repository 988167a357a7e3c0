"""Laws of the queries whose output is not fixed row for row."""

from __future__ import annotations

import calendar
import math

import pytest
from pyspark.sql import functions as F

from renewcast import jobs
from renewcast.plans import scoring, training
from renewcast.schemas import MODEL_INPUTS
from renewcast.sources.tables import SourceTables


@pytest.fixture(scope="module")
def source(data_root) -> str:
    return f"{data_root}/sf0.01"


def _same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("month", [1, 3, 10])
def test_each_rolling_month_equals_its_own_run(spark, source, month):
    rolling = jobs.training_set_rolling(spark, source)
    first = f"2021-{month:02d}-01"
    last = f"2021-{month:02d}-{calendar.monthrange(2021, month)[1]:02d}"
    one = training.training_set(SourceTables.load(spark, source), first, last)
    part = rolling.where(F.col("cohort_month") == F.lit(first).cast("date")).drop("cohort_month")
    assert _same(part, one)


@pytest.mark.parametrize("day", ["2021-06-01", "2021-06-17", "2021-06-30"])
def test_each_backfill_day_equals_its_own_run(spark, source, day):
    t = SourceTables.load(spark, source)
    backfill = scoring.scoring_set_backfill(t, "2021-06-01", "2021-06-30")
    part = backfill.where(F.col("as_of") == F.lit(day).cast("date")).drop("as_of")
    assert _same(part, scoring.scoring_set(t, day))


def test_training_set_by_order_repeats_term_features(spark, source):
    wide = jobs.training_set_by_order(spark, source)
    per_term = jobs.training_set(spark, source)
    assert len(wide.columns) == 39
    assert _same(wide.select(*per_term.columns).distinct(), per_term)
    assert wide.select("order_id").distinct().count() == wide.count()


def test_model_queries_obey_their_laws(spark, source):
    metrics = jobs.train_and_evaluate(spark, source).collect()
    assert {(r["split"], r["positive_label"]) for r in metrics} == {
        (s, p) for s in ("train", "test") for p in ("cancel", "renew")
    }
    for r in metrics:
        assert all(0 <= r[c] <= 100 for c in ("accuracy", "precision", "recall", "f1"))
    by_split = {}
    for r in metrics:
        by_split.setdefault(r["split"], set()).add(round(r["accuracy"], 9))
    assert all(len(v) == 1 for v in by_split.values())

    fitted = jobs.fit_classifier(spark, source)
    assert fitted.where(F.abs(F.col("cancel_prob") + F.col("renew_prob") - 1) > 1e-9).count() == 0
    train_acc = fitted.where(F.col("predicted_Y") == F.col("actual_Y")).count() / fitted.count()
    assert train_acc >= 0.5

    trip = jobs.model_round_trip(spark, source)
    assert trip.where((F.col("predicted_before") != F.col("predicted_after"))
                      | (F.col("cancel_prob_before") != F.col("cancel_prob_after"))).count() == 0

    scored = jobs.score_subscriptions(spark, source)
    batch = jobs.scoring_set(spark, source)
    assert scored.count() == batch.count()
    rows = {r["positive_label"]: r["rows"] for r in jobs.scoring_batch_metrics(spark, source).collect()}
    assert rows == {"cancel": batch.count(), "renew": batch.count()}

    report = jobs.risk_report(spark, source)
    fixed = ["user_subscription_id", "remaining_days_sub", "date", "cancelled_at", "actual_Y"]
    watch = jobs.renewal_watchlist(spark, source)
    assert _same(report.select(*fixed).distinct(), watch)
    summary = {r["remaining_days_sub"]: r for r in jobs.at_risk_summary(spark, source).collect()}
    for r in report.groupBy("remaining_days_sub").count().collect():
        assert summary[r["remaining_days_sub"]]["rows"] == r["count"]


def test_risk_reasons_explain_the_report(spark, source):
    rows = jobs.risk_reasons(spark, source).toPandas()
    report = jobs.risk_report(spark, source).groupBy("user_subscription_id").agg(F.collect_set("cancel_prob").alias("p")).collect()
    assert set(rows["user_subscription_id"]) == {r["user_subscription_id"] for r in report}
    probs = {r["user_subscription_id"]: r["p"] for r in report}
    for term, group in rows.groupby("user_subscription_id"):
        group = group.sort_values("rank")
        assert sorted(group["reason"]) == sorted(MODEL_INPUTS) and list(group["rank"]) == list(range(1, 12))
        assert set(group["cancel_prob"]) <= set(probs[term]) and group["cancel_prob"].nunique() == 1
        assert list(group["effect"]) == sorted(group["effect"], reverse=True)
    assert (rows[rows["value"] == rows["typical"]]["effect"] == 0).all()
    renewed = jobs.model_input(spark, source).where("actual_Y = 'renew'").toPandas()
    for name, typical in rows.groupby("reason")["typical"].first().items():
        values = sorted(renewed[name].dropna().astype(float))
        assert typical == values[(len(values) + 1) // 2 - 1]


def test_training_table_is_built_once_for_each_state_of_the_files(spark, source, scratch):
    for name, table in SourceTables.load(spark, source).as_dict().items():
        table.write.parquet(f"{scratch}/{name}.parquet")
    first = jobs.training_set(spark, scratch).inputFiles()
    assert jobs._training_table(spark, scratch).inputFiles() == first
    SourceTables.load(spark, source).meal_ratings.limit(1).write.mode("append").parquet(f"{scratch}/meal_ratings.parquet")
    assert not set(jobs._training_table(spark, scratch).inputFiles()) & set(first)


def test_balanced_and_split_sizes(spark, source):
    sample = jobs.balanced_sample(spark, source)
    counts = [r["count"] for r in sample.groupBy("actual_Y").count().collect()]
    assert len(counts) == 2 and counts[0] == counts[1]
    assert sample.join(jobs.model_input(spark, source), "user_subscription_id", "left_anti").count() == 0
    split = jobs.split_train_test(spark, source)
    n = sample.count()
    assert split.where(F.col("split") == "test").count() == math.ceil(0.2 * n)
    assert split.count() == n


def test_approximate_cohort_users_are_within_five_percent(spark, source):
    approx = jobs.approx_cohort_users(spark, source)
    us = spark.read.parquet(f"{source}/user_subscriptions.parquet").where("is_trial = 0 AND start_date IS NOT NULL")
    exact = us.groupBy("subscription_id", F.trunc(F.to_date("start_date"), "month").alias("start_month")).agg(
        F.count("*").alias("terms"), F.countDistinct("user_id").alias("exact")
    )
    joined = approx.join(exact, ["subscription_id", "start_month", "terms"], "full")
    assert joined.count() == exact.count() == approx.count()
    bad = joined.where((F.abs(F.col("users") - F.col("exact")) > 0.05 * F.col("exact")) | (F.col("users") > F.col("terms")))
    assert bad.count() == 0


def test_approximate_quartiles_are_close_in_rank(spark, source):
    batch = jobs.scoring_set(spark, source)
    got = {r["actual_Y"]: r for r in jobs.approx_no_order_days_quantiles(spark, source).collect()}
    for label, r in got.items():
        values = sorted(x[0] for x in batch.where(F.col("actual_Y") == label).select("no_order_days").collect()
                        if x[0] is not None)
        n = r["rows"]
        for q, col in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75")):
            assert r[col] in values
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)
