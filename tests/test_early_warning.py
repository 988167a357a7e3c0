"""Early warnings: what was known at a term's cutoff, the monthly backtest, and how early a cancellation was listed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T, order, tables, term
from renewcast import jobs
from renewcast.plans import early_warning, reporting, scoring
from renewcast.sources.tables import SourceTables

START, END, CUTOFF = T(2021, 3, 1), T(2021, 3, 31), T(2021, 3, 21)


def _case(spark, late_events: bool):
    """Two terms of one user; ``late_events`` adds rows logged after the second term's cutoff."""
    after = CUTOFF + dt.timedelta(seconds=1)
    histories = [
        {"order_id": 1, "status": 5, "expected_time": T(2021, 3, 2, 12), "created_at": T(2021, 3, 2, 12, 16)},
        {"order_id": 2, "status": 3, "expected_time": None, "created_at": CUTOFF},
    ]
    issues = [{"order_id": 1, "issue_id": None, "created_at": START}, {"order_id": 2, "issue_id": 4, "created_at": CUTOFF}]
    ratings = [{"order_id": 1, "rating": r, "created_at": START} for r in (4.0, 4.0, 1.0, -1.0, None)]
    if late_events:
        histories.append({"order_id": 2, "status": 8, "created_at": after})
        histories.append({"order_id": 2, "status": 9, "created_at": None})
        issues.append({"order_id": 1, "issue_id": 4, "created_at": after})
        ratings.append({"order_id": 2, "rating": 5.0, "created_at": after})
    return tables(
        spark,
        user_subscriptions=[term(9, 1, T(2021, 1, 1), T(2021, 1, 31)), term(1, 1, START, END, cancelled=T(2021, 3, 25)),
                            term(3, 3, START, END, cancelled=CUTOFF), term(4, 4, START, START + dt.timedelta(days=10), cancelled=END),
                            term(5, None, START, END, cancelled=END), term(6, 6, START, END, cancelled=END)],
        meal_orders=[order(1, 1, T(2021, 3, 2), 5), order(2, 1, CUTOFF, 8), order(3, 1, after, 5)],
        order_histories=histories, order_issue=issues, meal_ratings=ratings,
    )


@pytest.mark.parametrize("late_events", [False, True])
def test_events_after_the_cutoff_change_nothing(spark, late_events):
    rows = {r["user_subscription_id"]: r.asDict() for r in early_warning.early_warning_set(_case(spark, late_events)).collect()}
    # Terms 3 and 4 were cancelled or over by their cutoff, and term 5 has no user.
    assert set(rows) == {1, 6, 9}
    assert rows[1] == {
        "user_subscription_id": 1, "cutoff": CUTOFF, "orders": 2, "delivered_orders": 1, "late_orders": 1, "total_cancel": 0,
        "payment_declined_orders": 0, "total_order_issues": 1, "avg_rating": 2.5, "no_order_days": 0, "earlier_terms": 1, "actual_Y": "cancel",
    }
    assert (rows[6]["orders"], rows[6]["avg_rating"], rows[6]["no_order_days"], rows[6]["earlier_terms"]) == (0, None, None, 0)


def _warnings(spark, per_month: int = 60):
    """Made-up warning rows: terms with many complaints cancel."""
    rows = []
    for n in range(per_month * 6):
        month, k = divmod(n, per_month)
        issues = k % 3
        rows.append((n, T(2021, 1 + month, 1 + k % 28), 10, 8, 0, 0, 0, issues, None if k % 5 else 4.0, k % 7, 0, "cancel" if issues == 2 else "renew"))
    columns = [f"{c} {'double' if c == 'avg_rating' else 'bigint'}" for c in early_warning.WARNING_INPUTS]
    return spark.createDataFrame(rows, f"user_subscription_id bigint, cutoff timestamp_ntz, {', '.join(columns)}, actual_Y string")


def test_backtest_ranks_each_month_with_a_model_of_earlier_terms(spark):
    found = early_warning.backtest(_warnings(spark), "2021-01-01", "2021-03-01").orderBy("test_month", "tenth").collect()
    # Nothing is settled 20 days before January; later months see the terms up to 12 January and 9 February.
    assert {(r["test_month"], r["train_terms"]) for r in found} == {(dt.date(2021, 2, 1), 28), (dt.date(2021, 3, 1), 82)}
    for month in {r["test_month"] for r in found}:
        tenths = [r for r in found if r["test_month"] == month]
        assert [r["tenth"] for r in tenths] == list(range(1, 11)) and {r["terms"] for r in tenths} == {6}
        assert [r["cancelled"] for r in tenths] == [6, 6, 6, 2, 0, 0, 0, 0, 0, 0]
        assert all(a["mean_cancel_prob"] >= b["mean_cancel_prob"] for a, b in zip(tenths, tenths[1:]))


def test_backtest_without_two_classes_is_empty(spark):
    assert early_warning.backtest(_warnings(spark).where("actual_Y = 'renew'"), "2021-04-01", "2021-05-01").collect() == []


def test_backtest_job_keeps_every_tested_term(spark, data_root):
    source = f"{data_root}/sf0.01"
    found = jobs.early_warning_backtest(spark, source).groupBy("test_month").agg(F.sum("terms"), F.sum("cancelled")).collect()
    month = F.trunc(F.to_date("cutoff"), "month")
    tested = jobs.early_warning_set(spark, source).groupBy(month).agg(F.count("*"), F.count_if(F.col("actual_Y") == "cancel")).collect()
    assert len(found) == 7 and set(map(tuple, found)) <= set(map(tuple, tested))


def test_days_on_the_watch_list_equal_separate_runs(spark, data_root):
    t = SourceTables.load(spark, f"{data_root}/sf0.01")
    listed = early_warning.listed_days(t, "2021-06-01", "2021-06-20").cache()
    for day in ("2021-06-01", "2021-06-11", "2021-06-20"):
        alone = reporting.renewal_watchlist(scoring.scoring_set(t, day), day).select("user_subscription_id").distinct().collect()
        assert alone and sorted(listed.where(F.col("day") == day).select("user_subscription_id").collect()) == sorted(alone)


def test_lead_time_by_hand(spark):
    ends = T(2021, 5, 31)
    t = tables(
        spark,
        user_subscriptions=[term(1, 1, T(2021, 5, 1), ends, cancelled=T(2021, 5, 20, 6)), term(2, 2, T(2021, 5, 1), ends, cancelled=T(2021, 5, 10)),
                            term(3, 3, T(2021, 5, 1), ends, cancelled=T(2021, 6, 1)), term(4, 4, T(2021, 5, 1), ends, cancelled=ends, plan=6)],
        meal_orders=[order(i, i, T(2021, 5, 2), 5) for i in (1, 2, 3, 4)],
        order_details=[{"order_id": i, "total_saving": 1.0} for i in (1, 2, 3, 4)],
    )
    got = {r["user_subscription_id"]: tuple(r)[2:] for r in early_warning.warning_lead_time(t).collect()}
    # 15 days before the end is 16 May; term 2 was cancelled before that.
    assert got == {1: (dt.date(2021, 5, 16), 4, 10), 2: (None, None, 21)}
