"""One term worked through both profiles by hand, and the rule boundaries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import T, order, single_term_case, tables, term
from renewcast.functions.time import ts
from renewcast.operators import lifecycle as life
from renewcast.plans import reporting, scoring, training


def test_training_profile_by_hand(spark):
    t = single_term_case(spark)
    row = training.training_set(t, now="2021-06-20").collect()
    assert len(row) == 1
    r = row[0].asDict()
    assert r["subscription_type"] == "new" and r["actual_Y"] == "renew"
    assert r["delivered_orders"] == 4  # order 101 counts once per detail row
    assert (r["total_order_issues"], r["issue_count"]) == (2, 1)
    assert (r["total_cancel"], r["order_cancel"]) == (2, 1)
    assert (r["payment_declined_orders"], r["payment_fail"]) == (1, 1)
    assert r["saving"] == pytest.approx(6.0)
    assert r["avg_rating"] == pytest.approx(20 / 6)
    assert r["otif_late"] == pytest.approx(4 / 9)
    assert (r["last_failed_order"], r["last_order_OTIF"], r["last_order_issue"]) == (True, True, False)
    assert r["last_order_rating"] == pytest.approx(3.0)
    assert (r["no_order_days"], r["remaining_days_sub"]) == (19, 19)


def test_scoring_profile_by_hand(spark):
    t = single_term_case(spark)
    rows = scoring.scoring_set(t, as_of="2021-06-20").collect()
    assert len(rows) == 1
    r = rows[0].asDict()
    assert r["subscription_type"] == "new" and r["actual_Y"] == "renew"
    assert r["delivered_orders"] == 3
    assert (r["total_order_issues"], r["issue_count"]) == (1, 1)
    assert (r["total_cancel"], r["order_cancel"]) == (2, 1)
    assert (r["payment_declined_orders"], r["payment_fail"]) == (1, 1)
    assert r["saving"] == 6.0
    assert r["avg_rating"] == 3.5
    assert r["otif_late"] == 16.7
    assert (r["last_failed_order"], r["last_order_OTIF"], r["last_order_issue"]) == (True, True, False)
    assert r["last_order_rating"] == 3.0
    assert (r["no_order_days"], r["remaining_days_sub"]) == (8, 11)
    report = reporting.renewal_watchlist(scoring.scoring_set(t, as_of="2021-06-20"), "2021-06-20").collect()
    assert [x["actual_Y"] for x in report] == ["InProgress"]
    assert report[0]["date"] == "2021-6-20"


def _labels(spark, terms, now="2022-01-01"):
    t = tables(spark, user_subscriptions=terms)
    out = life.subscription_labels(t.user_subscriptions, t.subscriptions, ts(now))
    return {r["user_subscription_id"]: r for r in out.collect()}


def test_long_gap_marks_the_earlier_term_new(spark):
    start = T(2021, 1, 1)
    terms = [
        term(1, 1, start, start + dt.timedelta(days=30)),
        term(2, 1, start + dt.timedelta(days=30), start + dt.timedelta(days=60)),
        term(3, 1, start + dt.timedelta(days=121), start + dt.timedelta(days=151)),
        term(4, 1, start + dt.timedelta(days=213), start + dt.timedelta(days=243)),
    ]
    got = _labels(spark, terms, now="2021-09-05")
    # Term 2's successor starts 91 days later (renew), term 3's 92 days later (new).
    assert [got[i]["subscription_type"] for i in (1, 2, 3, 4)] == ["new", "renew", "new", "renew"]


@pytest.mark.parametrize("ended_days_ago, kept", [(10, True), (11, False)])
def test_lapse_boundary(spark, ended_days_ago, kept):
    now = T(2022, 1, 1)
    end = now - dt.timedelta(days=ended_days_ago)
    got = _labels(spark, [term(1, 1, end - dt.timedelta(days=30), end)])
    assert (1 in got) is kept


@pytest.mark.parametrize("gap, training_label, scoring_label", [(4, "cancel", "cancel"), (5, "cancel", "renew"),
                                                               (9, "cancel", "renew"), (10, "renew", "renew")])
def test_next_cancellation_grace(spark, gap, training_label, scoring_label):
    end = T(2021, 6, 30)
    terms = [
        term(1, 1, T(2021, 5, 31), end),
        term(2, 1, end, T(2021, 7, 30), cancelled=end + dt.timedelta(days=gap)),
    ]
    assert _labels(spark, terms)[1]["actual_Y"] == training_label
    t = tables(spark, user_subscriptions=terms)
    scored = scoring.scored_terms(t, as_of="2021-06-15").collect()
    assert {r["user_subscription_id"]: r["actual_Y"] for r in scored}[1] == scoring_label


@pytest.mark.parametrize("hours, kept", [(95, False), (96, True), (None, True)])
def test_quick_cancellations_are_dropped_when_scoring(spark, hours, kept):
    start = T(2021, 6, 1)
    cancelled = None if hours is None else start + dt.timedelta(hours=hours)
    t = tables(spark, user_subscriptions=[term(1, 1, start, T(2021, 7, 1), cancelled=cancelled)])
    ids = [r["user_subscription_id"] for r in scoring.scored_terms(t, as_of="2021-06-15").collect()]
    assert (ids == [1]) is kept


@pytest.mark.parametrize("length, kept", [(dt.timedelta(days=31, hours=23), True), (dt.timedelta(days=32), False)])
def test_paused_terms_are_dropped(spark, length, kept):
    start = T(2021, 3, 1)
    t = tables(spark, user_subscriptions=[term(1, 1, start, start + length, cancelled=start + dt.timedelta(days=5))])
    ids = [r["user_subscription_id"] for r in training.cohort(t).collect()]
    assert (ids == [1]) is kept


@pytest.mark.parametrize("hour, kept", [(0, True), (10, False)])
def test_cohort_window_end_is_midnight(spark, hour, kept):
    start = T(2021, 10, 31, hour)
    t = tables(spark, user_subscriptions=[term(1, 1, start, start + dt.timedelta(days=30), cancelled=start)])
    assert (training.cohort(t).count() == 1) is kept


def test_orders_at_both_ends_of_a_term_are_kept(spark):
    start, end = T(2021, 3, 1), T(2021, 3, 31)
    t = tables(
        spark,
        user_subscriptions=[term(1, 1, start, end, cancelled=start + dt.timedelta(days=5))],
        meal_orders=[order(1, 1, start, 5), order(2, 1, end, 5), order(3, 1, end + dt.timedelta(seconds=1), 5)],
    )
    got = training.cohort_orders(t, training.cohort(t)).select("order_id").collect()
    assert sorted(r[0] for r in got) == [1, 2]


@pytest.mark.parametrize("offset, late", [(dt.timedelta(minutes=15), False), (dt.timedelta(minutes=15, seconds=1), True)])
def test_fifteen_minute_tolerance(spark, offset, late):
    start = T(2021, 3, 1)
    day = T(2021, 3, 5)
    t = tables(
        spark,
        user_subscriptions=[term(1, 1, start, T(2021, 3, 31), cancelled=start + dt.timedelta(days=5))],
        meal_orders=[order(1, 1, day, 5)],
        order_histories=[{"order_id": 1, "status": 5, "expected_time": day, "created_at": day - offset}],
    )
    r = training.training_set(t).collect()[0]
    assert r["otif_late"] == (1.0 if late else 0.0)
    assert r["last_order_OTIF"] is (not late)


@pytest.mark.parametrize("expected, logged, kept", [(True, False, True), (False, True, False), (False, False, False)])
def test_last_order_whose_event_lacks_a_time(spark, expected, logged, kept):
    day = T(2021, 6, 4)
    t = tables(
        spark,
        user_subscriptions=[term(1, 1, T(2021, 6, 1), T(2021, 7, 1), cancelled=T(2021, 6, 10))],
        meal_orders=[order(1, 1, day, 5)],
        order_histories=[{"order_id": 1, "status": 5, "expected_time": day if expected else None, "created_at": day if logged else None}],
        order_details=[{"order_id": 1, "user_delivery_time": "12:00 - 13:00", "total_saving": 1.0}],
    )
    assert [r["last_order_OTIF"] for r in training.training_set(t, lo="2021-06-01", hi="2021-06-30").collect()] == [kept]
    assert [r["last_order_OTIF"] for r in scoring.scoring_set(t, as_of="2021-06-15").collect()] == [kept]


def test_last_order_without_history(spark):
    start = T(2021, 3, 1)
    t = tables(
        spark,
        user_subscriptions=[term(1, 1, start, T(2021, 3, 31), cancelled=start + dt.timedelta(days=5))],
        meal_orders=[order(1, 1, T(2021, 3, 4), 5)],
    )
    r = training.training_set(t).collect()[0]
    assert (r["last_failed_order"], r["last_order_OTIF"], r["otif_late"]) == (True, False, 0.0)


def test_only_concierge_orders_leave_the_term_out(spark):
    start = T(2021, 3, 1)
    t = tables(
        spark,
        user_subscriptions=[term(1, 1, start, T(2021, 3, 31), cancelled=start + dt.timedelta(days=5))],
        meal_orders=[order(1, 1, T(2021, 3, 4), 10)],
    )
    assert training.training_set(t).count() == 0


def test_delivered_order_without_details(spark):
    start = T(2021, 3, 1)
    t = tables(
        spark,
        user_subscriptions=[term(1, 1, start, T(2021, 3, 31), cancelled=start + dt.timedelta(days=5))],
        meal_orders=[order(1, 1, T(2021, 3, 4), 5)],
    )
    assert training.training_set(t).collect()[0]["saving"] == -39.0
    ts_ = tables(
        spark,
        user_subscriptions=[term(1, 1, T(2021, 6, 1), T(2021, 7, 1))],
        meal_orders=[order(1, 1, T(2021, 6, 4), 5)],
    )
    assert scoring.scoring_set(ts_).count() == 0


def test_unrated_term_gets_mean_of_term_means(spark):
    start = T(2021, 3, 1)
    terms = [term(i, i, start, T(2021, 3, 31), cancelled=start + dt.timedelta(days=5)) for i in (1, 2, 3)]
    orders = [order(10, 1, T(2021, 3, 4), 5), order(20, 2, T(2021, 3, 4), 5), order(21, 2, T(2021, 3, 5), 5),
              order(30, 3, T(2021, 3, 4), 5)]
    ratings = [{"order_id": 10, "rating": 5.0}, {"order_id": 20, "rating": 1.0}, {"order_id": 21, "rating": 2.0},
               {"order_id": 30, "rating": -1.0}]
    t = tables(spark, user_subscriptions=terms, meal_orders=orders, meal_ratings=ratings)
    got = {r["user_subscription_id"]: r["avg_rating"] for r in training.training_set(t).collect()}
    assert got == {1: 5.0, 2: 1.5, 3: 3.25}


def test_last_order_with_two_ratings(spark):
    day = T(2021, 6, 4)
    t = tables(
        spark,
        user_subscriptions=[term(1, 1, T(2021, 6, 1), T(2021, 7, 1), cancelled=T(2021, 6, 10))],
        meal_orders=[order(1, 1, day, 5)],
        meal_ratings=[{"order_id": 1, "rating": 2.0}, {"order_id": 1, "rating": 4.0}],
        order_details=[{"order_id": 1, "user_delivery_time": "12:00 - 13:00", "total_saving": 1.0}],
    )
    train = training.training_set(t, lo="2021-06-01", hi="2021-06-30").collect()
    assert [r["last_order_rating"] for r in train] == [4.0]
    score = scoring.scoring_set(t, as_of="2021-06-15").collect()
    assert sorted(r["last_order_rating"] for r in score) == [2.0, 4.0]


def test_results_do_not_depend_on_partitioning(spark):
    t = single_term_case(spark)
    shuffled = type(t)(**{k: v.repartition(7) for k, v in t.as_dict().items()})
    a = training.training_set(t, now="2021-06-20").collect()
    b = training.training_set(shuffled, now="2021-06-20").collect()
    assert a == b


def test_date_label_has_no_padding(spark):
    df = spark.range(1).select(F.date_format(ts("2021-03-05"), "y-M-d").alias("d"))
    assert df.collect()[0]["d"] == "2021-3-5"
