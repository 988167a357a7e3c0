"""Memberships, revenue, delays and erasure on small tables worked out by hand."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from builders import T, order, tables, term
from renewcast.operators import delays, membership
from renewcast.operators.ranking import median, percentile, value_counts, with_rank
from renewcast.plans import erasure
from renewcast.schemas import TABLES


def day(n: int) -> T:
    return T(2021, 1, 1) + dt.timedelta(days=n)


def test_a_long_term_bridges_the_gap_after_a_short_one(spark):
    t = tables(spark, user_subscriptions=[
        term(1, 1, day(0), day(60)), term(2, 1, day(5), day(10)), term(3, 1, day(70), day(80), cancelled=day(75)),
        term(4, 1, day(91), day(100), plan=99), term(5, 1, day(95), day(100), cancelled=day(99)),
        term(6, 2, day(350), day(355)), term(7, 2, day(10), day(5)), term(8, None, day(1), day(2)), term(9, 2, day(0), day(9), trial=1),
    ])
    got = [tuple(r) for r in membership.memberships(t.user_subscriptions, t.subscriptions, "2022-01-01").orderBy("user_id", "membership_no").collect()]
    assert got == [(1, 1, day(0), day(80), 3, 117.0, "cancelled"), (1, 2, day(91), day(100), 2, 39.0, "cancelled"),
                   (2, 1, day(350), day(355), 1, 39.0, "running")]


def test_value_to_come_counts_only_what_is_known_by_now(spark):
    t = tables(spark, subscriptions=[{"id": 2, "fee": 30.0, "term_days": 30}, {"id": 6, "fee": None, "term_days": 30}], user_subscriptions=[
        term(1, 1, day(0), day(10)), term(2, 2, day(30), day(50), cancelled=day(45)), term(3, 3, day(30), day(50), plan=6), term(4, 4, day(41), day(50)),
    ])
    got = {r["user_id"]: pytest.approx(tuple(r)[1:]) for r in membership.customer_lifetime_value(t.user_subscriptions, t.subscriptions, "2021-02-10").collect()}
    # User 1 ended at 10 days. The two others are 10 days old, so nothing is known to end later: all 365 days are expected.
    assert got == {1: (30.0, 0.0, 0.0, 30.0), 2: (30.0, 365.0, 365.0, 395.0), 3: (0.0, 365.0, 0.0, 0.0)}


def test_revenue_follows_customers_through_the_months(spark):
    t = tables(spark, user_subscriptions=[
        term(1, 1, T(2021, 1, 17), T(2021, 2, 16)), term(2, 1, T(2021, 4, 1), T(2021, 5, 1)), term(3, 2, T(2021, 1, 1), T(2021, 1, 1)),
    ])
    got = {r["month"].month: r.asDict() for r in membership.revenue_bridge(membership.customer_months(t.user_subscriptions, t.subscriptions)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5]
    assert (got[1]["new_customers"], got[1]["revenue"], got[2]["continuing_revenue"]) == (1, 19.5, 19.5)
    assert (got[3]["customers"], got[3]["lost_customers"], got[3]["lost_revenue"]) == (0, 1, 19.5)
    assert (got[4]["returning_customers"], got[4]["returning_revenue"], got[5]["lost_revenue"]) == (1, 39.0, 39.0)


def test_steps_go_by_the_first_event_of_each_status(spark):
    at = lambda minute: T(2021, 3, 1, 12, minute)
    events = [(1, 1, at(0)), (1, 3, at(10)), (1, 3, at(40)), (1, 5, at(30)), (1, 4, at(30)), (1, None, at(1)), (1, 8, None), (2, 1, at(0)), (2, 3, at(20)), (7, 1, at(0)), (7, 3, at(1))]
    t = tables(spark, meal_orders=[order(1, 1, at(0), 5), order(2, 1, at(0), 5), order(7, 1, None, 5)],
               order_histories=[{"order_id": o, "status": s, "created_at": c} for o, s, c in events])
    got = {tuple(r)[1:3]: tuple(r)[3:] for r in delays.order_status_steps(t.meal_orders, t.order_histories).collect()}
    assert got == {(1, 3): (2, 15.0, 15.0, 20.0), (3, 4): (1, 20.0, 20.0, 20.0), (4, 5): (1, 0.0, 0.0, 0.0)}


def test_lag_counts_from_the_first_complaint(spark):
    t = tables(spark, user_subscriptions=[term(1, 1, day(0), day(30), cancelled=day(10)), term(2, 2, day(0), day(30))],
               meal_orders=[order(i, 1 + i // 4, day(1), 5) for i in range(1, 6)],
               order_issue=[{"order_id": o, "issue_id": i, "created_at": c} for o, i, c in (
                   (1, 7, day(2)), (1, 7, day(2)), (1, 3, day(4)), (2, 7, day(10)), (3, 7, day(11)), (4, 7, day(2)), (5, 8, day(3)), (5, None, day(1)), (99, 7, day(1)))])
    got = {r["issue_id"]: tuple(r)[1:] for r in delays.issue_to_cancel_lag(t.order_issue, t.meal_orders, t.user_subscriptions).collect()}
    assert got == {7: (4, 2, 1, 0.5, 4.0, 4.0), 8: (1, 0, 0, 0.0, None, None)}


def test_percentiles_and_ranks_match_sorted_lists(spark):
    rows = [(g, (k * k * 7919) % (50 if g == "ties" else 100_000) - 20, k) for g, n in (("ties", 500), ("even", 40), ("odd", 41), ("one", 1)) for k in range(n)]
    df = spark.createDataFrame([*rows, ("odd", None, 99)], "g string, v bigint, k bigint")
    got = {r["g"]: tuple(r)[1:] for r in value_counts(df, ["g"], "v", 16).groupBy("g").agg(median("v"), percentile("v", 90)).collect()}
    ranked = {r["k"]: (r["rank"], r["group_rows"]) for r in with_rank(df.where("g = 'ties'"), ["g"], [F.col("v").desc(), F.col("k")]).collect()}
    for g in ("ties", "even", "odd", "one"):
        values = sorted(v for name, v, _ in rows if name == g)
        assert got[g] == (statistics.median(values), values[-(-len(values) * 9 // 10) - 1])
    in_order = sorted((-v, k) for name, v, k in rows if name == "ties")
    assert [ranked[k] for _, k in in_order] == [(n + 1, 500) for n in range(500)]


def test_erasing_cascades_and_is_done_once(spark, scratch):
    old, recent = T(2020, 6, 1), T(2021, 6, 1)
    t = tables(spark,
               user_subscriptions=[term(1, 1, old, old), term(2, 1, old, T(2020, 12, 31)), term(3, 2, old, old, trial=1), term(4, 2, old, recent),
                                   term(5, 3, old, None), term(6, None, old, old), term(7, 4, old, T(2021, 1, 1))],
               meal_orders=[order(i, u, old, 5) for i, u in ((1, 1), (2, 4), (3, None), (4, 77), (5, 2))],
               order_details=[{"order_id": 1}, {"order_id": 1}, {"order_id": 2}, {"order_id": 2}, {"order_id": 88}],
               meal_ratings=[{"order_id": 5, "rating": 1.0}])
    got = {r["table_name"]: tuple(r)[1:] for r in erasure.erase_inactive_users(spark, t, scratch, "2022-01-01").collect()}
    assert got == {"subscriptions": (3, 0, 3), "user_subscriptions": (7, 2, 5), "meal_orders": (5, 2, 3), "order_details": (5, 2, 3),
                   "order_histories": (0, 0, 0), "order_issue": (0, 0, 0), "meal_ratings": (1, 1, 0)}
    kept = erasure.read_landed(spark, scratch)
    assert kept.user_subscriptions.exceptAll(t.user_subscriptions).count() == 0
    assert sorted(r["order_id"] for r in kept.order_details.collect()) == [2, 2, 88]
    again = erasure.erase_inactive_users(spark, kept, scratch, "2022-01-01").collect()
    assert [r["table_name"] for r in again] == list(TABLES) and all(r["erased"] == 0 for r in again)


def test_erasing_sorts_no_table(spark):
    kept = erasure.without_inactive_users(tables(spark), "2022-01-01").as_dict()
    for name in set(TABLES) - {"subscriptions"}:
        plan = kept[name]._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan, name
