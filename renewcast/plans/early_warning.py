"""How well, and how early, the engine warns of cancellations.

The training set describes terms after they ended. A warning comes earlier, so
:func:`early_warning_set` describes each term as it looked some days before its end: orders, status
events, complaints and ratings count only up to the term's own cutoff. :func:`backtest` then
repeats what a team would have seen month by month, and :func:`warning_lead_time` tells how long
before a cancellation the daily report first listed the term.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.time import floor_days, ts
from renewcast.operators import lifecycle as life
from renewcast.operators import orders as ords
from renewcast.operators.features import is_late
from renewcast.operators.ranking import with_rank
from renewcast.operators.sampling import balanced_sample
from renewcast.plans import scoring
from renewcast.plans.training import DEFAULT_HI, DEFAULT_LO, DEFAULT_NOW, cohort_period
from renewcast.profiles import SCORING, TRAINING, ScoringProfile, TrainingProfile
from renewcast.schemas import CANCELLED, DELIVERED, DELIVERED_TO_CONCIERGE, PAYMENT_DECLINED, UNRATED
from renewcast.sources.tables import SourceTables

WARNING_DAYS = 10
WARNING_INPUTS = (
    "orders", "delivered_orders", "late_orders", "total_cancel", "payment_declined_orders", "total_order_issues",
    "avg_rating", "no_order_days", "earlier_terms",
)


def warned_terms(
    tables: SourceTables, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI, now: str = DEFAULT_NOW, days: int = WARNING_DAYS,
    profile: TrainingProfile = TRAINING,
) -> DataFrame:
    """Terms of the training cohort that were running and not yet cancelled at their ``cutoff``, ``days`` before their end."""
    eligible = life.eligible_subscriptions(tables.user_subscriptions, tables.subscriptions, profile).where("user_id IS NOT NULL")
    labelled = life.label_terms(life.with_earlier_terms(eligible), ts(now), profile)
    cohort = life.training_cohort(labelled, ts(lo), ts(hi), profile)
    cohort = cohort.withColumn("cutoff", F.col("end_date") - F.make_dt_interval(F.lit(days)))
    running = (F.col("start_date") < F.col("cutoff")) & (F.col("cancelled_at").isNull() | (F.col("cancelled_at") > F.col("cutoff")))
    return cohort.where(running).select("user_subscription_id", "start_date", "cutoff", "earlier_terms", "actual_Y")


def _children(tables: SourceTables) -> DataFrame:
    """Status events, complaints and ratings in one table, each with the time it was logged."""
    event = "struct<status: int, created_at: timestamp_ntz, expected_time: timestamp_ntz>"
    empty = {"event": F.lit(None).cast(event), "issue": F.lit(None).cast("boolean"), "rating": F.lit(None).cast("double")}

    def rows(table: DataFrame, **given: Column) -> DataFrame:
        return table.select("order_id", F.col("created_at").alias("logged_at"), *[c.alias(n) for n, c in (empty | given).items()])

    histories = rows(tables.order_histories, event=ords.top_history_event(tables.order_histories))
    issues = rows(tables.order_issue.where("issue_id IS NOT NULL"), issue=F.lit(True))
    rated = tables.meal_ratings.where(F.col("rating") != UNRATED)
    return histories.unionByName(issues).unionByName(rows(rated, rating=F.col("rating")))


def early_warning_set(
    tables: SourceTables, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI, now: str = DEFAULT_NOW, days: int = WARNING_DAYS,
    profile: TrainingProfile = TRAINING,
) -> DataFrame:
    """Per term: its behaviour up to ``days`` before its end, and how it ended.

    Nothing logged after a term's cutoff changes its features. Terms without orders have counts of
    0 and no ``avg_rating`` or ``no_order_days``.

    The orders known at the cutoff meet their events in one join by order id. An order with a large
    share of all events is one skewed join partition, which adaptive execution splits where
    ``spark.sql.adaptive.forceOptimizeSkewedJoin`` is on (see :mod:`renewcast.tuning`).
    """
    terms = warned_terms(tables, lo, hi, now, days, profile)
    orders = ords.order_rows(cohort_period(tables, lo, hi, profile).meal_orders).drop("status")
    known = ords.orders_between(terms.select("user_subscription_id", "start_date", "cutoff"), orders, F.col("t.cutoff"))
    seen = known.alias("o").join(
        _children(tables).alias("c"), (F.col("c.order_id") == F.col("o.order_id")) & (F.col("c.logged_at") <= F.col("o.cutoff")), "left"
    )
    per_order = seen.groupBy("o.order_id", "o.user_subscription_id", "o.schedule_on").agg(
        F.max("c.event").alias("top"), F.count("c.issue").alias("issues"), F.collect_set("c.rating").alias("ratings")
    )
    status = F.col("top.status")
    late = is_late(status, F.col("top.expected_time"), F.col("top.created_at"), profile.late_minutes)
    per_term = per_order.groupBy("user_subscription_id").agg(
        F.count("*").alias("orders"),
        F.count_if(status.isin(DELIVERED, DELIVERED_TO_CONCIERGE)).alias("delivered_orders"),
        F.count_if(late).alias("late_orders"),
        F.count_if(status == CANCELLED).alias("total_cancel"),
        F.count_if(status.isin(*PAYMENT_DECLINED)).alias("payment_declined_orders"),
        F.count_if(F.col("issues") > 0).alias("total_order_issues"),
        F.try_divide(F.sum(F.aggregate("ratings", F.lit(0.0), lambda total, r: total + r)), F.sum(F.size("ratings"))).alias("avg_rating"),
        F.max("schedule_on").alias("last_order"),
    )
    counts = WARNING_INPUTS[:6]
    return (
        terms.join(per_term, "user_subscription_id", "left")
        .withColumns({c: F.coalesce(c, F.lit(0)) for c in counts})
        .withColumn("no_order_days", floor_days("last_order", "cutoff"))
        .select("user_subscription_id", "cutoff", *WARNING_INPUTS, "actual_Y")
    )


TROUBLES = {"late": "late_orders", "cancelled": "total_cancel", "declined": "payment_declined_orders", "issue": "total_order_issues"}


def avoidable_churn(warnings: DataFrame) -> DataFrame:
    """How many cancellations each kind of trouble adds over comparable terms without it.

    Terms are comparable when they have equally many orders and are both a user's first or both not.
    Only counts per such group meet, not the terms. A term counts under each of its troubles; every kind has a row.
    """
    cancel = F.col("actual_Y") == "cancel"
    kinds = F.array(*[F.struct(F.lit(name).alias("trouble"), (F.col(c) > 0).alias("hit")) for name, c in TROUBLES.items()])
    terms = warnings.select("orders", (F.col("earlier_terms") == 0).alias("first"), cancel.alias("cancel"), F.inline(kinds))
    hit = F.col("hit")
    groups = terms.groupBy("trouble", "orders", "first").agg(
        F.count_if(hit).alias("terms"), F.count_if(hit & F.col("cancel")).alias("cancelled"),
        F.count_if(~hit).alias("others"), F.count_if(~hit & F.col("cancel")).alias("others_cancelled"),
    )
    matched = F.col("others") > 0
    sums = groups.groupBy("trouble").agg(
        F.sum("terms").alias("affected"), F.sum(F.when(matched, F.col("terms"))).alias("matched"),
        F.sum(F.when(matched, F.col("cancelled"))).alias("cancelled"),
        F.sum(F.when(matched, F.col("terms") * F.col("others_cancelled") / F.col("others"))).alias("expected"),
        F.sum(F.col("cancelled") + F.col("others_cancelled")).alias("all_cancelled"),
    )
    every = warnings.sparkSession.createDataFrame([(name,) for name in TROUBLES], "trouble string")
    counts = every.join(sums, "trouble", "left").withColumns(
        {c: F.coalesce(c, F.lit(0)) for c in ("affected", "matched", "cancelled")} | {"expected": F.coalesce("expected", F.lit(0.0))}
    )
    avoidable = F.col("cancelled") - F.col("expected")
    return counts.select(
        "trouble", "affected", "matched", "cancelled", "expected", avoidable.alias("avoidable"),
        F.try_divide(avoidable, F.col("all_cancelled").cast("double")).alias("share"),
    )


def _months(first: str, last: str) -> list[_dt.date]:
    month, end, found = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last), []
    while month <= end:
        found.append(month)
        month = (month + _dt.timedelta(days=31)).replace(day=1)
    return found


def cancel_probability(train: DataFrame, test: DataFrame, seed: int = 7) -> DataFrame:
    """``test`` with ``cancel_prob``, by boosted trees fitted on the balanced classes of ``train``.

    Trees take no missing values: a missing rating becomes 0, which no rating is.
    """
    def inputs(rows: DataFrame) -> DataFrame:
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in WARNING_INPUTS]
        return rows.select("user_subscription_id", "actual_Y", *filled)

    sample = inputs(balanced_sample(train, seed)).withColumn("label", (F.col("actual_Y") == "cancel").cast("double"))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(WARNING_INPUTS), outputCol="features"), GBTClassifier(seed=seed)]).fit(sample)
    scored = model.transform(inputs(test))
    return scored.select("user_subscription_id", "actual_Y", vector_to_array("probability")[1].alias("cancel_prob"))


def backtest(
    warnings: DataFrame, first_month: str = "2021-04-01", last_month: str = "2021-10-01", settled_days: int = 20, seed: int = 7
) -> DataFrame:
    """Fit and test month by month on a stored :func:`early_warning_set`.

    A month's model sees only terms whose cutoff lies at least ``settled_days`` before the month, as
    their outcome was known by then. The month's own terms are ranked by cancel probability and
    summed up in tenths: how many terms a team would have called, and how many of those cancelled.
    Months whose training terms lack a class are left out. One model is fitted after the other.
    """
    scored = None
    for month in _months(first_month, last_month):
        begins = ts(month)
        train = warnings.where(F.col("cutoff") <= begins - F.make_dt_interval(F.lit(settled_days)))
        test = warnings.where((F.col("cutoff") >= begins) & (F.col("cutoff") < F.add_months(F.lit(month), 1).cast("timestamp_ntz")))
        classes = {r["actual_Y"]: r["count"] for r in train.groupBy("actual_Y").count().collect()}
        if len(classes) < 2:
            continue
        rows = cancel_probability(train, test, seed).select(
            F.lit(month).alias("test_month"), F.lit(sum(classes.values())).cast("bigint").alias("train_terms"), "*"
        )
        scored = rows if scored is None else scored.unionByName(rows)
    if scored is None:
        return warnings.sparkSession.createDataFrame(
            [], "test_month date, tenth int, train_terms bigint, terms bigint, cancelled bigint, mean_cancel_prob double"
        )
    ranked = with_rank(scored, ["test_month"], [F.col("cancel_prob").desc(), F.col("user_subscription_id")])
    tenth = (F.floor((F.col("rank") - 1) * 10 / F.col("group_rows")) + 1).cast("int")
    return ranked.groupBy("test_month", tenth.alias("tenth")).agg(
        F.max("train_terms").alias("train_terms"), F.count("*").alias("terms"),
        F.count_if(F.col("actual_Y") == "cancel").alias("cancelled"), F.avg("cancel_prob").alias("mean_cancel_prob"),
    )


def listed_days(tables: SourceTables, first: str, last: str, profile: ScoringProfile = SCORING) -> DataFrame:
    """The days from ``first`` to ``last`` whose watch list has each term: user_subscription_id, day.

    A watch list holds the scored terms with 5 to 15 days left that have a delivered order with
    details by that day. So the features need not be built for every day: the time of the first such
    order tells from when on a term can be listed.
    """
    terms = scoring.dated_terms(tables, first, last, profile)
    terms = terms.where(floor_days("as_of", "end_date").between(*profile.horizon_days))
    delivered = ords.order_rows(scoring.scoring_period(tables, first, last, profile).meal_orders).where(F.col("status") == DELIVERED)
    detailed = delivered.join(tables.order_details.select("order_id"), "order_id", "left_semi")
    held = terms.select("user_subscription_id", "start_date").distinct()
    ready = ords.orders_between(held, detailed, ts(last)).groupBy("user_subscription_id").agg(F.min("schedule_on").alias("ready_at"))
    return terms.join(ready, "user_subscription_id").where("ready_at <= as_of").select("user_subscription_id", F.col("as_of").alias("day"))


def warning_lead_time(
    tables: SourceTables, first: str = "2021-04-01", last: str = "2021-06-30", cancelled_from: str = "2021-04-16",
    cancelled_before: str = "2021-07-01", profile: ScoringProfile = SCORING,
) -> DataFrame:
    """How many days before its cancellation the daily report first listed each cancelled term.

    Takes the scored plans' paid terms cancelled in the given span and not after their end. Days run
    from ``first`` to ``last``; a term that no watch list had by its cancellation has no lead.
    """
    cancelled = life.paid_terms(tables.user_subscriptions).where(
        F.col("subscription_id").isin(*profile.plans) & (F.col("cancelled_at") >= ts(cancelled_from))
        & (F.col("cancelled_at") < ts(cancelled_before)) & (F.col("cancelled_at") <= F.col("end_date"))
    ).select("user_subscription_id", "cancelled_at", "end_date")
    listed = cancelled.select("user_subscription_id", "cancelled_at").join(listed_days(tables, first, last, profile), "user_subscription_id")
    earliest = listed.where("day <= cancelled_at").groupBy("user_subscription_id").agg(F.min("day").alias("first_listed"))
    return cancelled.join(earliest, "user_subscription_id", "left").select(
        "user_subscription_id", "cancelled_at", F.to_date("first_listed").alias("first_listed"),
        floor_days("first_listed", "cancelled_at").alias("lead_days"), floor_days("cancelled_at", "end_date").alias("days_left"),
    )
