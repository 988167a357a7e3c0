"""Unbroken memberships, and the revenue that customers bring month by month.

Terms are sequenced per user. Fees come from the plan catalogue, a table of fixed size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions.time import floor_days, micros_between, month_start, ts
from renewcast.operators.lifecycle import paid_terms


MEMBERSHIP_COLUMNS = ("user_id", "membership_no", "start_date", "end_date", "terms", "fees", "outcome")


def memberships(user_subscriptions: DataFrame, subscriptions: DataFrame, now: str, gap_days: int = 10) -> DataFrame:
    """Join each user's paid terms into memberships without a break of more than ``gap_days`` days.

    A term continues the membership when it starts at most ``gap_days`` after the latest end so
    far, which an earlier, longer term may have set. Terms of unknown plans, or of plans without a
    fee, count with a fee of 0. The outcome is that of the term that ends last: 'cancelled', 'lapsed'
    (ended over ``gap_days`` before ``now``) or 'running'. Terms without a user, or with an end
    missing or before their start, are left out.
    """
    return _with_last_plan(user_subscriptions, subscriptions, now, gap_days).select(*MEMBERSHIP_COLUMNS)


def _with_last_plan(user_subscriptions: DataFrame, subscriptions: DataFrame, now: str, gap_days: int = 10) -> DataFrame:
    """:func:`memberships` with ``last_plan``, the plan of the term that ends last."""
    plans = subscriptions.select(F.col("id").alias("subscription_id"), "fee")
    terms = paid_terms(user_subscriptions).where(F.col("user_id").isNotNull() & (F.col("start_date") <= F.col("end_date")))
    by_start = Window.partitionBy("user_id").orderBy("start_date", "end_date", "user_subscription_id")
    latest_end = F.max("end_date").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = latest_end.isNull() | (floor_days(latest_end, F.col("start_date")) > gap_days)
    numbered = terms.withColumn("_begins", begins.cast("int")).withColumn(
        "membership_no", F.sum("_begins").over(by_start.rowsBetween(Window.unboundedPreceding, 0)).cast("int")
    )
    found = numbered.join(plans, "subscription_id", "left").groupBy("user_id", "membership_no").agg(
        F.min("start_date").alias("start_date"),
        F.max("end_date").alias("end_date"),
        F.count("*").alias("terms"),
        F.sum(F.coalesce("fee", F.lit(0.0))).alias("fees"),
        F.max(F.struct("end_date", "user_subscription_id", "cancelled_at", "subscription_id")).alias("last"),
    )
    outcome = (
        F.when(F.col("last.cancelled_at").isNotNull(), "cancelled")
        .when(floor_days(F.col("end_date"), ts(now)) > gap_days, "lapsed")
        .otherwise("running")
    )
    return found.select("*", outcome.alias("outcome"), F.col("last.subscription_id").alias("last_plan"))


def customer_months(user_subscriptions: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """What each user brought in each calendar month: user_id, month, revenue.

    A term's fee is earned evenly from its start to its end, cancelled or not. Only paid terms of
    known plans with a fee count, and only those that last some time.
    """
    plans = subscriptions.where(F.col("fee").isNotNull()).select(F.col("id").alias("subscription_id"), "fee")
    terms = paid_terms(user_subscriptions).where(F.col("user_id").isNotNull() & (F.col("start_date") < F.col("end_date")))
    # A term that ends as a month begins has no time in that month.
    last = F.col("end_date") - F.expr("INTERVAL '0.000001' SECOND")
    months = F.sequence(month_start("start_date"), month_start(last), F.expr("INTERVAL 1 MONTH"))
    spread = terms.join(plans, "subscription_id").withColumn("month", F.explode(months))
    begins = F.greatest("start_date", F.col("month").cast("timestamp_ntz"))
    ends = F.least("end_date", F.add_months("month", 1).cast("timestamp_ntz"))
    earned = F.col("fee") * micros_between(begins, ends) / micros_between("start_date", "end_date")
    return spread.groupBy("user_id", "month").agg(F.sum(earned).alias("revenue"))


def revenue_bridge(months: DataFrame) -> DataFrame:
    """Monthly customers and revenue, split by how each customer's month follows from the months before.

    New customers had no earlier month, continuing ones had the preceding month, returning ones only
    an older one. Lost customers had the preceding month but not this one, with the revenue of that
    month. A month in which all customers are lost has a row too.
    """
    by_month = Window.partitionBy("user_id").orderBy("month")
    before, after, following = F.lag("month").over(by_month), F.lead("month").over(by_month), F.add_months("month", 1)
    kind = F.when(before.isNull(), "new").when(before == F.add_months("month", -1), "continuing").otherwise("returning")
    lost = F.when(after.isNull() | (after > following), F.struct(following.alias("month"), F.lit("lost").alias("kind"), "revenue"))
    moves = months.select(F.array(F.struct("month", kind.alias("kind"), "revenue"), lost).alias("moves"))
    moves = moves.select(F.explode(F.array_compact("moves")).alias("m")).select("m.*")

    def split(name: str) -> list:
        of_kind = F.col("kind") == name
        return [F.count_if(of_kind).alias(f"{name}_customers"),
                F.coalesce(F.sum(F.when(of_kind, F.col("revenue"))), F.lit(0.0)).alias(f"{name}_revenue")]

    here = F.col("kind") != "lost"
    return moves.groupBy("month").agg(
        F.count_if(here).alias("customers"),
        F.coalesce(F.sum(F.when(here, F.col("revenue"))), F.lit(0.0)).alias("revenue"),
        *split("new"), *split("returning"), *split("continuing"), *split("lost"),
    )


def expected_days(lives: DataFrame, horizon_days: int = 365) -> DataFrame:
    """For each age in days, how many of the next ``horizon_days`` days a membership of that age is likely to last.

    ``lives`` has the ``age`` of each membership, at its end or today, and whether it has ``ended``. The share
    that outlives an age is the product, over all ages up to it, of the share of those that reached the age
    and did not end at it. One row per day of age, so the sums over all ages are small.
    """
    ages = lives.groupBy("age").agg(F.count_if("ended").alias("ends"), F.count("*").alias("n"))
    older = Window.orderBy(F.desc("age")).rowsBetween(Window.unboundedPreceding, 0)
    kept = ages.select("age", (1 - F.col("ends") / F.sum("n").over(older)).alias("kept"))
    grid = ages.agg(F.max("age").alias("oldest")).select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("oldest") + horizon_days)).alias("age"))
    by_age = Window.orderBy("age")
    alive = grid.join(kept, "age", "left").select(
        "age", F.product(F.coalesce("kept", F.lit(1.0))).over(by_age.rowsBetween(Window.unboundedPreceding, 0)).alias("alive")
    )
    ahead = F.sum("alive").over(by_age.rowsBetween(1, horizon_days))
    return alive.select("age", F.try_divide(ahead, F.col("alive")).alias("expected_days"))


def customer_lifetime_value(user_subscriptions: DataFrame, subscriptions: DataFrame, now: str) -> DataFrame:
    """What each customer has paid by ``now``, and is likely to pay in the year after it.

    Later starts and cancellations are not known yet and don't count. The fees to come are those of the plan
    held last, for the days that a running membership of its age is expected to last.
    """
    known = user_subscriptions.where(F.col("start_date") < ts(now)).withColumn(
        "cancelled_at", F.when(F.col("cancelled_at") < ts(now), F.col("cancelled_at"))
    )
    found = _with_last_plan(known, subscriptions, now)
    running = F.col("outcome") == "running"
    found = found.withColumn("age", floor_days("start_date", F.when(running, ts(now)).otherwise(F.col("end_date"))))
    days = expected_days(found.select("age", (~running).alias("ended")))
    rates = subscriptions.select(F.col("id").alias("last_plan"), F.try_divide(F.col("fee"), F.col("term_days")).alias("daily_fee"))
    # A user has one running membership at most.
    ahead = found.where(running).select("user_id", "age", "last_plan").join(days, "age").join(rates, "last_plan", "left")
    per_user = found.groupBy("user_id").agg(F.sum("fees").alias("past_fees"))
    nothing = F.lit(0.0)
    return (
        per_user.join(ahead, "user_id", "left")
        .withColumn("expected_days", F.coalesce("expected_days", nothing))
        .withColumn("expected_fees", F.coalesce(F.col("expected_days") * F.col("daily_fee"), nothing))
        .select("user_id", "past_fees", "expected_days", "expected_fees", (F.col("past_fees") + F.col("expected_fees")).alias("lifetime_value"))
    )
