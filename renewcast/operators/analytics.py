"""Monitoring and exploration queries over terms, orders and features.

Distinct counts are taken in two stages (first group by the counted key
too, then sum), so a hot group such as a popular meal or a busy month is
combined map-side instead of being gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions.time import DAY_US, floor_avg_months, floor_days, micros_between, month_start, off_by_more_than
from renewcast.operators import lifecycle as life
from renewcast.schemas import DELIVERED, UNRATED


def churn_by_start_month(labels: DataFrame) -> DataFrame:
    """Cancelled and renewed labelled terms per plan and month of start."""
    terms = F.count("*")
    cancelled = F.count_if(F.col("actual_Y") == "cancel")
    return (
        labels.where(F.col("start_date").isNotNull())
        .groupBy("subscription_id", month_start("start_date").alias("start_month"))
        .agg(
            terms.alias("terms"),
            cancelled.alias("cancelled"),
            F.count_if(F.col("actual_Y") == "renew").alias("renewed"),
            (cancelled / terms).alias("cancel_rate"),
        )
    )


def user_tenure(user_subscriptions: DataFrame) -> DataFrame:
    """Per user: paid terms, first start, last end, cancellations, distinct plans and fresh starts."""
    typed = life.typed_paid_terms(user_subscriptions)
    return typed.groupBy("user_id").agg(
        F.count("*").alias("terms"),
        F.min("start_date").alias("first_start"),
        F.max("end_date").alias("last_end"),
        F.count("cancelled_at").alias("cancelled_terms"),
        F.size(F.collect_set("subscription_id")).cast("bigint").alias("plans"),
        F.count_if(F.col("subscription_type") == "new").alias("new_terms"),
    )


def retention_curve(
    user_subscriptions: DataFrame, steps: int = 12, step_days: int = 30, by_first_plan: bool = False
) -> DataFrame:
    """Share of each first-paid-month cohort holding a paid term ``k * step_days`` days after its first start.

    Each term is turned into the range of steps it covers (no pairing of
    terms), then (user, step) pairs are made distinct and counted. Terms
    without a user id cannot be followed and are left out. With
    ``by_first_plan`` the cohorts are also split by the plan of the user's
    first paid term (earliest start, then lowest term id).
    """
    terms = life.paid_terms(user_subscriptions).where(F.col("start_date").isNotNull() & F.col("user_id").isNotNull())
    by_user = Window.partitionBy("user_id")
    terms = terms.withColumn("f", F.min("start_date").over(by_user))
    group = ["cohort_month"]
    if by_first_plan:
        first_plan = F.min_by("subscription_id", F.struct("start_date", "user_subscription_id")).over(by_user)
        terms = terms.withColumn("first_plan", first_plan)
        group.append("first_plan")
    step = F.lit(step_days * DAY_US)
    k_lo = F.greatest(F.ceil(micros_between("f", "start_date") / step), F.lit(0))
    k_hi = F.least(F.floor(micros_between("f", "end_date") / step), F.lit(steps))
    covered = (
        terms.where(F.col("end_date").isNotNull())
        .withColumn("cohort_month", month_start("f"))
        .select("user_id", *group, k_lo.cast("int").alias("lo"), k_hi.cast("int").alias("hi"))
        .where(F.col("lo") <= F.col("hi"))
        .select("user_id", *group, F.explode(F.sequence("lo", "hi")).alias("k"))
        .distinct()
        .groupBy(*group, "k")
        .agg(F.count("*").alias("retained"))
    )
    cohorts = (
        terms.withColumn("cohort_month", month_start("f"))
        .select("user_id", *group)
        .distinct()
        .groupBy(*group)
        .agg(F.count("*").alias("users"))
        .select(*group, "users", F.explode(F.sequence(F.lit(0), F.lit(steps))).alias("k"))
    )
    keys = [*group, "k"]
    c, r = cohorts.alias("c"), covered.alias("r")
    # A null first plan is a group of its own, so the keys match null-safely.
    cond = [F.col(f"c.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    return c.join(r, cond, "left").select(
        *[F.col(f"c.{k}").alias(k) for k in group],
        F.col("c.k").alias("k"),
        "users",
        F.coalesce(F.col("retained"), F.lit(0)).cast("bigint").alias("retained"),
        (F.coalesce(F.col("retained"), F.lit(0)) / F.col("users")).alias("share"),
    )


def daily_otif(meal_orders: DataFrame, top_history: DataFrame, late_minutes: int = 15) -> DataFrame:
    """Delivered orders per delivery date and the share more than ``late_minutes`` off the promise."""
    delivered = (
        meal_orders.select(F.col("id").alias("order_id"), "schedule_on")
        .where(F.col("schedule_on").isNotNull())
        .join(top_history.where(F.col("history_status") == DELIVERED), "order_id", "inner")
    )
    timed = F.col("expected_time").isNotNull() & F.col("created_at").isNotNull()
    late = timed & off_by_more_than(F.col("expected_time"), F.col("created_at"), late_minutes)
    n = F.count("*")
    return delivered.groupBy(F.to_date("schedule_on").alias("delivery_date")).agg(
        n.alias("delivered"),
        F.count_if(timed).alias("timed"),
        F.count_if(late).alias("late"),
        (F.count_if(late) / n).alias("late_share"),
    )


def _month_share(df: DataFrame, count_col: str, totals: DataFrame, share_col: str) -> DataFrame:
    return df.join(totals, "month", "left").withColumn(share_col, F.col(count_col) / F.col("_month_total")).drop(
        "_month_total"
    )


def issue_breakdown(meal_orders: DataFrame, order_issue: DataFrame) -> DataFrame:
    """Orders per issue code and month of delivery, and their share of that month's orders."""
    orders = meal_orders.select(F.col("id").alias("order_id"), "user_subscription_id", month_start("schedule_on").alias("month"))
    pairs = order_issue.where(F.col("issue_id").isNotNull()).select("order_id", "issue_id").distinct()
    hits = pairs.join(orders, "order_id", "inner").where(F.col("month").isNotNull())
    per_term = hits.groupBy("month", "issue_id", "user_subscription_id").agg(F.count("*").alias("n"))
    counts = per_term.groupBy("month", "issue_id").agg(
        F.sum("n").alias("orders"), F.count("user_subscription_id").alias("terms")
    )
    totals = orders.where(F.col("month").isNotNull()).groupBy("month").agg(F.count("*").alias("_month_total"))
    return _month_share(counts, "orders", totals, "share_of_orders").select(
        "month", "issue_id", "orders", "terms", "share_of_orders"
    )


def meal_rating_summary(meal_ratings: DataFrame) -> DataFrame:
    """Per meal: valid ratings, their mean, skipped ratings and distinct orders; exact repeats count once."""
    rows = meal_ratings.select("order_id", "meal_id", "rating").distinct()
    valid = F.col("rating").isNotNull() & (F.col("rating") != F.lit(UNRATED))
    per_order = rows.groupBy("meal_id", "order_id").agg(
        F.count_if(valid).alias("v"),
        F.sum(F.when(valid, F.col("rating"))).alias("s"),
        F.count_if(~F.coalesce(valid, F.lit(False))).alias("u"),
    )
    n_valid = F.sum("v")
    return per_order.groupBy("meal_id").agg(
        n_valid.alias("ratings"),
        (F.sum("s") / F.when(n_valid > 0, n_valid)).alias("avg_rating"),
        F.sum("u").alias("unrated"),
        F.count("*").alias("orders"),
    )


def feature_profile_by_label(training: DataFrame) -> DataFrame:
    """Mean training features of each label, nulls ignored."""
    n = F.count("*")
    return training.groupBy("actual_Y").agg(
        n.alias("terms"),
        F.avg("saving").alias("mean_saving"),
        F.avg("delivered_orders").alias("mean_delivered_orders"),
        F.avg("avg_rating").alias("mean_avg_rating"),
        F.avg("otif_late").alias("mean_otif_late"),
        F.avg("no_order_days").alias("mean_no_order_days"),
        (F.count_if(F.col("last_failed_order")) / n).alias("share_last_failed"),
        (F.count_if(F.col("last_order_issue")) / n).alias("share_last_issue"),
    )


def label_backtest(labels_then: DataFrame, labels_final: DataFrame) -> DataFrame:
    """Terms per (label when scored on a past date, final training label or 'absent')."""
    then = labels_then.select("user_subscription_id", F.col("actual_Y").alias("label_then"))
    final = labels_final.select("user_subscription_id", F.col("actual_Y").alias("label_final"))
    return (
        then.join(final, "user_subscription_id", "left")
        .withColumn("label_final", F.coalesce(F.col("label_final"), F.lit("absent")))
        .groupBy("label_then", "label_final")
        .agg(F.count("*").alias("terms"))
    )


def approx_cohort_users(user_subscriptions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact paid terms and approximate distinct users per plan and start month (HyperLogLog++)."""
    terms = life.paid_terms(user_subscriptions).where(F.col("start_date").isNotNull())
    n = F.count("*")
    return terms.groupBy("subscription_id", month_start("start_date").alias("start_month")).agg(
        n.alias("terms"),
        F.least(F.approx_count_distinct("user_id", rsd), n).alias("users"),
    )


def approx_no_order_days_quantiles(scoring: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Row count and approximate quartiles of ``no_order_days`` per label; values occur in the data."""
    q = F.percentile_approx("no_order_days", [0.25, 0.5, 0.75], accuracy)
    return scoring.groupBy("actual_Y").agg(F.count("*").alias("rows"), q.alias("q")).select(
        "actual_Y", "rows", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(("q25", "q50", "q75"))]
    )


def renewal_gaps(user_subscriptions: DataFrame) -> DataFrame:
    """Days from a paid term's end to the user's next start, per plan of the earlier term."""
    terms = life.paid_terms(user_subscriptions).where(F.col("start_date").isNotNull())
    w = Window.partitionBy("user_id").orderBy(F.col("start_date"), F.col("user_subscription_id"))
    pairs = terms.withColumn("next_start", F.lead("start_date").over(w)).where(F.col("next_start").isNotNull())
    return pairs.groupBy("subscription_id", floor_days("end_date", "next_start").alias("gap_days")).agg(
        F.count("*").alias("pairs"),
        F.count_if(floor_avg_months("start_date", "next_start") > 2).alias("typed_new"),
    )


def status_mix_by_month(meal_orders: DataFrame) -> DataFrame:
    """Orders per status and delivery month, distinct terms, and the status's share of the month."""
    orders = meal_orders.where(F.col("schedule_on").isNotNull()).select(
        month_start("schedule_on").alias("month"), "status", "user_subscription_id"
    )
    per_term = orders.groupBy("month", "status", "user_subscription_id").agg(F.count("*").alias("n"))
    counts = per_term.groupBy("month", "status").agg(F.sum("n").alias("orders"), F.count("user_subscription_id").alias("terms"))
    totals = counts.groupBy("month").agg(F.sum("orders").alias("_month_total"))
    return _month_share(counts, "orders", totals, "share").select("month", "status", "orders", "terms", "share")


def churn_by_type(labels: DataFrame) -> DataFrame:
    """Cancel rate of fresh starts versus renewals, per plan and month of start."""
    terms = F.count("*")
    cancelled = F.count_if(F.col("actual_Y") == "cancel")
    return (
        labels.where(F.col("start_date").isNotNull())
        .groupBy("subscription_id", "subscription_type", month_start("start_date").alias("start_month"))
        .agg(terms.alias("terms"), cancelled.alias("cancelled"), (cancelled / terms).alias("cancel_rate"))
    )


def input_drift(backfill: DataFrame, inputs: tuple[str, ...]) -> DataFrame:
    """Per scoring date: rows, cancels so far, and the mean of each model input (flags as shares)."""
    means = [F.avg(F.col(c).cast("double")).alias(f"mean_{c}") for c in inputs if c != "subscription_type"]
    return backfill.groupBy("as_of").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("actual_Y") == "cancel").alias("cancelled"),
        F.avg((F.col("subscription_type") == "new").cast("double")).alias("share_new"),
        *means,
    )
