"""How long things take: an order's way through its statuses, and the time from a complaint to a cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions.time import MINUTE_US, floor_days, micros_between, month_start
from renewcast.operators.ranking import median, percentile, value_counts


def status_steps(meal_orders: DataFrame, order_histories: DataFrame) -> DataFrame:
    """The steps of each order from one status to the next: month, from_status, to_status, micros.

    An order reaches a status with the first event that logs it; statuses reached at once follow in
    the order of their codes. Repeated events are reduced before the shuffle, so an order with very
    many of them is a few rows afterwards.
    """
    reached = (
        order_histories.where(F.col("status").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("order_id", "status").agg(F.min("created_at").alias("reached_at"))
    )
    in_order = Window.partitionBy("order_id").orderBy("reached_at", "status")
    steps = reached.select(
        "order_id", F.col("status").alias("from_status"), F.lead("status").over(in_order).alias("to_status"),
        micros_between("reached_at", F.lead("reached_at").over(in_order)).alias("micros"),
    ).where(F.col("to_status").isNotNull())
    orders = meal_orders.where(F.col("schedule_on").isNotNull()).select(F.col("id").alias("order_id"), month_start("schedule_on").alias("month"))
    return steps.join(orders, "order_id").select("month", "from_status", "to_status", "micros")


def order_status_steps(meal_orders: DataFrame, order_histories: DataFrame) -> DataFrame:
    """Steps per delivery month and pair of statuses, with the mean, median and 90th percentile of their minutes."""
    by = ("month", "from_status", "to_status")
    counts = value_counts(status_steps(meal_orders, order_histories), by, "micros", width=10 * MINUTE_US)
    minute = F.lit(float(MINUTE_US))
    return counts.groupBy(*by).agg(
        F.sum("n").alias("orders"),
        (F.sum(F.col("n") * F.col("micros")) / F.sum("n") / minute).alias("mean_minutes"),
        (median("micros") / minute).alias("median_minutes"),
        (percentile("micros", 90) / minute).alias("p90_minutes"),
    )


def issue_to_cancel_lag(order_issue: DataFrame, meal_orders: DataFrame, user_subscriptions: DataFrame) -> DataFrame:
    """Per issue code of an order's first complaint: complaints, cancellations after and before it, and days until then.

    Ties between first complaints go to the lowest code. Complaints without a code or a time, and
    orders or terms that are not in the tables, are left out. A term counts once per order complained about.
    """
    first = (
        order_issue.where(F.col("issue_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("order_id").agg(F.min(F.struct("created_at", "issue_id")).alias("first")).select("order_id", "first.*")
    )
    orders = meal_orders.select(F.col("id").alias("order_id"), "user_subscription_id")
    terms = user_subscriptions.select(F.col("id").alias("user_subscription_id"), "cancelled_at")
    complaints = first.join(orders, "order_id").join(terms, "user_subscription_id").select(
        "issue_id", F.coalesce(F.col("cancelled_at") < F.col("created_at"), F.lit(False)).alias("before"),
        F.when(F.col("cancelled_at") >= F.col("created_at"), floor_days("created_at", "cancelled_at")).alias("lag_days"),
    )
    counts = complaints.groupBy("issue_id").agg(
        F.count("*").alias("complaints"), F.count("lag_days").alias("cancelled_after"), F.count_if("before").alias("cancelled_before"),
        (F.count("lag_days") / F.count("*")).alias("cancel_share"), F.avg("lag_days").alias("mean_lag_days"),
    )
    medians = value_counts(complaints, ("issue_id",), "lag_days", width=1000).groupBy("issue_id").agg(median("lag_days").alias("median_lag_days"))
    return counts.join(medians, "issue_id", "left")
