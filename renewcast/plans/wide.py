"""The training table in its wide, one-row-per-order form.

Each in-term order of a training-set term carries the term's 17 features and
label, the term's own fields, and that order's first detail row (lowest
delivery time, then saving), lowest issue code, highest rating (unrated
filled with the term's mean), and its delivered top history event with the
minutes between promise and delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.functions.time import MINUTE_US, micros_between, ts
from renewcast.operators import features as feat
from renewcast.operators import lifecycle as life
from renewcast.operators import orders as ords
from renewcast.plans import training
from renewcast.schemas import DELIVERED, FEATURES
from renewcast.sources.tables import SourceTables

WIDE_EXTRA = (
    "user_id", "start_date", "end_date", "cancelled_at", "promo_id", "fee", "no_renew", "order_id", "schedule_on",
    "status", "last_order_sub", "user_delivery_time", "total_saving", "issue_id", "rating", "history_status",
    "expected_time", "created_at", "diff", "otif",
)


def _first_children(tables: SourceTables) -> DataFrame:
    details = tables.order_details.groupBy("order_id").agg(
        F.min(
            F.struct(
                F.col("user_delivery_time").isNull().alias("a"), F.col("user_delivery_time").alias("t"),
                F.col("total_saving").isNull().alias("b"), F.col("total_saving").alias("s"),
            )
        ).alias("d")
    ).select("order_id", F.col("d.t").alias("user_delivery_time"), F.col("d.s").alias("total_saving"))
    issues = tables.order_issue.groupBy("order_id").agg(F.min("issue_id").alias("issue_id"))
    return details.join(issues, "order_id", "full")


def training_set_by_order(
    tables: SourceTables, lo: str = training.DEFAULT_LO, hi: str = training.DEFAULT_HI, now: str = training.DEFAULT_NOW
) -> DataFrame:
    per_term = training.training_set(tables, lo, hi, now)
    terms = life.eligible_subscriptions(tables.user_subscriptions, tables.subscriptions)
    lapsed = life.with_lapse(terms, ts(now), 10).select(
        "user_subscription_id", F.when(F.col("lapsed"), F.lit("other")).alias("no_renew")
    )
    cohort = training.cohort(tables, lo, hi, now)
    facts = training.all_order_facts(tables)
    orders = training.cohort_orders(training.cohort_period(tables, lo, hi), cohort, facts)
    orders = orders.join(_first_children(tables), "order_id", "left")
    # A term's mean is its average-rating feature, unless no order of the term was rated and the feature is the batch mean.
    rated = orders.groupBy("user_subscription_id").agg((F.sum("valid_rating_count") > 0).alias("term_rated"))
    delivered = F.col("history_status") == DELIVERED
    diff = micros_between(F.col("created_at"), F.col("expected_time")) / F.lit(float(MINUTE_US))
    last = ords.last_order(orders).select("user_subscription_id", "last_order_sub")
    wide = (
        orders.drop("fee", "subscription_type", "actual_Y", "user_id", "start_date", "end_date", "cancelled_at")
        .join(per_term, "user_subscription_id", "inner")
        .join(cohort.select("user_subscription_id", "user_id", "start_date", "end_date", "cancelled_at", "fee"), "user_subscription_id")
        .join(lapsed, "user_subscription_id", "left")
        .join(last, "user_subscription_id", "left")
        .join(rated, "user_subscription_id", "left")
        .join(tables.user_subscriptions.select(F.col("id").alias("user_subscription_id"), "promo_id"), "user_subscription_id", "left")
    )
    wide = wide.withColumns(
        {
            "rating": feat.fill_rating(F.col("max_raw_rating"), F.when(F.col("term_rated"), F.col("avg_rating"))),
            "history_status": F.when(delivered, F.col("history_status")),
            "expected_time": F.when(delivered, F.col("expected_time")),
            "created_at": F.when(delivered, F.col("created_at")),
            "diff": F.when(delivered, diff),
        }
    ).withColumn("otif", ~F.coalesce(F.abs(F.col("diff")) > 15, F.lit(False)))
    return wide.select("user_subscription_id", *FEATURES, "actual_Y", *WIDE_EXTRA)
