"""Alerts for customers whose orders keep going wrong, while there is time to act.

An order turns troubled when it is cancelled, its payment is declined, it
comes late or early, or the customer complains. A term with several such
orders within a week gets an alert. The stream keeps two tables: when each
order turned troubled, a minimum that late and repeated events don't
upset, and the alerts that follow from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from renewcast.functions.time import HOUR_US, micros_between, off_by_more_than, ts
from renewcast.schemas import CANCELLED, DELIVERED, PAYMENT_DECLINED, SCHEMAS
from renewcast.sources.versions import read_current
from renewcast.streaming.sinks import CurrentTable, start_query

WEEK_US = 168 * HOUR_US
LATE_MINUTES = 15
ALERT_ORDERS = 4


def trouble_events(order_histories: DataFrame, order_issue: DataFrame) -> DataFrame:
    """(order_id, troubled_at) of every event that means trouble; events without a time are skipped."""
    status = F.col("status")
    unpunctual = (status == DELIVERED) & off_by_more_than("expected_time", "created_at", LATE_MINUTES)
    failed = order_histories.where(status.isin(CANCELLED, *PAYMENT_DECLINED) | unpunctual)
    complaints = order_issue.where("issue_id IS NOT NULL")
    columns = ["order_id", F.col("created_at").alias("troubled_at")]
    return failed.select(*columns).unionByName(complaints.select(*columns)).where("troubled_at IS NOT NULL")


def first_troubles(events: DataFrame) -> DataFrame:
    """When each order turned troubled."""
    return events.groupBy("order_id").agg(F.min("troubled_at").alias("troubled_at"))


def trouble_alerts(troubled: DataFrame, meal_orders: DataFrame, user_subscriptions: DataFrame, at_least: int = ALERT_ORDERS) -> DataFrame:
    """Per term, the first time by which ``at_least`` of its orders had turned troubled within 168 hours, and their number.

    ``troubled`` holds (order_id, troubled_at), one row per order. Trouble counts until the term ends or is cancelled.
    Each order is compared with those of its own week and the week before, so a term with very many orders isn't one group.
    """
    orders = meal_orders.select(F.col("id").alias("order_id"), "user_subscription_id")
    terms = user_subscriptions.select(F.col("id").alias("user_subscription_id"), F.least("cancelled_at", "end_date").alias("over_at"))
    turned = (
        troubled.join(orders, "order_id")
        .join(terms, "user_subscription_id")
        .where(F.col("over_at").isNull() | (F.col("troubled_at") < F.col("over_at")))
        .withColumn("micros", micros_between(ts("1970-01-01"), "troubled_at"))
        .withColumn("own_week", F.floor(F.col("micros") / WEEK_US))
    )
    week_before = Window.partitionBy("user_subscription_id", "week").orderBy("micros").rangeBetween(-WEEK_US, Window.currentRow)
    counted = turned.withColumn("week", F.explode(F.array("own_week", F.col("own_week") + 1))).withColumn(
        "troubled_orders", F.count("*").over(week_before)
    )
    enough = counted.where((F.col("week") == F.col("own_week")) & (F.col("troubled_orders") >= at_least))
    first = enough.groupBy("user_subscription_id").agg(F.min(F.struct("troubled_at", "troubled_orders")).alias("first"))
    return first.select("user_subscription_id", F.col("first.troubled_at").alias("alerted_at"), "first.troubled_orders")


def start(
    spark: SparkSession, histories: str, issues: str, meal_orders: DataFrame, user_subscriptions: DataFrame,
    result_path: str, checkpoint_path: str, available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the folders or globs ``histories`` and ``issues`` of Parquet event files.

    All alerts are derived anew from the troubled orders after each batch: a late event can bring an
    alert forward or, by moving an order's trouble to an earlier week, withdraw it.
    """
    events = trouble_events(
        spark.readStream.schema(SCHEMAS["order_histories"]).parquet(histories),
        spark.readStream.schema(SCHEMAS["order_issue"]).parquet(issues),
    )
    troubled, alerts = CurrentTable(result_path + "/troubled_orders"), CurrentTable(result_path + "/alerts")

    def update(batch: DataFrame, _: int) -> None:
        alerts.replace(trouble_alerts(troubled.fold_in(batch, first_troubles), meal_orders, user_subscriptions))

    return start_query(events.writeStream.foreachBatch(update), checkpoint_path, available_now)


def current(spark: SparkSession, result_path: str) -> DataFrame:
    """The current alerts."""
    return read_current(spark, result_path + "/alerts")
