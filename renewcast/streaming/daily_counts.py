"""Per-term, per-day order counts kept current as orders stream in.

Order ids are deduplicated with streaming state (a repeated delivery of an
order is dropped), then counts per (term, delivery date) are a stateful
aggregation in update mode. Late orders for an old date still count: no
watermark is used, so state keeps every seen order id. Counts only ever
grow, so the largest count seen for a key is its current one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from renewcast.schemas import CANCELLED, DELIVERED, DELIVERED_TO_CONCIERGE, PAYMENT_DECLINED, SCHEMAS
from renewcast.sources.versions import read_current
from renewcast.streaming.sinks import CurrentTable, start_query

KEYS = ["user_subscription_id", "delivery_date"]
COUNTS = ["orders", "delivered", "cancelled", "payment_declined"]


def _largest_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in COUNTS])


def start(
    spark: SparkSession, source: str, result_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over ``source`` (a folder or glob of Parquet order files)."""
    orders = spark.readStream.schema(SCHEMAS["meal_orders"]).parquet(source)
    unique = orders.dropDuplicates(["id"])
    dated = unique.where(F.col("user_subscription_id").isNotNull() & F.col("schedule_on").isNotNull()).withColumn(
        "delivery_date", F.to_date("schedule_on")
    )
    status = F.col("status")
    counts = dated.groupBy(*KEYS).agg(
        F.count("*").alias("orders"),
        F.count_if(status.isin(DELIVERED, DELIVERED_TO_CONCIERGE)).alias("delivered"),
        F.count_if(status == CANCELLED).alias("cancelled"),
        F.count_if(status.isin(*PAYMENT_DECLINED)).alias("payment_declined"),
    )
    table = CurrentTable(result_path)
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda batch, _: table.fold_in(batch, _largest_counts))
    return start_query(writer, checkpoint_path, available_now)


def current(spark: SparkSession, result_path: str) -> DataFrame:
    return read_current(spark, result_path).select(*KEYS, *COUNTS)
