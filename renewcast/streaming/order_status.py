"""Each order's top history status, kept current as status events stream in.

The event that ranks highest (status, then latest ``created_at``, then
latest ``expected_time``) is a maximum, so late and repeated events need
neither a watermark nor streaming state: each batch is folded into the
result table, and the checkpoint folder only holds the progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from renewcast.operators.orders import top_history_status
from renewcast.schemas import SCHEMAS
from renewcast.sources.versions import read_current
from renewcast.streaming.sinks import CurrentTable, start_query


def _top_events(events: DataFrame) -> DataFrame:
    return top_history_status(events).withColumnRenamed("history_status", "status")


def start(
    spark: SparkSession, source: str, result_path: str, checkpoint_path: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream over ``source`` (a folder or glob of Parquet event files)."""
    events = spark.readStream.schema(SCHEMAS["order_histories"]).parquet(source)
    table = CurrentTable(result_path)
    writer = events.select("order_id", "status", "expected_time", "created_at").writeStream.foreachBatch(
        lambda batch, _: table.fold_in(batch, _top_events)
    )
    return start_query(writer, checkpoint_path, available_now)


def current(spark: SparkSession, result_path: str) -> DataFrame:
    """The current top status per order."""
    return read_current(spark, result_path).select("order_id", "status", "expected_time", "created_at").withColumnRenamed(
        "status", "history_status"
    )
