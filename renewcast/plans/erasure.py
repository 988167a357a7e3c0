"""Erasing the data of users who left long ago.

Personal data is kept only for a limited time. The erased users' terms, the orders of those terms and
everything logged for those orders go; all other rows stay as they are, repeats and rows without
a key included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.functions.time import ts
from renewcast.schemas import TABLES
from renewcast.sources import versions
from renewcast.sources.tables import SourceTables
from renewcast.workspace import cut_lineage

KEEP_DAYS = 365


def inactive_users(user_subscriptions: DataFrame, now: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Users whose every term, trials included, ended more than ``keep_days`` days before ``now``; an open end keeps a user."""
    past = F.coalesce(F.col("end_date") < ts(now) - F.make_dt_interval(F.lit(keep_days)), F.lit(False))
    return (
        user_subscriptions.where("user_id IS NOT NULL").groupBy("user_id").agg(F.bool_and(past).alias("_gone")).where("_gone").select("user_id")
    )


def without_inactive_users(tables: SourceTables, now: str, keep_days: int = KEEP_DAYS) -> SourceTables:
    """The seven tables without the rows of inactive users.

    The ids of the erased terms and orders are looked up once. Rows are matched by anti joins, which
    keep null keys and need no grouping. Only the erased ids are held in memory, in hash tables: the tables'
    own rows stream past unsorted, so an order with very many events takes no more memory than others.
    """
    users = inactive_users(tables.user_subscriptions, now, keep_days).hint("shuffle_hash")
    terms = tables.user_subscriptions.join(users, "user_id", "left_semi").select(F.col("id").alias("user_subscription_id")).hint("shuffle_hash")
    orders = tables.meal_orders.join(terms, "user_subscription_id", "left_semi").select(F.col("id").alias("order_id"))
    orders = cut_lineage(orders).hint("shuffle_hash")

    def rest(table: DataFrame, gone: DataFrame, key: str) -> DataFrame:
        return table.join(gone, key, "left_anti").select(table.columns)

    return SourceTables(
        subscriptions=tables.subscriptions,
        user_subscriptions=rest(tables.user_subscriptions, users, "user_id"),
        meal_orders=rest(tables.meal_orders, terms, "user_subscription_id"),
        order_details=rest(tables.order_details, orders, "order_id"),
        order_histories=rest(tables.order_histories, orders, "order_id"),
        order_issue=rest(tables.order_issue, orders, "order_id"),
        meal_ratings=rest(tables.meal_ratings, orders, "order_id"),
    )


def erase_inactive_users(spark: SparkSession, tables: SourceTables, folder: str, now: str, keep_days: int = KEEP_DAYS) -> DataFrame:
    """Write all seven tables without inactive users as new versions under ``folder``; returns row counts per table.

    Earlier versions still hold the erased rows until they are removed by whoever owns the storage.
    """
    kept = without_inactive_users(tables, now, keep_days).as_dict()
    rows = []
    for name, table in tables.as_dict().items():
        path = versions.publish(kept[name], f"{folder}/{name}")
        before, after = table.count(), spark.read.parquet(path).count()
        rows.append((name, before, before - after, after))
    return spark.createDataFrame(rows, "table_name string, rows bigint, erased bigint, kept bigint")


def read_landed(spark: SparkSession, folder: str) -> SourceTables:
    """The current versions of the tables under ``folder``."""
    return SourceTables(**{name: versions.read_current(spark, f"{folder}/{name}") for name in TABLES})
