"""Upserting a day's changed terms into the landed copy of ``user_subscriptions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.sources.versions import publish, read_current


def merge_by_id(base: DataFrame, changes: DataFrame, key: str = "id", version: str = "updated_at") -> DataFrame:
    """Base rows without a change, plus the latest change of every changed id (replacing or inserting).

    A change without a ``version`` counts as older than any with one.
    """
    latest = changes.groupBy(key).agg(F.max_by(F.struct(*changes.columns), F.struct(version)).alias("_c")).select("_c.*")
    kept = base.join(latest.select(key), key, "left_anti")
    return kept.unionByName(latest.select(*base.columns))


def merge_into(spark: SparkSession, table: str, changes: DataFrame, key: str = "id") -> DataFrame:
    """Upsert ``changes`` into the versioned table at ``table``; repeating the same changes is a no-op.

    The merged rows become the table's new current version; the version they
    were read from stays untouched, so the write never reads what it replaces.
    """
    publish(merge_by_id(read_current(spark, table), changes, key), table)
    return read_current(spark, table)
