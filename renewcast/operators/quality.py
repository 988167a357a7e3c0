"""Input quality: what the daily jobs silently drop or repeat.

Each table is scanned by one aggregate for its row-level checks. Reference
checks first count the rows per key, so a key held by a large share of the rows
is one row in the join that follows, then left-join the referenced keys (made
distinct, so the join cannot multiply rows) and add up the misses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.schemas import UNRATED
from renewcast.sources.tables import SourceTables


def _with_reference(df: DataFrame, column: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    marks = keys.select(F.col(key).alias("_ref_key")).distinct().withColumn(flag, F.lit(True))
    return df.join(marks, df[column] == marks["_ref_key"], "left").drop("_ref_key")


def _checks(table: str, df: DataFrame, checks: dict[str, Column], times: Column | int = 1) -> DataFrame:
    """Rows of ``df``, each standing for ``times`` source rows, and how many of them each check flags."""
    flags = {"rows": F.lit(True), **checks}
    aggs = [F.coalesce(F.sum(F.when(c, times)), F.lit(0)).cast("bigint").alias(n) for n, c in flags.items()]
    row = df.agg(*aggs)
    names = ["rows", *checks]
    stacked = F.stack(F.lit(len(names)), *[x for n in names for x in (F.lit(n), F.col(n))])
    return row.select(F.lit(table).alias("table_name"), stacked.alias("check_name", "value"))


def _duplicates(table: str, df: DataFrame) -> DataFrame:
    per_row = df.groupBy(*df.columns).agg(F.count("*").alias("n"))
    return per_row.agg(F.sum(F.col("n") - 1).alias("value")).select(
        F.lit(table).alias("table_name"), F.lit("exact_duplicates").alias("check_name"),
        F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"),
    )


def input_quality_report(tables: SourceTables) -> DataFrame:
    """One row per (table, check) with the number of rows it flags."""
    us, orders = tables.user_subscriptions, tables.meal_orders
    parts: list[DataFrame] = [_checks("subscriptions", tables.subscriptions, {})]

    # Term ids are unique, so this left join keeps one row per term and delivery time.
    per_time = orders.groupBy("user_subscription_id", "schedule_on").agg(F.count("*").alias("n"))
    terms = us.select(F.col("id").alias("_tid"), F.col("start_date").alias("_ts"), F.col("end_date").alias("_te"))
    o = per_time.join(terms, per_time["user_subscription_id"] == terms["_tid"], "left")
    parts.append(
        _checks(
            "meal_orders",
            o,
            {
                "null_subscription": F.col("user_subscription_id").isNull(),
                "orphan_subscription": F.col("user_subscription_id").isNotNull() & F.col("_tid").isNull(),
                "outside_term": (F.col("schedule_on") < F.col("_ts")) | (F.col("schedule_on") > F.col("_te")),
            },
            F.col("n"),
        )
    )
    u = _with_reference(us, "subscription_id", tables.subscriptions, "id", "_plan")
    parts.append(
        _checks(
            "user_subscriptions",
            u,
            {
                "unknown_plan": F.col("subscription_id").isNotNull() & F.col("_plan").isNull(),
                "end_before_start": F.col("end_date") < F.col("start_date"),
                "cancel_before_start": F.col("cancelled_at") < F.col("start_date"),
                "null_end": F.col("end_date").isNull(),
                "null_is_trial": F.col("is_trial").isNull(),
            },
        )
    )
    for name in ("order_details", "order_histories", "order_issue", "meal_ratings"):
        rated = ["rating"] if name == "meal_ratings" else []
        per_order = getattr(tables, name).groupBy("order_id", *rated).agg(F.count("*").alias("n"))
        child = _with_reference(per_order, "order_id", orders, "id", "_order")
        checks = {"orphan_order": F.col("_order").isNull()}
        if rated:
            checks["unrated"] = F.col("rating").isNull() | (F.col("rating") == F.lit(UNRATED))
        parts.append(_checks(name, child, checks, F.col("n")))
    for name, df in tables.as_dict().items():
        parts.append(_duplicates(name, df))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "check_name", F.col("value").cast("bigint").alias("value"))
