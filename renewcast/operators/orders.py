"""Orders of a term and the per-order facts the features are built from.

Every child table of ``meal_orders`` (details, ratings, issues, status
history) is reduced to one row per order with a single shuffle on
``order_id``: the reductions are partial aggregates, so a hot order whose
status events are a large share of the table is combined map-side first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from renewcast.schemas import UNRATED

_DETAIL = StructType([StructField("user_delivery_time", StringType()), StructField("total_saving", DoubleType())])
_RATING = StructType([StructField("rating", DoubleType())])
_ISSUE = StructType([StructField("issue_id", LongType())])
_EVENT = StructType(
    [
        StructField("status", IntegerType()),
        StructField("created_at", TimestampNTZType()),
        StructField("expected_time", TimestampNTZType()),
    ]
)

ORDER_COLUMNS = ("order_id", "user_subscription_id", "schedule_on", "status")


def top_history_event(histories: DataFrame) -> Column:
    """Struct ordering that picks an order's outcome event.

    Highest status first (a null status ranks lowest), then the latest
    ``created_at``, then the latest ``expected_time``; nulls lose every tie.
    """
    return F.struct(
        F.col("status").alias("status"),
        F.col("created_at").alias("created_at"),
        F.col("expected_time").alias("expected_time"),
    )


def top_history_status(order_histories: DataFrame) -> DataFrame:
    """Per order, the status event with the highest status code (not the latest event)."""
    top = order_histories.groupBy("order_id").agg(F.max(top_history_event(order_histories)).alias("top"))
    return top.select(
        "order_id",
        F.col("top.status").alias("history_status"),
        F.col("top.expected_time").alias("expected_time"),
        F.col("top.created_at").alias("created_at"),
    )


def _piece(df: DataFrame, **fields: Column) -> DataFrame:
    slots = {"d": _DETAIL, "r": _RATING, "i": _ISSUE, "h": _EVENT}
    return df.select(
        F.col("order_id"),
        *[(fields[name] if name in fields else F.lit(None).cast(dtype)).alias(name) for name, dtype in slots.items()],
    )


def order_facts(
    order_details: DataFrame | None = None,
    meal_ratings: DataFrame | None = None,
    order_issue: DataFrame | None = None,
    order_histories: DataFrame | None = None,
) -> DataFrame:
    """One row per order that appears in any given child table.

    Columns: ``detail_rows`` and ``saving_sum`` over distinct
    (delivery time, saving) rows; ``rating_rows``, ``valid_rating_sum``,
    ``valid_rating_count``, ``max_raw_rating`` and ``raw_ratings`` over
    distinct ratings (-1 and null are not valid); ``issue_rows``,
    ``first_issue`` (lowest issue id) over distinct issue rows, and ``has_null_issue`` when one of them has no issue code; and the
    top history event's ``history_status``, ``expected_time``
    and ``created_at``. Exact repeats of child rows count once.
    """
    pieces: list[DataFrame] = []
    if order_details is not None:
        pieces.append(_piece(order_details, d=F.struct("user_delivery_time", "total_saving").cast(_DETAIL)))
    if meal_ratings is not None:
        pieces.append(_piece(meal_ratings, r=F.struct("rating").cast(_RATING)))
    if order_issue is not None:
        pieces.append(_piece(order_issue, i=F.struct("issue_id").cast(_ISSUE)))
    if order_histories is not None:
        pieces.append(_piece(order_histories, h=top_history_event(order_histories).cast(_EVENT)))
    if not pieces:
        raise ValueError("order_facts needs at least one child table")
    union = pieces[0]
    for p in pieces[1:]:
        union = union.unionByName(p)

    grouped = union.groupBy("order_id").agg(
        F.collect_set("d").alias("d"),
        F.collect_set("r").alias("r"),
        F.collect_set("i").alias("i"),
        F.max("h").alias("h"),
    )
    raw = F.transform("r", lambda x: x["rating"])
    valid = F.filter(raw, lambda v: v.isNotNull() & (v != F.lit(UNRATED)))
    issue_ids = F.transform("i", lambda x: x["issue_id"])
    return grouped.select(
        "order_id",
        F.size("d").alias("detail_rows"),
        F.aggregate("d", F.lit(0.0), lambda acc, x: acc + F.coalesce(x["total_saving"], F.lit(0.0))).alias(
            "saving_sum"
        ),
        F.size("r").alias("rating_rows"),
        F.aggregate(valid, F.lit(0.0), lambda acc, v: acc + v).alias("valid_rating_sum"),
        F.size(valid).alias("valid_rating_count"),
        F.array_max(raw).alias("max_raw_rating"),
        raw.alias("raw_ratings"),
        F.size("i").alias("issue_rows"),
        F.array_min(issue_ids).alias("first_issue"),
        F.exists("i", lambda x: x["issue_id"].isNull()).alias("has_null_issue"),
        F.col("h.status").alias("history_status"),
        F.col("h.expected_time").alias("expected_time"),
        F.col("h.created_at").alias("created_at"),
    )


def order_rows(meal_orders: DataFrame) -> DataFrame:
    """The order columns the features read, with ``id`` as ``order_id``."""
    return meal_orders.select(F.col("id").alias("order_id"), "user_subscription_id", "schedule_on", "status")


def orders_with_facts(meal_orders: DataFrame, facts: DataFrame) -> DataFrame:
    """Orders left-joined to their per-order facts; orders without children keep nulls."""
    return order_rows(meal_orders).join(facts, "order_id", "left")


def orders_between(terms: DataFrame, orders: DataFrame, upper: Column) -> DataFrame:
    """Orders of each term scheduled from its start up to ``upper``, both ends included.

    An equi-join on the term id with a range condition as residual; ``upper``
    may reference the term's columns (``end_date``) or a batch key (``as_of``).
    """
    t = terms.alias("t")
    o = orders.alias("o")
    cond = (F.col("o.user_subscription_id") == F.col("t.user_subscription_id")) & (
        F.col("o.schedule_on") >= F.col("t.start_date")
    )
    joined = o.join(t, cond, "inner").where(F.col("o.schedule_on") <= upper)
    order_cols = [F.col(f"o.{c}") for c in orders.columns if c != "user_subscription_id"]
    return joined.select(*order_cols, *[F.col(f"t.{c}") for c in terms.columns])


def orders_in_term(cohort: DataFrame, orders: DataFrame) -> DataFrame:
    """Orders of each term with ``start_date <= schedule_on <= end_date``."""
    return orders_between(cohort, orders, F.col("t.end_date"))


def orders_to_date(scored: DataFrame, orders: DataFrame, as_of: Column) -> DataFrame:
    """Orders of each term with ``start_date <= schedule_on <= as_of``; the end date plays no part."""
    return orders_between(scored, orders, as_of)


def last_order(term_orders: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The latest order of each term by ``schedule_on``, ties to the highest order id.

    Two hash aggregations: the highest order id per delivery time, then the
    latest delivery time per term (unique within a term).
    """
    per_time = term_orders.groupBy(*keys, "user_subscription_id", "schedule_on").agg(
        F.max("order_id").alias("order_id"), F.max_by("status", "order_id").alias("status")
    )
    return per_time.groupBy(*keys, "user_subscription_id").agg(
        F.max_by("order_id", "schedule_on").alias("order_id"),
        F.max("schedule_on").alias("last_order_sub"),
        F.max_by("status", "schedule_on").alias("status"),
    )
