"""Behavioural features of a term, in the training and the scoring profile.

All per-term features come out of two aggregations: orders joined to their
per-order facts are first reduced per term and delivery time
(:func:`order_day_activity`, before the join with the terms), then per term
(:func:`term_activity`, grouped by the term id plus any batch keys). The features differ between the profiles only in how
an order is weighted:

* training counts an order once per distinct detail row (at least once), and
  its punctuality once per detail row and rating row, because the training
  table is defined on orders joined to their detail and rating rows; a
  delivered order without details still makes the term's saving present;
* scoring counts every order once, and only delivered orders with detail
  rows contribute to the saving.

Batch means (the fill value for unrated terms and last orders) are taken per
batch key, over every term of the batch, before any term is dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.time import floor_days, off_by_more_than
from renewcast.workspace import cut_lineage
from renewcast.schemas import CANCELLED, DELIVERED, DELIVERED_TO_CONCIERGE, PAYMENT_DECLINED, UNRATED

TERM_FIELDS = ("user_id", "start_date", "end_date", "cancelled_at", "fee", "subscription_type", "actual_Y")


def is_late(history_status: Column, expected: Column, created: Column, minutes: int) -> Column:
    """A delivered top event more than ``minutes`` off its promised time; missing times are on time."""
    return (history_status == DELIVERED) & F.coalesce(off_by_more_than(expected, created, minutes), F.lit(False))


def on_time(expected: Column, created: Column, minutes: int) -> Column:
    """A promised time that the event kept within ``minutes``; an event without a time of its own counts as kept."""
    return expected.isNotNull() & ~F.coalesce(off_by_more_than(expected, created, minutes), F.lit(False))


# Fields of a term's last order carried through the aggregations.
LAST_FIELDS = (
    "schedule_on", "order_id", "history_status", "expected_time", "created_at", "first_issue", "issue_rows",
    "has_null_issue", "max_raw_rating", "valid_rating_sum", "valid_rating_count",
)
def order_day_activity(orders: DataFrame, weighted: bool = True, late_minutes: int = 15) -> DataFrame:
    """Reduce orders (joined to :func:`order_facts`) to one row per term and exact ``schedule_on``.

    This runs before orders meet their terms: the reduction is a partial
    aggregate, so a term with a very large share of the orders is combined
    map-side down to its number of delivery times before any join.
    ``weighted`` selects the training weighting described in the module doc.
    """
    status = F.col("status")
    if weighted:
        w = F.greatest(F.coalesce(F.col("detail_rows"), F.lit(0)), F.lit(1)).cast("bigint")
        late_w = w * F.greatest(F.coalesce(F.col("rating_rows"), F.lit(0)), F.lit(1))
        saving_ok = status == DELIVERED
    else:
        w = F.lit(1).cast("bigint")
        late_w = w
        saving_ok = (status == DELIVERED) & (F.coalesce(F.col("detail_rows"), F.lit(0)) > 0)
    late = is_late(F.col("history_status"), F.col("expected_time"), F.col("created_at"), late_minutes)

    def wsum(cond: Column, weight: Column = w) -> Column:
        return F.sum(F.when(cond, weight).otherwise(F.lit(0)))

    # Within one delivery time the last order is the one with the highest id.
    return orders.groupBy("user_subscription_id", "schedule_on").agg(
        wsum(status.isin(DELIVERED, DELIVERED_TO_CONCIERGE)).alias("delivered_orders"),
        wsum(status == CANCELLED).alias("total_cancel"),
        wsum(status.isin(*PAYMENT_DECLINED)).alias("payment_declined_orders"),
        wsum(F.col("first_issue").isNotNull()).alias("total_order_issues"),
        F.count_if(saving_ok).alias("saving_orders"),
        F.sum(F.when(saving_ok, F.col("saving_sum"))).alias("saving_total"),
        F.sum(w * F.coalesce(F.col("valid_rating_sum"), F.lit(0.0))).alias("rating_num"),
        F.sum(w * F.coalesce(F.col("valid_rating_count"), F.lit(0))).alias("rating_den"),
        wsum(late, late_w).alias("late_rows"),
        F.sum(late_w).alias("all_rows"),
        *[F.max_by(f, "order_id").alias(f"last_{f}") for f in LAST_FIELDS],
    )


def term_activity(term_days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate a term's delivery-time rows (:func:`order_day_activity` joined to terms) per term.

    Day flags become numbers of distinct delivery times: each input row is one
    ``schedule_on`` of the term, so the latest row's last order is the term's.
    The term's own fields depend on its id only, so grouping by them as well
    needs no further shuffle and keeps the aggregation hash-based. One row per
    term with at least one order.
    """
    carried = [c for c in TERM_FIELDS if c in term_days.columns]
    sums = ("delivered_orders", "total_cancel", "payment_declined_orders", "total_order_issues",
            "saving_orders", "rating_num", "rating_den", "late_rows", "all_rows")
    return term_days.groupBy(*keys, "user_subscription_id", *carried).agg(
        *[F.sum(c).alias(c) for c in sums],
        F.count_if(F.col("total_cancel") > 0).alias("order_cancel"),
        F.count_if(F.col("payment_declined_orders") > 0).alias("payment_fail"),
        F.count_if(F.col("total_order_issues") > 0).alias("issue_count"),
        F.sum("saving_total").alias("saving_total"),
        *[F.max_by(f"last_{f}", "schedule_on").alias(f"last_{f}") for f in LAST_FIELDS],
    ).select(
        "*", F.struct(*[F.col(f"last_{f}").alias(f) for f in LAST_FIELDS]).alias("last")
    ).drop(*[f"last_{f}" for f in LAST_FIELDS])


def with_batch_means(df: DataFrame, keys: Sequence[str], means: dict[str, Column]) -> DataFrame:
    """Attach aggregate ``means`` of ``df`` per batch key.

    ``df`` is checkpointed first, so the means and the rows they are attached
    to read the same materialised per-term table instead of recomputing the
    order pipeline twice. With batch keys the means are a small per-batch
    table joined on the keys; with none they are one scalar subquery, so no
    cross join is planned.
    """
    df = cut_lineage(df)
    if keys:
        table = df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in means.items()])
        return df.join(table, list(keys), "left")
    packed = df.agg(F.struct(*[expr.alias(name) for name, expr in means.items()]).alias("m")).scalar()
    out = df.withColumn("_batch_means", packed)
    return out.withColumns({name: F.col("_batch_means")[name] for name in means}).drop("_batch_means")


def finish_features(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Derive the term-level feature columns shared by both profiles.

    Adds the batch means ``_rating_mean`` (mean term rating over terms that
    have one) and ``_last_rating_mean`` (mean valid rating over every pairing
    of a last order with its issue rows and rating rows).
    """
    term_avg = F.col("rating_num") / F.col("rating_den")
    pair_w = F.greatest(F.coalesce(F.col("last.issue_rows"), F.lit(0)), F.lit(1))
    df = with_batch_means(
        activity,
        keys,
        {
            "_rating_mean": F.avg(F.when(F.col("rating_den") > 0, term_avg)),
            "_last_rating_mean": F.try_divide(
                F.sum(pair_w * F.coalesce(F.col("last.valid_rating_sum"), F.lit(0.0))),
                F.sum(pair_w * F.coalesce(F.col("last.valid_rating_count"), F.lit(0))).cast("double"),
            ),
        },
    )
    return df.withColumns(
        {
            "avg_rating": F.when(F.col("rating_den") > 0, term_avg).otherwise(F.col("_rating_mean")),
            "otif_late": F.col("late_rows") / F.col("all_rows"),
            "saving": F.coalesce(F.col("saving_total"), F.lit(0.0)) - F.col("fee"),
            "last_order_sub": F.col("last.schedule_on"),
            "last_failed_order": ~F.col("last.history_status").eqNullSafe(DELIVERED),
            "last_order_OTIF": on_time(F.col("last.expected_time"), F.col("last.created_at"), 15),
            "last_order_issue": F.col("last.first_issue").isNotNull(),
        }
    )


def fill_rating(raw: Column, mean: Column) -> Column:
    """A raw rating with -1 made null, then nulls filled by ``mean``."""
    return F.coalesce(F.nullif(raw, F.lit(UNRATED)), mean)


# Training profile ---------------------------------------------------------------------------


def training_features(activity: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per-term training features; keeps one last-order pairing (lowest issue, highest raw rating)."""
    df = finish_features(activity, keys)
    days = floor_days(F.col("last.schedule_on"), F.col("end_date"))
    return df.withColumns(
        {
            "last_order_rating": fill_rating(F.col("last.max_raw_rating"), F.col("_last_rating_mean")),
            "no_order_days": days,
            "remaining_days_sub": days,
        }
    )


def daily_order_counts(term_days: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Training daily counts per term and exact ``schedule_on``, from weighted delivery-time rows."""
    return term_days.select(
        *keys, "user_subscription_id", "schedule_on", "total_cancel", "payment_declined_orders", "total_order_issues",
        (F.col("total_cancel") > 0).alias("order_cancel"),
        (F.col("payment_declined_orders") > 0).alias("payment_fail"),
        (F.col("total_order_issues") > 0).alias("issue_count"),
    )


# Scoring profile ----------------------------------------------------------------------------


def scoring_features(
    activity: DataFrame, as_of: Column, keys: Sequence[str] = (), meal_ratings: DataFrame | None = None
) -> DataFrame:
    """Per-term scoring features, one row per distinct last-order (issue flag, filled rating).

    ``as_of`` may be a literal or a batch-key column. The distinct raw ratings
    of each term's last order are read from ``meal_ratings``, semi-joined to
    the last orders' ids (one per term) first; without the table every last
    order counts as unrated.
    """
    df = finish_features(activity, keys)
    if meal_ratings is not None:
        last_ids = df.select(F.col("last.order_id").alias("order_id")).distinct()
        found = (
            meal_ratings.select("order_id", "rating")
            .join(last_ids, "order_id", "left_semi")
            .groupBy("order_id")
            .agg(F.collect_set(F.struct("rating")).alias("_r"))
            .select(F.col("order_id").alias("_last_order"), F.transform("_r", lambda x: x["rating"]).alias("_raw"))
        )
        df = df.join(found, df["last.order_id"] == found["_last_order"], "left").drop("_last_order")
    else:
        df = df.withColumn("_raw", F.lit(None).cast("array<double>"))
    no_issue_row = F.coalesce(F.col("last.issue_rows"), F.lit(0)) == 0
    flags = F.array_distinct(
        F.array_compact(
            F.array(
                F.when(F.col("last.first_issue").isNotNull(), F.lit(True)),
                F.when(no_issue_row | F.coalesce(F.col("last.has_null_issue"), F.lit(False)), F.lit(False)),
            )
        )
    )
    mean = F.col("_last_rating_mean")
    raw = F.when(F.size(F.col("_raw")) > 0, F.col("_raw")).otherwise(F.array(F.lit(None).cast("double")))
    filled = F.array_distinct(F.transform(raw, lambda r: fill_rating(r, mean)))
    return (
        df.withColumns(
            {
                "no_order_days": floor_days(F.col("last.schedule_on"), as_of),
                "remaining_days_sub": floor_days(as_of, F.col("end_date")),
            }
        )
        .withColumn("last_order_issue", F.explode(flags))
        .withColumn("last_order_rating", F.explode(filled))
    )
