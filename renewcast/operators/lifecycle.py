"""Selecting, sequencing and labelling subscription terms.

A *term* is one billing period of a user (a ``user_subscriptions`` row). Terms
of one user are sequenced with windows partitioned by ``user_id`` (plus any
batch keys), so each user's few terms stay within one task and no term table
is ever collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.functions.time import HOUR_US, floor_avg_months, floor_days, hours_between, micros_between, ts
from renewcast.profiles import SCORING, TRAINING, ScoringProfile, TrainingProfile

TERM_COLUMNS = ("user_subscription_id", "user_id", "subscription_id", "start_date", "end_date", "cancelled_at")


def _by_start(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, "user_id").orderBy(
        F.col("start_date").asc_nulls_last(), F.col("user_subscription_id").asc()
    )


def _by_end(keys: Sequence[str]) -> Window:
    return Window.partitionBy(*keys, "user_id").orderBy(
        F.col("end_date").asc_nulls_last(),
        F.col("start_date").asc_nulls_last(),
        F.col("user_subscription_id").asc(),
    )


def paid_terms(user_subscriptions: DataFrame) -> DataFrame:
    """Non-trial terms (``is_trial = 0``; a null flag is excluded), any plan, promotions kept."""
    return user_subscriptions.where(F.col("is_trial") == 0).select(
        F.col("id").alias("user_subscription_id"),
        "user_id", "subscription_id", "promo_id", "start_date", "end_date", "cancelled_at",
    )


def attach_plan_fee(terms: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Inner-join the plan catalogue for ``fee``; terms of unknown plans drop out.

    The catalogue is a small table: the planner broadcasts it from its file
    size, and adaptive execution re-checks the measured size, falling back to a
    shuffle join should it ever grow past the broadcast threshold.
    """
    plans = subscriptions.select(F.col("id").alias("subscription_id"), "fee")
    return terms.join(plans, "subscription_id", "inner")


def eligible_subscriptions(
    user_subscriptions: DataFrame, subscriptions: DataFrame, profile: TrainingProfile = TRAINING
) -> DataFrame:
    """Paid, promotion-free terms of the modelled plans, with the plan fee (training profile)."""
    terms = paid_terms(user_subscriptions).where(
        F.col("promo_id").isNull() & F.col("subscription_id").isin(*profile.plans)
    )
    return attach_plan_fee(terms, subscriptions).select(*TERM_COLUMNS, "fee")


def with_subscription_type(terms: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add ``next_start`` and ``subscription_type`` ('new' or 'renew').

    A user's first term by start (then id; null starts last) is new, and so is
    any term whose *next* term starts more than two whole average months later.
    """
    w = _by_start(keys)
    next_start = F.lead("start_date").over(w)
    first = F.row_number().over(w) == 1
    return terms.withColumn("next_start", next_start).withColumn(
        "subscription_type",
        F.when(first | F.coalesce(floor_avg_months("start_date", "next_start") > 2, F.lit(False)), "new")
        .otherwise("renew"),
    )


def with_next_cancellation(terms: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add the ``cancelled_at`` of the user's next term by end date, and the days after this end."""
    return terms.withColumn("next_cancelled_at", F.lead("cancelled_at").over(_by_end(keys))).withColumn(
        "days_to_next_cancel", floor_days("end_date", "next_cancelled_at")
    )


def with_lapse(terms: DataFrame, now: Column, lapse_days: int, keys: Sequence[str] = ()) -> DataFrame:
    """Mark a user's last term by start as lapsed if uncancelled and ended over ``lapse_days`` ago."""
    is_last = F.lead("user_subscription_id").over(_by_start(keys)).isNull()
    days_since_end = floor_days("end_date", now)
    return terms.withColumn("days_since_end", days_since_end).withColumn(
        "lapsed",
        is_last & F.col("cancelled_at").isNull() & F.coalesce(F.col("days_since_end") > lapse_days, F.lit(False)),
    )


def label_outcome(terms: DataFrame, grace_days: int) -> DataFrame:
    """Label 'cancel' or 'renew' and drop lapsed terms; the first matching rule wins.

    'cancel' if the next term was cancelled fewer than ``grace_days`` after this
    one ended (no lower bound), 'cancel' if this term was cancelled, removed if
    lapsed, else 'renew' (which includes terms still running).
    """
    label = (
        F.when(F.coalesce(F.col("days_to_next_cancel") < grace_days, F.lit(False)), "cancel")
        .when(F.col("cancelled_at").isNotNull(), "cancel")
        .when(F.col("lapsed"), None)
        .otherwise("renew")
    )
    return terms.withColumn("actual_Y", label).where(F.col("actual_Y").isNotNull())


def drop_paused(terms: DataFrame, max_days: int) -> DataFrame:
    """Drop terms longer than ``max_days`` whole days; a null length stays."""
    return terms.where(~F.coalesce(floor_days("start_date", "end_date") > max_days, F.lit(False)))


def label_terms(terms: DataFrame, now: Column, profile: TrainingProfile = TRAINING) -> DataFrame:
    """Sequence and label eligible terms by the training rules; further columns of ``terms`` are kept."""
    terms = with_subscription_type(terms)
    terms = with_lapse(terms, now, profile.lapse_days)
    terms = with_next_cancellation(terms)
    return label_outcome(terms, profile.grace_days)


def subscription_labels(
    user_subscriptions: DataFrame,
    subscriptions: DataFrame,
    now: Column | str = "2022-01-01",
    profile: TrainingProfile = TRAINING,
) -> DataFrame:
    """Eligible terms labelled by the training rules, lapsed terms removed, before any cohort filter."""
    now = ts(now) if isinstance(now, str) else now
    terms = eligible_subscriptions(user_subscriptions, subscriptions, profile)
    return label_terms(terms, now, profile).select(*TERM_COLUMNS, "fee", "subscription_type", "actual_Y")


def with_earlier_terms(terms: DataFrame) -> DataFrame:
    """Add ``earlier_terms``: how many of ``terms`` the user started before this one; null starts come last."""
    by_start = Window.partitionBy("user_id").orderBy(F.col("start_date").asc_nulls_last())
    return terms.withColumn("earlier_terms", (F.rank().over(by_start) - 1).cast("bigint"))


def in_start_window(terms: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Terms with ``lo <= start_date <= hi``; a null start is out."""
    return terms.where(F.col("start_date").between(lo, hi))


def training_cohort(labels: DataFrame, lo: Column, hi: Column, profile: TrainingProfile = TRAINING) -> DataFrame:
    """Labelled terms that started in the window, paused terms left out."""
    return drop_paused(in_start_window(labels, lo, hi), profile.max_term_days)


def label_distribution(labels: DataFrame, lo: Column, hi: Column) -> DataFrame:
    """Terms per label in the start window (before the paused-term filter), largest first."""
    return (
        in_start_window(labels, lo, hi)
        .groupBy("actual_Y")
        .agg(F.count("*").alias("subscriptions"))
        .orderBy(F.col("subscriptions").desc(), F.col("actual_Y"))
    )


def renewals_by_plan(cohort: DataFrame) -> DataFrame:
    """Renewed and cancelled cohort terms per plan."""
    renewed = F.count_if(F.col("actual_Y") == "renew")
    cancelled = F.count_if(F.col("actual_Y") == "cancel")
    return cohort.groupBy("subscription_id").agg(
        F.max("fee").alias("fee"),
        renewed.alias("renewed"),
        cancelled.alias("cancelled"),
        (cancelled / (renewed + cancelled)).alias("cancel_rate"),
    )


# Scoring profile ---------------------------------------------------------------------------


def typed_paid_terms(user_subscriptions: DataFrame) -> DataFrame:
    """Paid terms of any plan, typed new or renew over all of a user's paid terms."""
    return with_subscription_type(paid_terms(user_subscriptions))


def active_subscriptions(
    typed_terms: DataFrame,
    subscriptions: DataFrame,
    as_of: Column,
    profile: ScoringProfile = SCORING,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Paid terms of the scored plans still running on or after ``as_of``, with fee and type.

    ``typed_terms`` comes from :func:`typed_paid_terms`; the type looks at every
    paid term of the user, of any plan, before this date filter.
    """
    active = typed_terms.where(F.col("end_date") >= as_of)
    active = attach_plan_fee(active, subscriptions).where(F.col("subscription_id").isin(*profile.plans))
    return active.select(*keys, *TERM_COLUMNS, "fee", "subscription_type")


def scoring_labels(
    active: DataFrame, now: Column, profile: ScoringProfile = SCORING, keys: Sequence[str] = ()
) -> DataFrame:
    """Label active terms by the scoring rules.

    On the active rows only: mark lapse and the next cancellation, then drop
    quick cancellations, label with the short grace period, drop lapsed terms
    and finally drop paused terms.
    """
    terms = with_lapse(active, now, profile.lapse_days, keys)
    terms = with_next_cancellation(terms, keys)
    quick = F.abs(micros_between("start_date", "cancelled_at")) < F.lit(profile.quick_cancel_hours * HOUR_US)
    terms = terms.where(~F.coalesce(quick, F.lit(False)))
    terms = label_outcome(terms, profile.grace_days)
    terms = drop_paused(terms, profile.max_term_days)
    return terms.select(
        *keys, "user_subscription_id", "user_id", "start_date", "end_date", "cancelled_at", "fee",
        "subscription_type", "actual_Y",
    )


def quick_cancellations(user_subscriptions: DataFrame, hours: int = SCORING.quick_cancel_hours) -> DataFrame:
    """Paid terms cancelled less than ``hours`` from their start, either way, with the gap in hours."""
    terms = paid_terms(user_subscriptions)
    gap = micros_between("start_date", "cancelled_at")
    return terms.where(F.abs(gap) < F.lit(hours * HOUR_US)).select(
        "user_subscription_id", "user_id", "subscription_id", "start_date", "cancelled_at",
        hours_between("start_date", "cancelled_at").alias("hours_to_cancel"),
        (gap < 0).alias("before_start"),
    )
