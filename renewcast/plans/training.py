"""The training set: labelled features for a start-date cohort of terms.

One lazy plan from the seven source tables. Term sequencing shuffles the
(small) term table by user; per-order facts shuffle the child tables once by
order id; the orders then meet their terms and are aggregated per term.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.time import ts
from renewcast.operators import features as feat
from renewcast.operators import lifecycle as life
from renewcast.operators import orders as ords
from renewcast.profiles import TRAINING, TrainingProfile
from renewcast.schemas import FEATURES
from renewcast.sources.tables import SourceTables

DEFAULT_LO = "2021-01-01"
DEFAULT_HI = "2021-10-31"
DEFAULT_NOW = "2022-01-01"

TRAINING_COLUMNS = ("user_subscription_id", *FEATURES, "actual_Y")


def _lit(value: str | Column) -> Column:
    return ts(value) if isinstance(value, (str, _dt.date)) else value


def all_order_facts(tables: SourceTables) -> DataFrame:
    """Per-order facts from all four child tables."""
    return ords.order_facts(
        tables.order_details, tables.meal_ratings, tables.order_issue, tables.order_histories
    )


def cohort(
    tables: SourceTables, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI, now: str = DEFAULT_NOW,
    profile: TrainingProfile = TRAINING,
) -> DataFrame:
    labels = life.subscription_labels(tables.user_subscriptions, tables.subscriptions, _lit(now), profile)
    return life.training_cohort(labels, _lit(lo), _lit(hi), profile)


def cohort_period(
    tables: SourceTables, lo: str | Column = DEFAULT_LO, hi: str | Column = DEFAULT_HI, profile: TrainingProfile = TRAINING
) -> SourceTables:
    """``tables`` with only the orders that terms starting from ``lo`` to ``hi`` can hold.

    A cohort term lasts under ``max_term_days + 1`` days, so later orders belong to none.
    """
    return tables.scheduled(_lit(lo), _lit(hi) + F.make_dt_interval(F.lit(profile.max_term_days + 1)))


def cohort_orders(tables: SourceTables, cohort_terms: DataFrame, facts: DataFrame | None = None) -> DataFrame:
    """In-term orders of the cohort, each with its per-order facts."""
    orders = ords.order_rows(tables.meal_orders) if facts is None else ords.orders_with_facts(tables.meal_orders, facts)
    return ords.orders_in_term(cohort_terms, orders)


def cohort_days(
    tables: SourceTables, cohort_terms: DataFrame, facts: DataFrame, profile: TrainingProfile = TRAINING
) -> DataFrame:
    """Weighted per-(term, delivery time) order sums of the cohort's in-term orders.

    Orders are reduced per term and delivery time before they meet the cohort.
    """
    days = feat.order_day_activity(
        ords.orders_with_facts(tables.meal_orders, facts), weighted=True, late_minutes=profile.late_minutes
    )
    return ords.orders_in_term(cohort_terms, days)


def training_activity(
    tables: SourceTables, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI, now: str = DEFAULT_NOW,
    profile: TrainingProfile = TRAINING,
) -> DataFrame:
    terms = cohort(tables, lo, hi, now, profile)
    tables = cohort_period(tables, lo, hi, profile)
    return feat.term_activity(cohort_days(tables, terms, all_order_facts(tables), profile))


def assemble(features: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Keep terms with a delivered order (their saving is defined) and the output columns."""
    return features.where(F.col("saving_orders") > 0).select(*keys, *TRAINING_COLUMNS)


def training_set(
    tables: SourceTables, lo: str = DEFAULT_LO, hi: str = DEFAULT_HI, now: str = DEFAULT_NOW,
    profile: TrainingProfile = TRAINING,
) -> DataFrame:
    """One row per cohort term with its 17 unrounded features and its outcome."""
    activity = training_activity(tables, lo, hi, now, profile)
    return assemble(feat.training_features(activity))


def monthly_cohorts(labels: DataFrame, first_month: str, last_month: str, profile: TrainingProfile = TRAINING) -> DataFrame:
    """Assign each labelled term to the monthly window of its start, if any.

    A window runs from a month's first midnight to its last day's midnight,
    so a term starting after midnight on a month's last day is in none.
    """
    month = F.trunc(F.to_date("start_date"), "month")
    last_midnight = F.last_day(month).cast("timestamp_ntz")
    in_window = (F.col("start_date") <= last_midnight) & month.between(
        F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    )
    terms = labels.where(in_window).withColumn("cohort_month", month)
    return life.drop_paused(terms, profile.max_term_days)


def training_set_rolling(
    tables: SourceTables, first_month: str = "2021-01-01", last_month: str = "2021-10-01",
    now: str = DEFAULT_NOW, profile: TrainingProfile = TRAINING,
) -> DataFrame:
    """Training sets of consecutive monthly start cohorts in one job, keyed by ``cohort_month``.

    Each month's rows equal a separate :func:`training_set` run for that
    window; batch means are taken per month.
    """
    keys = ("cohort_month",)
    labels = life.subscription_labels(tables.user_subscriptions, tables.subscriptions, _lit(now), profile)
    terms = monthly_cohorts(labels, first_month, last_month, profile)
    tables = cohort_period(tables, first_month, F.last_day(F.lit(last_month).cast("date")).cast("timestamp_ntz"), profile)
    activity = feat.term_activity(cohort_days(tables, terms, all_order_facts(tables), profile), keys)
    return assemble(feat.training_features(activity, keys), keys)
