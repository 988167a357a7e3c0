"""Scoring a date with the saved model and the renewal-risk report."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.time import date_label, ts
from renewcast.operators import model as mdl
from renewcast.plans.modeling import log_metrics
from renewcast.profiles import SCORING, ScoringProfile
from renewcast.workspace import cut_lineage

REPORT_COLUMNS = (
    "user_subscription_id", "remaining_days_sub", "date", "cancelled_at", "actual_Y",
    "predicted_Y", "cancel_prob", "renew_prob",
)
WATCHLIST_COLUMNS = REPORT_COLUMNS[:5]


def _lit(value: str | Column | _dt.date) -> Column:
    return ts(value) if isinstance(value, (str, _dt.date)) else value


def score_subscriptions(model: PipelineModel, scoring: DataFrame) -> DataFrame:
    """Every scoring row scored from its 11 inputs, duplicated terms included."""
    keep = ["user_subscription_id", "last_order_issue", "last_order_rating", "remaining_days_sub", "cancelled_at", "actual_Y"]
    return mdl.score(model, scoring, keep=keep)


def within_horizon(df: DataFrame, as_of: str | Column, now: str | Column, profile: ScoringProfile = SCORING) -> DataFrame:
    """Rows with 5 to 15 days left; a renewal not yet due as of ``now`` becomes 'InProgress'; adds ``date``."""
    lo, hi = profile.horizon_days
    as_of_c, now_c = _lit(as_of), _lit(now)
    due = F.timestamp_add("DAY", F.col("remaining_days_sub"), as_of_c)
    label = F.when((F.col("actual_Y") == "renew") & (now_c < due), F.lit("InProgress")).otherwise(F.col("actual_Y"))
    return (
        df.where(F.col("remaining_days_sub").between(lo, hi))
        .withColumn("actual_Y", label)
        .withColumn("date", date_label(as_of_c))
    )


def renewal_watchlist(scoring: DataFrame, as_of: str, now: str | None = None) -> DataFrame:
    """Terms with 5 to 15 days left and their outcome so far, once each; no model columns."""
    return within_horizon(scoring, as_of, now or as_of).select(*WATCHLIST_COLUMNS).distinct()


def risk_report(model: PipelineModel, scoring: DataFrame, as_of: str, now: str | None = None) -> DataFrame:
    """Score the whole batch once, log its metrics, then list terms with 5 to 15 days left."""
    scored = cut_lineage(score_subscriptions(model, scoring))
    log_metrics(mdl.classification_metrics(scored), f"scoring batch {as_of}")
    return within_horizon(scored, as_of, now or as_of).select(*REPORT_COLUMNS)


def at_risk_summary(report: DataFrame) -> DataFrame:
    """Report rows per days left: how many, how many in progress or cancelled, predicted cancels, mean probability."""
    return report.groupBy("remaining_days_sub").agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("actual_Y") == "InProgress").alias("in_progress"),
        F.count_if(F.col("actual_Y") == "cancel").alias("cancelled"),
        F.count_if(F.col("predicted_Y") == "cancel").alias("predicted_cancel"),
        F.avg("cancel_prob").alias("mean_cancel_prob"),
    )
