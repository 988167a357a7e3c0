"""Runnable jobs: each takes a Spark session and the folder holding the source tables.

Every job reads the seven source tables (as Parquet files named after the
tables) and returns a lazy DataFrame; jobs that fit, save or archive write
into the session's workspace (see :mod:`renewcast.workspace`).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.functions.time import ts
from renewcast.operators import analytics as an
from renewcast.operators import delays
from renewcast.operators import features as feat
from renewcast.operators import lifecycle as life
from renewcast.operators import membership
from renewcast.operators import model as mdl
from renewcast.operators import orders as ords
from renewcast.operators import quality
from renewcast.operators import sampling as smp
from renewcast.schemas import MODEL_INPUTS
from renewcast.plans import archive, daily_run, early_warning, erasure, modeling, reasons, reporting, scoring, training, wide
from renewcast.sources import landing, sinks, versions
from renewcast.sources.tables import SourceTables, source_state
from renewcast.streaming import daily_counts, order_status, trouble
from renewcast.workspace import area, cut_lineage, fingerprint

log = logging.getLogger(__name__)

LO, HI, NOW = training.DEFAULT_LO, training.DEFAULT_HI, training.DEFAULT_NOW
AS_OF = scoring.DEFAULT_AS_OF
SEED = 7


def _tables(spark: SparkSession, source_dir: str) -> SourceTables:
    return SourceTables.load(spark, source_dir)


# Term lifecycle, training profile ------------------------------------------------------------


def eligible_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid, promotion-free terms of plans 2 and 6 with the plan fee: the terms the training profile models."""
    t = _tables(spark, source_dir)
    return life.eligible_subscriptions(t.user_subscriptions, t.subscriptions)


def subscription_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each eligible term typed 'new' (first term, or the next starts over two average months later) or 'renew'."""
    t = _tables(spark, source_dir)
    terms = life.with_subscription_type(life.eligible_subscriptions(t.user_subscriptions, t.subscriptions))
    return terms.select("user_subscription_id", "user_id", "start_date", "next_start", "subscription_type")


def lapsed_subscriptions(spark: SparkSession, source_dir: str, now: str = NOW) -> DataFrame:
    """Users' last uncancelled terms that ended more than 10 days before the run date; training leaves them out."""
    t = _tables(spark, source_dir)
    terms = life.with_lapse(life.eligible_subscriptions(t.user_subscriptions, t.subscriptions), ts(now), 10)
    return terms.where("lapsed").select("user_subscription_id", "user_id", "end_date", "days_since_end")


def next_cancellation(spark: SparkSession, source_dir: str) -> DataFrame:
    """When each eligible term's following term (by end date) was cancelled, and how many days after this term's end."""
    t = _tables(spark, source_dir)
    terms = life.with_next_cancellation(life.eligible_subscriptions(t.user_subscriptions, t.subscriptions))
    return terms.select("user_subscription_id", "end_date", "next_cancelled_at", "days_to_next_cancel")


def subscription_labels(spark: SparkSession, source_dir: str, now: str = NOW) -> DataFrame:
    """Eligible terms labelled 'cancel' or 'renew' by the training rules, lapsed terms removed."""
    t = _tables(spark, source_dir)
    return life.subscription_labels(t.user_subscriptions, t.subscriptions, ts(now))


def training_cohort(spark: SparkSession, source_dir: str, lo: str = LO, hi: str = HI, now: str = NOW) -> DataFrame:
    """Labelled terms that started in the cohort window, paused terms over 31 days left out."""
    return training.cohort(_tables(spark, source_dir), lo, hi, now)


def label_distribution(spark: SparkSession, source_dir: str, lo: str = LO, hi: str = HI, now: str = NOW) -> DataFrame:
    """Terms per label in the cohort window, largest first, as the training run logs it."""
    return life.label_distribution(subscription_labels(spark, source_dir, now), ts(lo), ts(hi))


def renewals_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Renewed and cancelled cohort terms per modelled plan, with the cancel rate."""
    return life.renewals_by_plan(training_cohort(spark, source_dir))


# Orders and features, training profile -------------------------------------------------------


def _cohort_orders(t: SourceTables, **children: DataFrame) -> DataFrame:
    terms = training.cohort(t)
    facts = ords.order_facts(**children) if children else None
    return training.cohort_orders(training.cohort_period(t), terms, facts)


def orders_in_term(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cohort's orders scheduled within their term, both ends included, with the term's fields."""
    t = _tables(spark, source_dir)
    return _cohort_orders(t).select(
        "order_id", "user_subscription_id", "schedule_on", "status", "user_id", "start_date", "end_date",
        "cancelled_at", "fee", "subscription_type", "actual_Y",
    )


def top_history_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order's outcome: its status event with the highest status code."""
    return ords.top_history_status(_tables(spark, source_dir).order_histories)


def last_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest in-term order of each cohort term, ties to the highest order id."""
    return ords.last_order(_cohort_orders(_tables(spark, source_dir)))


def _cohort_days(t: SourceTables, **children: DataFrame) -> DataFrame:
    return training.cohort_days(training.cohort_period(t), training.cohort(t), ords.order_facts(**children))


def _training_features(t: SourceTables, **children: DataFrame) -> DataFrame:
    return feat.training_features(feat.term_activity(_cohort_days(t, **children)))


def last_order_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Failure, punctuality, issue and rating of each cohort term's last order, and days from it to the term's end."""
    t = _tables(spark, source_dir)
    df = _training_features(t, order_histories=t.order_histories, order_issue=t.order_issue, meal_ratings=t.meal_ratings)
    return df.select(
        "user_subscription_id", "last_order_sub", "last_failed_order", "last_order_OTIF", "last_order_issue",
        "last_order_rating", "no_order_days", "remaining_days_sub",
    )


def net_saving(spark: SparkSession, source_dir: str) -> DataFrame:
    """Savings on each cohort term's delivered orders minus the plan fee."""
    t = _tables(spark, source_dir)
    df = _training_features(t, order_details=t.order_details)
    return df.where(F.col("saving_orders") > 0).select("user_subscription_id", "saving")


def daily_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort term and delivery time: cancelled, payment-declined and complained-about orders, weighted by detail rows."""
    t = _tables(spark, source_dir)
    return feat.daily_order_counts(_cohort_days(t, order_details=t.order_details, order_issue=t.order_issue))


TOTALS = (
    "user_subscription_id", "delivered_orders", "total_cancel", "payment_declined_orders", "total_order_issues",
    "order_cancel", "payment_fail", "issue_count",
)


def _totals(df: DataFrame) -> DataFrame:
    return df.select(*[F.col(c).cast("bigint").alias(c) for c in TOTALS])


def subscription_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cohort term: order counts, and days with a cancelled order, a declined payment or an issue."""
    t = _tables(spark, source_dir)
    return _totals(_training_features(t, order_details=t.order_details, order_issue=t.order_issue))


def average_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean meal rating of each cohort term, unrated terms given the mean of the term means."""
    t = _tables(spark, source_dir)
    df = _training_features(t, order_details=t.order_details, meal_ratings=t.meal_ratings)
    return df.select("user_subscription_id", "avg_rating")


def late_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each cohort term's order rows delivered more than 15 minutes off the promised time."""
    t = _tables(spark, source_dir)
    df = _training_features(
        t, order_details=t.order_details, meal_ratings=t.meal_ratings, order_histories=t.order_histories
    )
    return df.select("user_subscription_id", "otif_late")


def training_set(spark: SparkSession, source_dir: str, lo: str = LO, hi: str = HI, now: str = NOW) -> DataFrame:
    """Build the training table for the cohort window, write it to the workspace and return it read back.

    Each call writes a version of its own, so a table that an earlier, still
    lazy result reads is never replaced underneath it.
    """
    base = _training_folder(spark, source_dir, lo, hi, now)
    return sinks.read_table(spark, versions.publish(training.training_set(_tables(spark, source_dir), lo, hi, now), base))


def _training_folder(spark: SparkSession, source_dir: str, lo: str = LO, hi: str = HI, now: str = NOW) -> str:
    return area(spark, "training", fingerprint(source_dir, lo, hi, now, source_state(spark, source_dir)))


def _training_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table last built from the present source files, or a new one if they changed since."""
    path = versions.current_path(spark, _training_folder(spark, source_dir))
    return sinks.read_table(spark, path) if path else training_set(spark, source_dir)


def training_set_by_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """The training table in its wide form: one row per in-term order with the term's features repeated."""
    return wide.training_set_by_order(_tables(spark, source_dir))


def training_set_rolling(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training tables of the monthly start cohorts January to October 2021 in one job, written partitioned by month."""
    df = training.training_set_rolling(_tables(spark, source_dir))
    path = area(spark, "training_rolling", fingerprint(source_dir), uuid.uuid4().hex)
    sinks.write_table(df, path, partition_by=("cohort_month",))
    out = sinks.read_table(spark, path)
    return out.select("cohort_month", *training.TRAINING_COLUMNS)


def feature_profile_by_label(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean training features of cancelled versus renewed terms."""
    return an.feature_profile_by_label(_training_table(spark, source_dir))


# Term lifecycle and features, scoring profile -------------------------------------------------


def active_subscriptions(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Paid plan-2 terms running on or after the scoring date, typed over all of the user's paid terms."""
    t = _tables(spark, source_dir)
    active = life.active_subscriptions(life.typed_paid_terms(t.user_subscriptions), t.subscriptions, ts(as_of))
    return active.drop("subscription_id")


def scoring_labels(spark: SparkSession, source_dir: str, as_of: str = AS_OF, now: str | None = None) -> DataFrame:
    """Active plan-2 terms labelled by the scoring rules (quick cancels out, 5-day grace, lapsed and paused terms dropped)."""
    return scoring.scored_terms(_tables(spark, source_dir), as_of, now)


def quick_cancellations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid terms cancelled less than 96 hours from their start, either way, with the gap in hours."""
    return life.quick_cancellations(_tables(spark, source_dir).user_subscriptions)


def _dated_orders(t: SourceTables, as_of: str = AS_OF) -> DataFrame:
    orders = ords.order_rows(scoring.scoring_period(t, as_of, as_of).meal_orders)
    return ords.orders_to_date(scoring.scored_terms(t, as_of), orders, ts(as_of))


def _dated_activity(t: SourceTables, as_of: str = AS_OF, **children: DataFrame) -> DataFrame:
    terms, recent = scoring.scored_terms(t, as_of), scoring.scoring_period(t, as_of, as_of)
    return scoring.scoring_activity(terms, recent, ts(as_of), facts=ords.order_facts(**children))


def orders_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders of each scored term from its start up to the scoring date."""
    return _dated_orders(_tables(spark, source_dir)).select(
        "order_id", "user_subscription_id", "schedule_on", "status", "user_id", "start_date", "end_date",
        "cancelled_at", "fee", "subscription_type", "actual_Y",
    )


def _scoring_features(t: SourceTables, **children: DataFrame) -> DataFrame:
    return feat.scoring_features(_dated_activity(t, **children), ts(AS_OF), meal_ratings=t.meal_ratings)


def last_order_features_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last-order features of each scored term as of the scoring date, one row per distinct issue flag and rating."""
    t = _tables(spark, source_dir)
    df = _scoring_features(t, order_histories=t.order_histories, order_issue=t.order_issue, meal_ratings=t.meal_ratings)
    return df.select(
        "user_subscription_id", "last_failed_order", "last_order_OTIF", "last_order_issue", "last_order_rating",
        "no_order_days", "remaining_days_sub",
    )


def net_saving_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Savings to date on each scored term's delivered orders that have detail rows, minus the plan fee."""
    t = _tables(spark, source_dir)
    df = feat.finish_features(_dated_activity(t, order_details=t.order_details))
    return df.where(F.col("saving_orders") > 0).select("user_subscription_id", "saving")


def subscription_totals_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per scored term: order counts to date and days with a cancel, a declined payment or an issue, each order once."""
    t = _tables(spark, source_dir)
    return _totals(_dated_activity(t, order_issue=t.order_issue))


def average_rating_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean meal rating of each scored term's orders to date, unrated terms given the batch mean."""
    t = _tables(spark, source_dir)
    df = feat.finish_features(_dated_activity(t, meal_ratings=t.meal_ratings))
    return df.select("user_subscription_id", "avg_rating")


def late_rate_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each scored term's orders to date delivered more than 15 minutes off the promised time."""
    t = _tables(spark, source_dir)
    df = feat.finish_features(_dated_activity(t, order_histories=t.order_histories))
    return df.select("user_subscription_id", "otif_late")


def scoring_set(spark: SparkSession, source_dir: str, as_of: str = AS_OF, now: str | None = None) -> DataFrame:
    """Rounded features of the active plan-2 terms as of a date, with their outcome so far."""
    return scoring.scoring_set(_tables(spark, source_dir), as_of, now)


def scoring_set_backfill(
    spark: SparkSession, source_dir: str, first: str = "2021-06-01", last: str = "2021-06-30"
) -> DataFrame:
    """Scoring sets for every day of a date range in one job, each day keyed by as_of."""
    return scoring.scoring_set_backfill(_tables(spark, source_dir), first, last)


def renewal_watchlist(spark: SparkSession, source_dir: str, as_of: str = AS_OF, now: str | None = None) -> DataFrame:
    """Scored terms with 5 to 15 days left and their outcome so far, once each: the report without model columns."""
    return reporting.renewal_watchlist(scoring_set(spark, source_dir, as_of, now), as_of, now)


def label_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Terms per pair of (label when scored on 2021-06-15, final training label or 'absent')."""
    return an.label_backtest(scoring_labels(spark, source_dir), subscription_labels(spark, source_dir))


def approx_no_order_days_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of days since the last order in the scoring batch, per label."""
    return an.approx_no_order_days_quantiles(scoring_set(spark, source_dir))


def classification_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Metrics of a fixed rule (cancel when any order was cancelled or the last one failed)."""
    rows = scoring_set(spark, source_dir).withColumn(
        "predicted_Y",
        F.when((F.col("total_cancel") > 0) | F.col("last_failed_order"), "cancel").otherwise("renew"),
    )
    return mdl.classification_metrics(rows)


# Monitoring ----------------------------------------------------------------------------------


def churn_by_start_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancelled and renewed labelled terms per plan and month of start."""
    return an.churn_by_start_month(subscription_labels(spark, source_dir))


def churn_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancel rate of fresh starts versus renewals per plan and start month."""
    return an.churn_by_type(subscription_labels(spark, source_dir))


def scoring_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily means of the model inputs over the June 2021 scoring backfill, to watch drift between fits."""
    return an.input_drift(scoring_set_backfill(spark, source_dir), MODEL_INPUTS)


def user_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user: paid terms, first start, last end, cancellations, distinct plans and fresh starts."""
    return an.user_tenure(_tables(spark, source_dir).user_subscriptions)


def retention_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of each first-paid-month cohort still holding a paid term every 30 days, up to a year."""
    return an.retention_curve(_tables(spark, source_dir).user_subscriptions)


def retention_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """The retention curve split by the plan of each user's first paid term."""
    return an.retention_curve(_tables(spark, source_dir).user_subscriptions, by_first_plan=True)


def daily_otif(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders per delivery date and the share more than 15 minutes off the promised time."""
    t = _tables(spark, source_dir)
    return an.daily_otif(t.meal_orders, ords.top_history_status(t.order_histories))


def issue_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per issue code and delivery month, and their share of the month's orders."""
    t = _tables(spark, source_dir)
    return an.issue_breakdown(t.meal_orders, t.order_issue)


def meal_rating_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per meal: valid ratings, their mean, skipped ratings and distinct orders."""
    return an.meal_rating_summary(_tables(spark, source_dir).meal_ratings)


def approx_cohort_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact paid terms and approximate distinct users per plan and start month."""
    return an.approx_cohort_users(_tables(spark, source_dir).user_subscriptions)


def renewal_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from a paid term's end to the user's next start, per plan, with how many pairs count as fresh starts."""
    return an.renewal_gaps(_tables(spark, source_dir).user_subscriptions)


def status_mix_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per status and delivery month, distinct terms, and the status's share of the month."""
    return an.status_mix_by_month(_tables(spark, source_dir).meal_orders)


def input_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table and check: exact duplicates, orphan references and impossible dates that the jobs drop or repeat."""
    return quality.input_quality_report(_tables(spark, source_dir))


def order_status_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per delivery month and step from one status to the next: orders, and mean, median and 90th percentile minutes."""
    t = _tables(spark, source_dir)
    return delays.order_status_steps(t.meal_orders, t.order_histories)


def issue_to_cancel_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per issue code of first complaints: how many were followed by a cancellation, and after how many days."""
    t = _tables(spark, source_dir)
    return delays.issue_to_cancel_lag(t.order_issue, t.meal_orders, t.user_subscriptions)


def memberships(spark: SparkSession, source_dir: str, now: str = NOW) -> DataFrame:
    """Each user's unbroken memberships: span, terms, fees and how they ended."""
    t = _tables(spark, source_dir)
    return membership.memberships(t.user_subscriptions, t.subscriptions, now)


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly customers and revenue, split into new, returning, continuing and lost customers."""
    t = _tables(spark, source_dir)
    return membership.revenue_bridge(membership.customer_months(t.user_subscriptions, t.subscriptions))


def customer_lifetime_value(spark: SparkSession, source_dir: str, now: str = NOW) -> DataFrame:
    """What each customer has paid, and is likely to pay over the next year."""
    t = _tables(spark, source_dir)
    return membership.customer_lifetime_value(t.user_subscriptions, t.subscriptions, now)


# Early warnings ------------------------------------------------------------------------------


def early_warning_set(spark: SparkSession, source_dir: str) -> DataFrame:
    """Features of each training term as known 10 days before its end, with its outcome."""
    return early_warning.early_warning_set(_tables(spark, source_dir))


def early_warning_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month by month, a model fitted on settled terms and tested on the next: cancellations per tenth of the ranking."""
    path = area(spark, "early_warning", fingerprint(source_dir), uuid.uuid4().hex)
    sinks.write_table(early_warning_set(spark, source_dir), path)
    return early_warning.backtest(sinks.read_table(spark, path))


def avoidable_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cancellations that late, cancelled, declined or complained-about orders add over comparable terms without them."""
    return early_warning.avoidable_churn(early_warning_set(spark, source_dir))


def warning_lead_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each plan-2 term cancelled in spring 2021, the days between its first listing and its cancellation."""
    return early_warning.warning_lead_time(_tables(spark, source_dir))


# Model ---------------------------------------------------------------------------------------


def _run_dir(spark: SparkSession, source_dir: str) -> str:
    return area(spark, "runs", fingerprint(source_dir, LO, HI, NOW, SEED))


def _fit(spark: SparkSession, source_dir: str) -> str:
    """Read the written training table, fit on its train split, save model, split and metrics.

    Each fit is a new version of the run folder; returns the version's folder.
    """
    fitted = modeling.train_and_evaluate(_training_table(spark, source_dir), SEED)
    version, folder = versions.new_folder(_run_dir(spark, source_dir))
    mdl.save_model(fitted.model, folder + "/model")
    sinks.write_table(fitted.metrics, folder + "/metrics")
    sinks.write_table(fitted.split, folder + "/split")
    versions.record(spark, _run_dir(spark, source_dir), [version])
    return folder


def _fitted_folder(spark: SparkSession, source_dir: str) -> str:
    """The latest fit saved by :func:`train_and_evaluate` for these tables, fitting one if there is none."""
    return versions.current_path(spark, _run_dir(spark, source_dir)) or _fit(spark, source_dir)


def _saved_model(spark: SparkSession, source_dir: str) -> PipelineModel:
    return mdl.load_model(_fitted_folder(spark, source_dir) + "/model")


def model_input(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deduplicated 11 model inputs and label of the training table, type coded alphabetically."""
    tr = _training_table(spark, source_dir)
    return smp.as_model_input(smp.model_frame(tr, smp.fit_type_coding(tr)))


def balanced_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model input with the larger class cut, without replacement, to the size of the smaller."""
    tr = _training_table(spark, source_dir)
    return smp.as_model_input(smp.balanced_sample(smp.model_frame(tr, smp.fit_type_coding(tr)), SEED))


def split_train_test(spark: SparkSession, source_dir: str) -> DataFrame:
    """The balanced sample split exactly 80/20 into train and test rows, seed 7, not stratified."""
    split, _ = modeling.prepare_split(_training_table(spark, source_dir), SEED)
    return split.select("user_subscription_id", "split", "actual_Y")


def train_and_evaluate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the classifier on the train split, save it with its codings, and return the metrics per split and class."""
    metrics = sinks.read_table(spark, _fit(spark, source_dir) + "/metrics")
    modeling.log_metrics(metrics, "fit")
    return metrics


def fit_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit on the train rows of the current tables; returns the model's predictions and class probabilities on them."""
    folder = _fit(spark, source_dir)
    train = sinks.read_table(spark, folder + "/split").where(F.col("split") == "train")
    return mdl.score(mdl.load_model(folder + "/model"), train, keep=["user_subscription_id", "actual_Y"])


def model_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the test rows with the fitted model and with a copy loaded back from its folder."""
    fitted = modeling.train_and_evaluate(_training_table(spark, source_dir), SEED)
    path = area(spark, "round_trip", fingerprint(source_dir), uuid.uuid4().hex) + "/model"
    mdl.save_model(fitted.model, path)
    loaded = mdl.load_model(path)
    test = fitted.split.where(F.col("split") == "test")
    before = mdl.score(fitted.model, test, keep=["user_subscription_id"])
    after = mdl.score(loaded, test, keep=["user_subscription_id"])
    return before.select(
        "user_subscription_id", F.col("predicted_Y").alias("predicted_before"), F.col("cancel_prob").alias("cancel_prob_before")
    ).join(
        after.select(
            "user_subscription_id", F.col("predicted_Y").alias("predicted_after"), F.col("cancel_prob").alias("cancel_prob_after")
        ),
        "user_subscription_id",
    ).select("user_subscription_id", "predicted_before", "predicted_after", "cancel_prob_before", "cancel_prob_after")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Importance of each model input in a model fitted on the current tables, largest first."""
    rows = mdl.feature_importance(mdl.load_model(_fit(spark, source_dir) + "/model"))
    return spark.createDataFrame(rows, "feature string, importance double").orderBy(F.col("importance").desc())


def score_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every scoring row scored by the saved model: predicted outcome and class probabilities."""
    model = _saved_model(spark, source_dir)
    scored = reporting.score_subscriptions(model, scoring_set(spark, source_dir))
    return scored.select(
        "user_subscription_id", "last_order_issue", "last_order_rating", "actual_Y", "predicted_Y", "cancel_prob", "renew_prob"
    )


def scoring_batch_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the saved model on the whole scoring batch."""
    return mdl.classification_metrics(score_subscriptions(spark, source_dir))


def risk_report(spark: SparkSession, source_dir: str, as_of: str = AS_OF, now: str | None = None) -> DataFrame:
    """The renewal-risk report: scored terms with 5 to 15 days left and their probabilities; also written as CSV."""
    model = _saved_model(spark, source_dir)
    report = reporting.risk_report(model, scoring_set(spark, source_dir, as_of, now), as_of, now)
    versions.publish(report, area(spark, "reports", fingerprint(source_dir, as_of, now)), "csv")
    return report


def risk_reasons(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """For each term in the report, how much each model input adds to its predicted risk, largest first."""
    model = _saved_model(spark, source_dir)
    renewed = model_input(spark, source_dir).where(F.col("actual_Y") == "renew")
    numbers = renewed.select(*[F.col(c).cast("double").alias(c) for c in MODEL_INPUTS])
    return reasons.risk_reasons(model, scoring_set(spark, source_dir, as_of), numbers, as_of)


def at_risk_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """The risk report summarised by days left: rows, in progress, cancelled, predicted cancels, mean probability."""
    model = _saved_model(spark, source_dir)
    return reporting.at_risk_summary(reporting.risk_report(model, scoring_set(spark, source_dir), AS_OF))


# Landing, archiving and the daily chain ------------------------------------------------------


def export_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the seven tables as CSV (replacing any earlier landing) and report what was landed."""
    folder = area(spark, "landing", fingerprint(source_dir))
    landing.export_tables(_tables(spark, source_dir), folder)
    return cut_lineage(landing.landing_summary(spark, folder))


def erase_inactive_users(spark: SparkSession, source_dir: str, now: str = NOW) -> DataFrame:
    """Write the seven tables without users gone for over a year; returns rows before, erased and kept per table."""
    folder = area(spark, "retained", fingerprint(source_dir))
    return erasure.erase_inactive_users(spark, _tables(spark, source_dir), folder, now)


RUNS = (("scheduled__2021-06-14T15:00:00", "2021-06-14"), ("scheduled__2021-06-15T15:00:00", "2021-06-15"))


def run_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive the watch list of two runs, then the first again; returns the archive read back."""
    path = area(spark, "snapshots", fingerprint(source_dir))
    t = _tables(spark, source_dir)
    for run_id, day in (*RUNS, RUNS[0]):
        rows = reporting.renewal_watchlist(scoring.scoring_set(t, day, day), day, day)
        archive.archive_run(rows, path, "UAE", run_id)
    return cut_lineage(archive.read_archive(spark, path).select(*reporting.WATCHLIST_COLUMNS, "region", "run_id"))


def daily_retention_run(
    spark: SparkSession, source_dir: str, run_id: str = "scheduled__2022-01-01T15:00:00", run_date: str = NOW
) -> DataFrame:
    """Run the daily chain for the run date on these tables and return the run's report rows."""
    archive_dir = area(spark, "archive", fingerprint(source_dir))
    return cut_lineage(daily_run.daily_retention_run(spark, _tables(spark, source_dir), archive_dir, run_id, run_date))


# Streams -------------------------------------------------------------------------------------


def _stream_source(source_dir: str, table: str) -> str:
    # A glob matching exactly the table's file (or folder) lets the file stream source read it.
    return f"{source_dir.rstrip('/')}/{table}.parque[t]"


def order_status_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the status stream over the history table until caught up; return the current result table."""
    work = area(spark, "streams", "top_status", fingerprint(source_dir))
    order_status.start(spark, _stream_source(source_dir, "order_histories"), work + "/result", work + "/checkpoint").awaitTermination()
    return order_status.current(spark, work + "/result")


def daily_order_counts_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the daily-counts stream over the order table until caught up; return the current counts."""
    work = area(spark, "streams", "counts_by_day", fingerprint(source_dir))
    daily_counts.start(spark, _stream_source(source_dir, "meal_orders"), work + "/result", work + "/checkpoint").awaitTermination()
    return daily_counts.current(spark, work + "/result")


def trouble_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the trouble stream over status events and complaints until caught up; return the terms with four troubled orders in a week."""
    work = area(spark, "streams", "trouble", fingerprint(source_dir))
    t = _tables(spark, source_dir)
    histories, issues = (_stream_source(source_dir, name) for name in ("order_histories", "order_issue"))
    trouble.start(spark, histories, issues, t.meal_orders, t.user_subscriptions, work + "/result", work + "/checkpoint").awaitTermination()
    return trouble.current(spark, work + "/result")
