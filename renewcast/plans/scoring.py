"""The scoring set: features of running plan terms as of a date.

Only orders are cut off at the scoring date; histories, issues, ratings and
cancellations logged later still count, so a back-dated run is not a
leak-free backtest. Several dates are scored in one job by carrying
``as_of`` as a batch key through every window and aggregation.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewcast.functions.numeric import round_half_even
from renewcast.functions.time import ts
from renewcast.operators import features as feat
from renewcast.operators import lifecycle as life
from renewcast.operators import orders as ords
from renewcast.plans.training import all_order_facts
from renewcast.profiles import SCORING, ScoringProfile
from renewcast.schemas import FEATURES
from renewcast.sources.tables import SourceTables

DEFAULT_AS_OF = "2021-06-15"

SCORING_COLUMNS = ("user_subscription_id", *FEATURES, "cancelled_at", "actual_Y")


def _lit(value: str | Column | _dt.date) -> Column:
    return ts(value) if isinstance(value, (str, _dt.date)) else value


def scored_terms(
    tables: SourceTables, as_of: str = DEFAULT_AS_OF, now: str | None = None, profile: ScoringProfile = SCORING
) -> DataFrame:
    """Active terms labelled by the scoring rules."""
    typed = life.typed_paid_terms(tables.user_subscriptions)
    active = life.active_subscriptions(typed, tables.subscriptions, _lit(as_of), profile)
    return life.scoring_labels(active, _lit(now or as_of), profile)


def dated_terms(tables: SourceTables, first: str, last: str, profile: ScoringProfile = SCORING) -> DataFrame:
    """Scored terms for every scoring date from ``first`` to ``last``, keyed by ``as_of``.

    A typed term is expanded only over the dates on which it is still running
    (``end_date >= as_of``), by generating those dates per term; no join with
    a date table is needed.
    """
    typed = life.typed_paid_terms(tables.user_subscriptions)
    lo, hi = F.lit(first).cast("date"), F.lit(last).cast("date")
    until = F.least(hi, F.to_date("end_date"))
    expanded = (
        typed.where(F.to_date("end_date") >= lo)
        .withColumn("as_of", F.explode(F.sequence(lo, until)))
        .withColumn("as_of", F.col("as_of").cast("timestamp_ntz"))
    )
    keys = ("as_of",)
    active = life.active_subscriptions(expanded, tables.subscriptions, F.col("as_of"), profile, keys)
    return life.scoring_labels(active, F.col("as_of"), profile, keys)


def scoring_period(
    tables: SourceTables, first: str | Column, last: str | Column, profile: ScoringProfile = SCORING
) -> SourceTables:
    """``tables`` with only the orders that terms scored from ``first`` to ``last`` can hold.

    A scored term still runs on its scoring date and lasts under ``max_term_days + 1`` days, so it
    has no earlier orders.
    """
    return tables.scheduled(_lit(first) - F.make_dt_interval(F.lit(profile.max_term_days + 1)), _lit(last))


def scoring_activity(
    terms: DataFrame, tables: SourceTables, as_of: Column, keys: tuple[str, ...] = (),
    profile: ScoringProfile = SCORING, facts: DataFrame | None = None,
) -> DataFrame:
    facts = all_order_facts(tables) if facts is None else facts
    days = feat.order_day_activity(
        ords.orders_with_facts(tables.meal_orders, facts), weighted=False, late_minutes=profile.late_minutes
    )
    return feat.term_activity(ords.orders_to_date(terms, days, as_of), keys)


def round_scoring(features: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Round ratings and saving to one decimal (ties to even), the late rate as a percentage; then distinct."""
    out = features.where(F.col("saving_orders") > 0).select(*keys, *SCORING_COLUMNS)
    out = out.withColumns(
        {
            "last_order_rating": round_half_even("last_order_rating"),
            "avg_rating": round_half_even("avg_rating"),
            "saving": round_half_even("saving"),
            "otif_late": round_half_even(F.col("otif_late") * 100),
        }
    )
    return out.distinct()


def scoring_set(
    tables: SourceTables, as_of: str = DEFAULT_AS_OF, now: str | None = None, profile: ScoringProfile = SCORING
) -> DataFrame:
    """Features of active plan terms as of ``as_of``, rounded, one row per distinct last-order pairing."""
    terms = scored_terms(tables, as_of, now, profile)
    facts = all_order_facts(tables)
    activity = scoring_activity(terms, scoring_period(tables, as_of, as_of, profile), _lit(as_of), profile=profile, facts=facts)
    return round_scoring(feat.scoring_features(activity, _lit(as_of), meal_ratings=tables.meal_ratings))


def scoring_set_backfill(
    tables: SourceTables, first: str = "2021-06-01", last: str = "2021-06-30", profile: ScoringProfile = SCORING
) -> DataFrame:
    """Scoring sets for every day from ``first`` to ``last`` in one job, with ``as_of = now`` each day."""
    keys = ("as_of",)
    terms = dated_terms(tables, first, last, profile)
    facts = all_order_facts(tables)
    activity = scoring_activity(terms, scoring_period(tables, first, last, profile), F.col("as_of"), keys, profile, facts)
    out = round_scoring(feat.scoring_features(activity, F.col("as_of"), keys, meal_ratings=tables.meal_ratings), keys)
    return out.withColumn("as_of", F.to_date("as_of"))
