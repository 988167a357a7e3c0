"""Why the model thinks a term is at risk."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewcast.operators import model as mdl
from renewcast.operators.ranking import percentile, value_counts
from renewcast.plans.reporting import within_horizon
from renewcast.schemas import MODEL_INPUTS

TYPES = ("new", "renew")  # by their codes


def as_numbers(rows: DataFrame, *keep: str) -> DataFrame:
    """The model inputs as numbers: true and 'renew' are 1, false and 'new' are 0."""
    coded = F.when(F.col("subscription_type") == TYPES[1], 1.0).when(F.col("subscription_type") == TYPES[0], 0.0)
    return rows.select(*keep, *[(coded if c == "subscription_type" else F.col(c).cast("double")).alias(c) for c in MODEL_INPUTS])


def typical_values(renewed: DataFrame) -> DataFrame:
    """Per model input the middle value of the given rows, the lower one of two: reason, typical."""
    named = F.array(*[F.struct(F.lit(c).alias("reason"), F.col(c).alias("value")) for c in MODEL_INPUTS])
    values = renewed.select(F.inline(named))
    return value_counts(values, ["reason"], "value", width=1).groupBy("reason").agg(percentile("value", 50).alias("typical"))


def risk_reasons(model: PipelineModel, scoring: DataFrame, renewed: DataFrame, as_of: str) -> DataFrame:
    """How much each input adds to the cancel probability of the terms in the report.

    ``renewed`` holds the inputs, as numbers, of terms that renewed. Each term is scored as it is, and once
    more per input with only that input at its typical value; the difference is the input's effect. Of a
    term's scoring rows, those that tell of an issue with the last order are used.
    """
    rows = as_numbers(within_horizon(scoring, as_of, as_of), "user_subscription_id")
    used = F.max(F.struct("last_order_issue", *[c for c in MODEL_INPUTS if c != "last_order_issue"]))
    terms = rows.groupBy("user_subscription_id").agg(used.alias("row")).select("user_subscription_id", "row.*")
    typical = {r["reason"]: r["typical"] for r in typical_values(renewed).collect()}  # one value per input
    given = {c: F.lit(typical.get(c)).cast("double") for c in MODEL_INPUTS}

    variants = terms.withColumn("reason", F.explode(F.array(F.lit(""), *[F.lit(c) for c in MODEL_INPUTS])))
    changed = {c: F.when(F.col("reason") == c, given[c]).otherwise(F.col(c)) for c in MODEL_INPUTS}
    changed["subscription_type"] = F.when(changed["subscription_type"] == 1, TYPES[1]).otherwise(TYPES[0])
    scored = mdl.score(model, variants.withColumns(changed), keep=["user_subscription_id", "reason"])

    without = scored.groupBy("user_subscription_id").agg(
        F.max(F.when(F.col("reason") == "", F.col("cancel_prob"))).alias("cancel_prob"),
        *[F.max(F.when(F.col("reason") == c, F.col("cancel_prob"))).alias(f"without_{c}") for c in MODEL_INPUTS],
    )
    reasons = F.array(*[
        F.struct(F.lit(c).alias("reason"), F.col(c).alias("value"), given[c].alias("typical"), (F.col("cancel_prob") - F.col(f"without_{c}")).alias("effect"))
        for c in MODEL_INPUTS
    ])
    listed = terms.join(without, "user_subscription_id").select("user_subscription_id", "cancel_prob", F.inline(reasons))
    place = F.row_number().over(Window.partitionBy("user_subscription_id").orderBy(F.desc("effect"), "reason"))
    return listed.select("user_subscription_id", "reason", place.alias("rank"), "value", "typical", "cancel_prob", "effect")
