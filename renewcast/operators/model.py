"""The churn classifier: fitting, persistence, scoring and metrics.

Boosted trees from MLlib (``GBTClassifier`` with its stock settings) are
fitted on the train split. The saved ``PipelineModel`` carries the fitted
type coding and label coding, so a later job scores with exactly the codes
used in fitting, and labels come out as 'cancel' / 'renew', never as codes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import IndexToString, SQLTransformer, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.operators.sampling import LABEL, TYPE_CODE
from renewcast.schemas import MODEL_INPUTS

CLASSES = ("cancel", "renew")
_BOOLEAN_INPUTS = ("last_failed_order", "last_order_OTIF", "last_order_issue")


def _feature_sql() -> str:
    cols = []
    for c in MODEL_INPUTS:
        src = TYPE_CODE if c == "subscription_type" else c
        expr = f"CAST({src} AS DOUBLE)"
        # Trees take no missing values; a batch with no ratings at all leaves avg_rating null.
        cols.append(f"COALESCE({expr}, 0.0) AS f_{c}")
    return "SELECT *, " + ", ".join(cols) + " FROM __THIS__"


def fit_classifier(
    train: DataFrame, type_coding: StringIndexerModel, seed: int = 7, **gbt_params: object
) -> PipelineModel:
    """Fit boosted trees on ``train`` (model rows with the type code) and return the full scoring model."""
    label_coding = StringIndexer(
        inputCol=LABEL, outputCol="label", stringOrderType="alphabetAsc", handleInvalid="keep"
    )
    inner = Pipeline(
        stages=[
            SQLTransformer(statement=_feature_sql()),
            VectorAssembler(inputCols=[f"f_{c}" for c in MODEL_INPUTS], outputCol="features"),
            label_coding,
            GBTClassifier(labelCol="label", featuresCol="features", seed=seed, **gbt_params),
        ]
    ).fit(train)
    labels = inner.stages[2].labels
    decode = IndexToString(inputCol="prediction", outputCol="predicted_Y", labels=labels)
    return PipelineModel(stages=[type_coding, *inner.stages, decode])


def label_index(model: PipelineModel) -> dict[str, int]:
    """Position of each class in the probability vector, from the fitted label coding."""
    coding = next(s for s in model.stages if isinstance(s, StringIndexerModel) and s.getOutputCol() == "label")
    return {name: i for i, name in enumerate(coding.labels)}


def score(model: PipelineModel, rows: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Score rows holding the 11 inputs (type as text); add predicted_Y, cancel_prob and renew_prob."""
    index = label_index(model)
    out = model.transform(rows.drop(TYPE_CODE))
    probs = vector_to_array("probability")
    return out.select(
        *keep,
        "predicted_Y",
        probs[index["cancel"]].alias("cancel_prob"),
        probs[index["renew"]].alias("renew_prob"),
    )


def feature_importance(model: PipelineModel) -> list[tuple[str, float]]:
    """The fitted trees' importance of each of the 11 inputs (they sum to 1)."""
    trees = next(s for s in model.stages if hasattr(s, "featureImportances"))
    weights = trees.featureImportances.toArray()
    return [(name, float(weights[i])) for i, name in enumerate(MODEL_INPUTS)]


def save_model(model: PipelineModel, path: str) -> None:
    """Save to a folder that does not exist yet."""
    model.write().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def classification_metrics(
    df: DataFrame, actual: str = LABEL, predicted: str = "predicted_Y", classes: Sequence[str] = CLASSES
) -> DataFrame:
    """Accuracy, precision, recall and F1 in percent, one row per positive class; 0/0 gives 0."""
    a, p = F.col(actual), F.col(predicted)
    aggs = [F.count("*").alias("rows"), F.count_if(a == p).alias("correct")]
    for i, c in enumerate(classes):
        aggs += [
            F.count_if((p == c) & (a == c)).alias(f"tp{i}"),
            F.count_if((p == c) & (a != c)).alias(f"fp{i}"),
            F.count_if((p != c) & (a == c)).alias(f"fn{i}"),
        ]
    counts = df.agg(*aggs)
    stacked = F.stack(
        F.lit(len(classes)),
        *[x for i, c in enumerate(classes) for x in (F.lit(c), F.col(f"tp{i}"), F.col(f"fp{i}"), F.col(f"fn{i}"))],
    ).alias("positive_label", "tp", "fp", "fn")
    rows = counts.select("rows", "correct", stacked)

    def pct(num: str, den: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(F.col(num).cast("double") * 100.0, den.cast("double")), F.lit(0.0))

    precision = pct("tp", F.col("tp") + F.col("fp"))
    recall = pct("tp", F.col("tp") + F.col("fn"))
    out = rows.select(
        "positive_label",
        "rows",
        pct("correct", F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.coalesce(
        F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")), F.lit(0.0)
    )
    return out.withColumn("f1", f1)
