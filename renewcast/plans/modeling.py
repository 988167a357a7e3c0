"""Fitting and evaluating the churn classifier from a training table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewcast.operators import model as mdl
from renewcast.operators import sampling as smp
from renewcast.workspace import cut_lineage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FittedRun:
    model: PipelineModel
    split: DataFrame  # model rows with their 'train' / 'test' split, lineage cut
    metrics: DataFrame  # one row per split and positive class


def prepare_split(training: DataFrame, seed: int = 7) -> tuple[DataFrame, object]:
    """Deduplicate, balance and split the training table; returns the split rows and the type coding."""
    coding = smp.fit_type_coding(training)
    frame = smp.model_frame(training, coding)
    sample = smp.balanced_sample(frame, seed)
    return smp.split_train_test(sample, seed), coding


def evaluate(model: PipelineModel, split: DataFrame) -> DataFrame:
    """Metrics of ``model`` on each split, each class in turn as positive."""
    scored = mdl.score(model, split, keep=[smp.ID, smp.LABEL, "split"])
    parts = [
        mdl.classification_metrics(scored.where(F.col("split") == name)).withColumn("split", F.lit(name))
        for name in ("train", "test")
    ]
    out = parts[0].unionByName(parts[1])
    return out.select("split", "positive_label", "accuracy", "precision", "recall", "f1")


def train_and_evaluate(training: DataFrame, seed: int = 7, **gbt_params: object) -> FittedRun:
    """Fit boosted trees on the train split of the balanced, deduplicated training table."""
    split, coding = prepare_split(training, seed)
    split = cut_lineage(split)
    model = mdl.fit_classifier(split.where(F.col("split") == "train"), coding, seed, **gbt_params)
    metrics = evaluate(model, split)
    return FittedRun(model, split, metrics)


def log_metrics(metrics: DataFrame, title: str) -> list[dict]:
    """Log a (small) metrics table and return its rows."""
    rows = [r.asDict() for r in metrics.collect()]
    for r in rows:
        log.info("%s %s", title, r)
    return rows
