"""The daily chain: land, rebuild the training set, refit, score the run date, publish and archive.

Every attempt at a run writes all of its outputs (landed tables, training
table, model, metrics, report) into a fresh folder
``<archive>/region=<r>/run_id=<id>/attempt=<a>/`` and, only once all of them
are written, logs the attempt as complete. Readers take the run's latest
complete attempt, so a stopped run restarted with the same run id and date
ends with one complete set of outputs, never a mix of two attempts, and no
earlier attempt's files are removed. Scoring starts only after the model is
saved, and reads the model back from its folder. The landed CSV copy is an output
only: features come from the source tables, which Spark can read in parallel.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.operators import model as mdl
from renewcast.plans import modeling, reporting, scoring, training
from renewcast.plans.archive import run_key
from renewcast.sources import landing, sinks
from renewcast.sources.tables import SourceTables
from renewcast.sources.versions import LOG, new_version, record

log = logging.getLogger(__name__)

AREAS = ("raw", "training", "model", "metrics", "report_table", "report")


def attempt_folder(archive: str, region: str, run_id: str, attempt: str) -> str:
    return f"{archive.rstrip('/')}/region={region}/run_id={run_key(run_id)}/attempt={attempt}"


def latest_attempt(spark: SparkSession, archive: str, region: str, run_id: str) -> str | None:
    """Folder of the run's latest complete attempt, or None."""
    lines = spark.read.text(f"{archive.rstrip('/')}/{LOG}")
    parts = F.split("value", "\t")
    mine = lines.where((parts[0] == region) & (parts[1] == run_key(run_id)))
    latest = mine.agg(F.max(parts[2])).collect()[0][0]
    return attempt_folder(archive, region, run_id, latest) if latest else None


def daily_retention_run(
    spark: SparkSession,
    tables: SourceTables,
    archive: str,
    run_id: str,
    run_date: str = "2022-01-01",
    region: str = "UAE",
    lo: str = training.DEFAULT_LO,
    hi: str = training.DEFAULT_HI,
    seed: int = 7,
) -> DataFrame:
    """Run the whole chain for ``run_date`` and return this run's report rows."""
    attempt = new_version()
    root = attempt_folder(archive, region, run_id, attempt)
    landing.export_tables(tables, root + "/raw")

    sinks.write_table(training.training_set(tables, lo, hi, run_date), root + "/training")
    fitted = modeling.train_and_evaluate(sinks.read_table(spark, root + "/training"), seed)
    mdl.save_model(fitted.model, root + "/model")
    sinks.write_table(fitted.metrics, root + "/metrics")
    modeling.log_metrics(fitted.metrics, f"run {run_id}")

    model = mdl.load_model(root + "/model")
    batch = scoring.scoring_set(tables, run_date, run_date)
    report = reporting.risk_report(model, batch, run_date, run_date)
    sinks.write_table(report, root + "/report_table")
    sinks.write_csv_report(sinks.read_table(spark, root + "/report_table"), root + "/report")
    record(spark, archive.rstrip("/"), [region, run_key(run_id), attempt])
    return sinks.read_table(spark, root + "/report_table")
