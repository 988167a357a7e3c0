"""Archiving run outputs under region and run id.

All runs share one table laid out by ``region`` and ``run_id``. Each write
of a run is a new version of that run only (see
:mod:`renewcast.sources.versions`), so rerunning a run id replaces that run
for every reader and leaves the other runs as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from renewcast.sources.versions import publish_keyed, read_keyed

PARTITIONS = ("region", "run_id")


def run_key(run_id: str) -> str:
    """A run id safe for a folder name: ``:`` becomes ``.``."""
    return run_id.replace(":", ".")


def archive_run(df: DataFrame, path: str, region: str, run_id: str) -> None:
    publish_keyed(df, path, {"region": region, "run_id": run_key(run_id)})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every run's current rows, with ``region`` and ``run_id`` columns."""
    return read_keyed(spark, path, PARTITIONS)
