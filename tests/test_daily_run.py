"""The daily chain leaves one complete set of outputs per run, whatever happened to earlier attempts."""

from __future__ import annotations

import os

import pytest

from renewcast.plans import daily_run
from renewcast.sources.tables import SourceTables

RUN = "scheduled__2021-06-15T15:00:00"


def test_readers_get_the_latest_complete_attempt(spark, data_root, scratch, monkeypatch):
    tables = SourceTables.load(spark, f"{data_root}/sf0.001")

    def run():
        rows = daily_run.daily_retention_run(spark, tables, scratch, RUN, "2021-06-15").count()
        return rows, daily_run.latest_attempt(spark, scratch, "UAE", RUN)

    rows, first = run()

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(daily_run.reporting, "risk_report", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            run()
    assert daily_run.latest_attempt(spark, scratch, "UAE", RUN) == first

    again, second = run()
    assert second != first and again == rows
    assert all(os.path.isdir(f"{second}/{area}") for area in daily_run.AREAS)
    assert spark.read.parquet(second + "/report_table").count() == rows
