"""Dates given on the command line reach the job."""

from __future__ import annotations

import pytest

from renewcast import jobs
from renewcast.__main__ import date_arguments, main


def test_job_runs_for_the_given_date(spark, data_root, scratch, monkeypatch):
    source, sizes = f"{data_root}/sf0.001", []
    # The session is shared with other tests, so its settings stay as they are.
    monkeypatch.setattr("renewcast.__main__.apply_defaults", lambda session, size: sizes.append(size))
    main(["job", "active_subscriptions", "--source", source, "--out", scratch + "/out", "--date", "2021-03-10"])
    got, want = spark.read.parquet(scratch + "/out"), jobs.active_subscriptions(spark, source, "2021-03-10")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
    assert sizes[0] > 0
    assert got.count() != jobs.active_subscriptions(spark, source).count()


def test_date_options_set_the_parameters_of_each_job():
    assert date_arguments(jobs.training_set, {"start_date": "2021-02-01", "end_date": "2021-03-01", "date": None}) == {
        "lo": "2021-02-01", "hi": "2021-03-01"}
    assert date_arguments(jobs.scoring_set_backfill, {"start_date": "2021-06-01"}) == {"first": "2021-06-01"}
    with pytest.raises(ValueError, match="takes no --date"):
        date_arguments(jobs.user_tenure, {"date": "2021-06-01"})
