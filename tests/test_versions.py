"""Versioned tables replace what readers see without removing earlier writes."""

from __future__ import annotations

import os

import pytest

from renewcast.sources import versions
from renewcast.sources.merge import merge_by_id


def test_latest_version_wins_and_earlier_ones_stay(spark, scratch):
    base = scratch + "/t"
    assert versions.current_path(spark, base) is None
    first = versions.publish(spark.range(3), base)
    second = versions.publish(spark.range(5), base)
    assert versions.current_path(spark, base) == second
    assert versions.read_current(spark, base).count() == 5
    assert os.path.isdir(first.removeprefix("file:")) and os.path.isdir(second.removeprefix("file:"))


def test_reading_a_table_that_was_never_written_fails(spark, scratch):
    with pytest.raises(FileNotFoundError):
        versions.read_current(spark, scratch + "/missing")


def test_keyed_versions_are_independent(spark, scratch):
    base = scratch + "/k"
    versions.publish_keyed(spark.range(2), base, {"region": "UAE", "run_id": "a"})
    versions.publish_keyed(spark.range(4), base, {"region": "UAE", "run_id": "b"})
    versions.publish_keyed(spark.range(1), base, {"region": "UAE", "run_id": "a"})
    got = {r["run_id"]: r["count"] for r in versions.read_keyed(spark, base, ("region", "run_id")).groupBy("run_id").count().collect()}
    assert got == {"a": 1, "b": 4}


def test_keys_that_look_like_numbers_stay_text(spark, scratch):
    base = scratch + "/n"
    versions.publish_keyed(spark.range(3), base, {"region": "UAE", "run_id": "007"})
    versions.publish_keyed(spark.range(2), base, {"region": "UAE", "run_id": "7"})
    got = {r["run_id"]: r["count"] for r in versions.read_keyed(spark, base, ("region", "run_id")).groupBy("run_id").count().collect()}
    assert got == {"007": 3, "7": 2}


def test_a_change_without_a_version_is_merged(spark):
    base = spark.createDataFrame([(1, "old", 1)], "id long, v string, updated_at int")
    changes = spark.createDataFrame([(1, "new", None), (2, "undated", None), (2, "dated", 5)], base.schema)
    assert {tuple(r) for r in merge_by_id(base, changes).collect()} == {(1, "new", None), (2, "dated", 5)}
