"""Round trips of the landing, CSV reading, upsert and run archive."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import frame
from renewcast.plans import archive
from renewcast.sources import csv as csv_source
from renewcast.sources import landing, merge
from renewcast.sources.sinks import write_table
from renewcast.sources.tables import SourceTables
from renewcast.sources.versions import publish


def test_landing_reads_back_equal_values(spark, data_root, scratch):
    tables = SourceTables.load(spark, f"{data_root}/odd")
    landing.export_tables(tables, scratch + "/raw")
    landing.export_tables(tables, scratch + "/raw")  # a second landing replaces the first
    back = landing.read_landed(spark, scratch + "/raw")
    for name, df in tables.as_dict().items():
        got = back.as_dict()[name]
        assert got.schema == df.schema, name
        assert got.exceptAll(df).count() == 0 and df.exceptAll(got).count() == 0, name


def test_landing_keeps_awkward_text(spark, scratch):
    # Made-up notes with quotes, separators, line breaks, padding and non-Latin text.
    notes = ['say "hi", then leave', "line one\nline two", "  padded  ", "", None, "تسليم سريع 🍱"]
    rows = [{"order_id": i, "user_delivery_time": "12:00 - 13:00", "total_saving": 0.25 * i, "delivery_note": n}
            for i, n in enumerate(notes)]
    df = frame(spark, "order_details", rows)
    write_table(df, scratch + "/details", "csv")
    back = csv_source.read_landed_csv(spark, scratch + "/details", "order_details")
    assert sorted(back.collect()) == sorted(df.collect())


def _write_text(spark, path, header, lines):
    spark.createDataFrame([(x,) for x in [header, *lines]], "value string").coalesce(1).write.mode("overwrite").text(path)


def test_csv_binds_by_header_and_accepts_trailing_zero(spark, scratch):
    # A made-up landed row: columns out of order, an extra column, integers written as 7.0.
    header = "user_id,extra,id,is_trial,promo_id,subscription_id,start_date,end_date,cancelled_at,created_at,updated_at"
    lines = ["7.0,x,1,0.0,,2.0,2021-01-01 00:00:00,2021-01-31 00:00:00.5,,2021-01-01 00:00:00,2021-01-01 00:00:00"]
    _write_text(spark, scratch + "/us", header, lines)
    r = csv_source.read_landed_csv(spark, scratch + "/us", "user_subscriptions").collect()[0]
    assert (r["id"], r["user_id"], r["is_trial"], r["promo_id"], r["subscription_id"]) == (1, 7, 0, None, 2)
    assert r["end_date"] == dt.datetime(2021, 1, 31, 0, 0, 0, 500000)
    assert r["cancelled_at"] is None


@pytest.mark.parametrize("bad", ["2.5,2021-01-01 00:00:00", "2.0,2021-13-01 00:00:00"])
def test_csv_rejects_malformed_values(spark, scratch, bad):
    # Deliberately corrupted, made-up fields: a fractional id and a 13th month.
    _write_text(spark, scratch + "/bad", "id,start_date", [bad])
    with pytest.raises(Exception):
        csv_source.read_landed_csv(spark, scratch + "/bad", "user_subscriptions", ("id", "start_date")).collect()


def test_merge_replaces_inserts_and_is_idempotent(spark, scratch):
    base = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "id long, v string, updated_at long")
    changes = spark.createDataFrame([(2, "B", 2), (3, "c", 2), (3, "C", 3)], "id long, v string, updated_at long")
    publish(base, scratch + "/t")
    once = sorted(merge.merge_into(spark, scratch + "/t", changes).collect())
    twice = sorted(merge.merge_into(spark, scratch + "/t", changes).collect())
    assert [tuple(r) for r in once] == [(1, "a", 1), (2, "B", 2), (3, "C", 3)]
    assert once == twice


def test_rerunning_a_run_replaces_only_that_run(spark, scratch):
    path = scratch + "/archive"
    first = spark.range(3).withColumn("value", F.lit(1))
    archive.archive_run(first, path, "UAE", "scheduled__2021-06-14T15:00:00")
    archive.archive_run(spark.range(2).withColumn("value", F.lit(2)), path, "UAE", "scheduled__2021-06-15T15:00:00")
    archive.archive_run(first, path, "UAE", "scheduled__2021-06-14T15:00:00")
    got = archive.read_archive(spark, path).groupBy("run_id").agg(F.count("*").alias("n")).collect()
    assert {r["run_id"]: r["n"] for r in got} == {"scheduled__2021-06-14T15.00.00": 3, "scheduled__2021-06-15T15.00.00": 2}
    # Rewriting a run publishes a new version of it; nothing of the first write is removed.
    assert len(spark.read.text(path + "/_versions").collect()) == 3
