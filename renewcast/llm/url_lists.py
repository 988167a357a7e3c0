"""Judging web captures by the URL lists that were in force when they were fetched.

List maintainers publish dated additions and removals of hosts. These become intervals in
which a host was listed, and each capture is joined to the intervals that hold its fetch time.
An entry covers its host and all hosts below it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Intervals and captures meet within slots of this many seconds, so a long history of one host does not meet all its captures.
SLOT_SECONDS = 30 * 86_400


def host_of(url: Column) -> Column:
    """The host of an absolute URL in small letters, without port or final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Turn ``entries`` (list_name, host, changed_at, listed) into (list_name, host, valid_from, valid_to).

    The last interval of a host that is still listed has no end. Of changes at the same time the
    removal counts. Entries with a null in any column are skipped.
    """
    changes = (entries.select("list_name", F.lower("host").alias("host"), "changed_at", "listed").na.drop()
               .groupBy("list_name", "host", "changed_at").agg(F.min("listed").alias("listed")))
    history = Window.partitionBy("list_name", "host").orderBy("changed_at")
    turns = changes.withColumn("before", F.lag("listed", 1, False).over(history)).filter("listed <> before")
    return (turns.withColumn("valid_to", F.lead("changed_at").over(history)).filter("listed")
            .select("list_name", "host", F.col("changed_at").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (url, fetched_at and any others) with ``lists``: the lists naming the host, or one above it, at that time.

    A capture without a host or time is on no list. Every row of ``captures`` stays.
    """
    rows = captures.drop("lists").withColumn("_host", host_of(F.col("url")))
    slot = lambda time: F.floor(F.unix_seconds(time) / SLOT_SECONDS)
    latest = rows.agg(F.max("fetched_at")).first()[0]
    spans = (listed_intervals(entries).filter(F.col("valid_from") <= F.lit(latest))
             .withColumn("slot", F.explode(F.sequence(slot(F.col("valid_from")), slot(F.least("valid_to", F.lit(latest)))))))
    labels = F.split("_host", r"\.")
    # Parents shorter than any listed host can't match. Without them, no domain such as com gathers most captures.
    shortest = entries.agg(F.min(F.size(F.split("host", r"\.")))).first()[0] or 1
    starts = F.filter(F.sequence(F.lit(1), F.size(labels)), lambda at: at <= F.size(labels) - shortest + 1)
    moments = (rows.select("_host", "fetched_at").na.drop().distinct()
               .withColumn("host", F.explode(F.transform(starts, lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))))
               .withColumn("slot", slot(F.col("fetched_at"))))
    in_force = (F.col("valid_from") <= F.col("fetched_at")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (moments.join(spans, ["host", "slot"]).filter(in_force)
             .groupBy("_host", "fetched_at").agg(F.sort_array(F.collect_set("list_name")).alias("lists")))
    return (rows.join(found, ["_host", "fetched_at"], "left")
            .select(*[c for c in captures.columns if c != "lists"], F.coalesce("lists", F.array().cast("array<string>")).alias("lists")))
