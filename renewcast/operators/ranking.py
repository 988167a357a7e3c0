"""Exact percentiles and ranks within groups of any size.

No step gathers a group in one task. Equal values are counted before the shuffle, so a
group may hold a large share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewcast.workspace import cut_lineage


def value_counts(df: DataFrame, by: Sequence[str], value: str, width: int) -> DataFrame:
    """Distinct values per group with how many rows have one (``n``), how many have less (``below``) and the group's ``total``.

    ``value`` is a number; nulls are left out, and so are groups with a null key. Values are
    ordered within ranges of ``width``: one task orders the values of a range, another the group's ranges.
    """
    keys = [*by, "_range"]
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("n"))
    counts = counts.withColumn("_range", F.floor(F.col(value) / F.lit(width)))
    ranges = counts.groupBy(*keys).agg(F.sum("n").alias("_rows"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        *keys, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"), F.sum("_rows").over(group).alias("total")
    )
    within = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ordered = counts.withColumn("_within", F.coalesce(F.sum("n").over(within), F.lit(0)))
    return ordered.join(ranges, keys).select(*by, value, "n", (F.col("_earlier") + F.col("_within")).alias("below"), "total")


def value_at(rank: Column, value: str) -> Column:
    """Aggregate over :func:`value_counts`: the value of the row with this 1-based ``rank`` in the sorted group."""
    return F.max(F.when((F.col("below") < rank) & (rank <= F.col("below") + F.col("n")), F.col(value)))


def median(value: str) -> Column:
    """Aggregate over :func:`value_counts`: the middle value, or the mean of the two middle values."""
    total = F.col("total")
    low, high = F.floor((total + 1) / 2), F.floor(total / 2) + 1
    return (value_at(low, value) + value_at(high, value)) / F.lit(2.0)


def percentile(value: str, percent: int) -> Column:
    """Aggregate over :func:`value_counts`: the smallest value that at least ``percent`` % of the rows do not exceed."""
    return value_at(F.ceil(F.col("total") * percent / 100), value)


def with_rank(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Add ``rank``, the 1-based place of each row in its group, and ``group_rows``, the size of the group.

    ``order`` must tell all rows of a group apart. The rows are sorted into ranges that may cut a
    group anywhere, and kept in the checkpoint folder; only row counts per range are added up.
    """
    placed = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    placed = cut_lineage(placed.withColumn("_at", F.monotonically_increasing_id()))
    part = F.shiftright("_at", 33)
    placed = placed.withColumn("_part", part)
    parts = placed.groupBy(*by, "_part").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    group = Window.partitionBy(*by)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *by, "_part", "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_earlier"),
        F.sum("_rows").over(group).alias("group_rows"),
    )
    ranked = placed.join(parts, [*by, "_part"])
    return ranked.withColumn("rank", F.col("_earlier") + F.col("_at") - F.col("_first") + 1).select(*df.columns, "rank", "group_rows")
