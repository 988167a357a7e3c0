"""Every version of each subscription term, built up from successive exports.

The term table is changed in place, so an export only shows how it stands
on its day. The history keeps a row for each state a term was exported in,
with the days from and to which it held. Taking in an export writes only the
states that hold on its day and those that ended with it; states that ended
earlier are never read or written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructType

from renewcast.schemas import SCHEMAS
from renewcast.sources import versions

COLUMNS = SCHEMAS["user_subscriptions"].fieldNames()
HISTORY = StructType([*SCHEMAS["user_subscriptions"].fields]).add("valid_from", DateType()).add("valid_to", DateType())
# Rows are stored by whether they still hold on the day of their export.
HOLDS = "holds"


def _exports(spark: SparkSession, table: str) -> dict[str, str]:
    """Folder of each export taken in so far, by its day; an export taken in again counts in its last form."""
    try:
        lines = spark.read.text(f"{table}/{versions.LOG}").collect()
    except AnalysisException:
        return {}
    found = sorted(line.value.split("\t") for line in lines)
    return {day: f"{table}/v={version}" for day, version in found}


def _read(spark: SparkSession, table: str, folders: list[str], holds: bool) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], HISTORY)
    reader = spark.read.schema(StructType([*HISTORY.fields]).add(HOLDS, BooleanType())).option("basePath", table)
    return reader.parquet(*folders).where(F.col(HOLDS) == holds).select(HISTORY.fieldNames())


def take_export(export: DataFrame, table: str, day: dt.date) -> None:
    """Take the term table as exported on ``day`` (one row per id) into the history at ``table``.

    Exports come in date order. The latest one may come again: it replaces what it added before, so
    the same rows change nothing. An earlier one raises ValueError.
    """
    spark = export.sparkSession
    exports = _exports(spark, table)
    if any(taken > day.isoformat() for taken in exports):
        raise ValueError(f"the history already holds exports after {day}")
    earlier = [folder for taken, folder in exports.items() if taken < day.isoformat()]
    before = _read(spark, table, earlier[-1:], holds=True).select("id", F.struct(*COLUMNS).alias("before"), "valid_from")
    both = before.join(export.select("id", F.struct(*COLUMNS).alias("now")), "id", "full")

    def state(row: str, valid_from: object, valid_to: object, holds: bool):
        fields = [F.col(row)[c].alias(c) for c in COLUMNS]
        dates = [F.lit(valid_from).cast("date").alias("valid_from"), F.lit(valid_to).cast("date").alias("valid_to")]
        return F.struct(*fields, *dates, F.lit(holds).alias(HOLDS))

    unchanged = F.array(state("before", F.col("valid_from"), None, True))
    ended = F.when(F.col("before").isNotNull(), state("before", F.col("valid_from"), day, False))
    begun = F.when(F.col("now").isNotNull(), state("now", day, None, True))
    states = F.when(F.col("before").eqNullSafe(F.col("now")), unchanged).otherwise(F.array_compact(F.array(ended, begun)))
    version, folder = versions.new_folder(table)
    both.select(F.inline(states)).write.mode("errorifexists").partitionBy(HOLDS).parquet(folder)
    versions.record(spark, table, [day.isoformat(), version])


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Every state of every term with ``valid_from``, the day of the first export that has it, and ``valid_to``, that of the first without it.

    A state in the latest export has no ``valid_to``.
    """
    folders = list(_exports(spark, table).values())
    return _read(spark, table, folders, holds=False).unionByName(_read(spark, table, folders[-1:], holds=True))


def as_exported(history: DataFrame, day: dt.date) -> DataFrame:
    """The term table as it stood in the latest export up to ``day``."""
    ended = F.col("valid_to") <= F.lit(day)
    return history.where((F.col("valid_from") <= F.lit(day)) & ~F.coalesce(ended, F.lit(False))).select(*COLUMNS)
