"""Writing job outputs: tables, the report CSV and per-run archives."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Options that make a CSV copy read back to the same values: RFC 4180 quoting,
# white space kept, zone-less timestamps with microseconds.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> None:
    """Write a new table at ``path``, which must not exist yet (see :mod:`renewcast.sources.versions`)."""
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)




def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as CSV with a header; one file only when asked (it funnels through one task)."""
    write_table(df.coalesce(1) if single_file else df, path, "csv")


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(path)
