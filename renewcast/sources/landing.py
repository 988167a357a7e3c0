"""Landing the seven source tables as CSV files for the day's jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.schemas import TABLES
from renewcast.sources.csv import read_landed_csv
from renewcast.sources.tables import SourceTables
from renewcast.sources.versions import current_path, publish


def export_tables(tables: SourceTables, folder: str) -> None:
    """Land each table whole, all columns, as CSV with a header under ``<folder>/<table>/``.

    Each landing is a new version of the table's folder and replaces the
    previous one for every reader; it never appends to it.
    """
    for name, df in tables.as_dict().items():
        publish(df, f"{folder.rstrip('/')}/{name}", "csv")


def read_landed(spark: SparkSession, folder: str) -> SourceTables:
    """The current landed copies, read back into their declared types."""
    paths = {name: current_path(spark, f"{folder.rstrip('/')}/{name}") for name in TABLES}
    missing = [n for n, p in paths.items() if p is None]
    if missing:
        raise FileNotFoundError(f"no landed copy of {missing} under {folder}")
    return SourceTables(**{name: read_landed_csv(spark, path, name) for name, path in paths.items()})


def landing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each landed copy, as read back."""
    landed = read_landed(spark, folder).as_dict()
    parts = [
        df.agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).alias("columns")
        )
        for name, df in landed.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
