"""Versioned tables: replacing a table without deleting what an earlier run wrote.

Each write goes to a fresh ``v=<version>`` folder and, once it has
succeeded, its version is appended to the table's ``_versions`` log. Readers
take the latest logged version, so a replaced table is never visible half
written and nothing an earlier run made is removed; old versions are left
for a retention policy to expire. Versions sort by UTC write time.

A *keyed* versioned table (such as a run archive) keeps one current version
per key, for example per (region, run id): its data lives under
``<key columns>/table_version=<version>`` and its log lines carry the key.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from renewcast.sources.sinks import CSV_OPTIONS

LOG = "_versions"
# Folder key of a keyed table's versions, below its key folders.
KEYED_VERSION = "table_version"


def new_version() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def _writer(df: DataFrame, fmt: str, partition_by: Sequence[str] = ()):
    writer = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer


def record(spark: SparkSession, base: str, fields: Sequence[str]) -> None:
    """Append one line to the table's version log; call it only after the version's write succeeded."""
    line = "\t".join(fields)
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(f"{base}/{LOG}")


def publish(df: DataFrame, base: str, fmt: str = "parquet", partition_by: Sequence[str] = ()) -> str:
    """Write ``df`` as the new current version of the table at ``base``; returns the version's folder."""
    version = new_version()
    path = f"{base.rstrip('/')}/v={version}"
    _writer(df, fmt, partition_by).save(path)
    record(df.sparkSession, base.rstrip("/"), [version])
    return path


def new_folder(base: str) -> tuple[str, str]:
    """A version name and the fresh folder for it under ``base``; record the name once written."""
    version = new_version()
    return version, f"{base.rstrip('/')}/v={version}"


def current_path(spark: SparkSession, base: str) -> str | None:
    """Folder of the latest version of the table at ``base``, or None if it has none."""
    try:
        latest = spark.read.text(f"{base.rstrip('/')}/{LOG}").agg(F.max("value")).collect()[0][0]
    except AnalysisException:
        return None
    return f"{base.rstrip('/')}/v={latest}" if latest else None


def read_current(spark: SparkSession, base: str, fmt: str = "parquet") -> DataFrame:
    path = current_path(spark, base)
    if path is None:
        raise FileNotFoundError(f"no published version under {base}")
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load(path)


def publish_keyed(df: DataFrame, base: str, keys: dict[str, str], fmt: str = "parquet") -> str:
    """Write ``df`` as the current version for one key of a keyed table; other keys are untouched."""
    version = new_version()
    key_path = "/".join(f"{k}={v}" for k, v in keys.items())
    path = f"{base.rstrip('/')}/{key_path}/{KEYED_VERSION}={version}"
    _writer(df, fmt).save(path)
    record(df.sparkSession, base.rstrip("/"), [*keys.values(), version])
    return path


def read_keyed(spark: SparkSession, base: str, key_names: Sequence[str]) -> DataFrame:
    """All keys of a keyed table, each at its latest logged version; key columns come from the folders."""
    log = spark.read.text(f"{base.rstrip('/')}/{LOG}")
    parts = F.split("value", "\t")
    version = parts[len(key_names)].alias(KEYED_VERSION)
    latest = log.select(*[parts[i].alias(k) for i, k in enumerate(key_names)], version)
    latest = latest.groupBy(*key_names).agg(F.max(KEYED_VERSION).alias(KEYED_VERSION))
    reader = spark.read.option("basePath", base)
    # Keys are declared as text: inferred from folder names, a key such as 007 would turn into a number.
    names = {*key_names, KEYED_VERSION}
    schema = StructType([StructField(f.name, StringType()) if f.name in names else f for f in reader.parquet(base).schema])
    return reader.schema(schema).parquet(base).join(latest, [*key_names, KEYED_VERSION], "left_semi").drop(KEYED_VERSION)
