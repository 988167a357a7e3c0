"""Intermediate tables of the corpus jobs, kept in the session's shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from renewcast.workspace import area


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared work folder that no other run uses."""
    return area(spark, "corpus", f"{name}-{uuid.uuid4().hex}")


# Texts are long rows: fewer at a time keep the memory of Python workers and of Spark's transfer buffers small.
BATCH_ROWS = 2_000


@contextmanager
def thrifty(spark: SparkSession) -> Iterator[None]:
    """Jobs that run in this block take texts to Python in small batches, and free the disk space of their shuffles when they end."""
    wanted = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": str(BATCH_ROWS)}
    before = {key: spark.conf.get(key) for key in wanted}
    for key, value in wanted.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def _written(df: DataFrame, path: str) -> DataFrame:
    with thrifty(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and return it read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs only its running tasks, and nothing is computed twice.
    """
    return _written(df, new_folder(df.sparkSession, name))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function like :func:`stored` whose tables are removed at the end of the block.

    Nothing that outlives the block may still read them.
    """
    made: list[str] = []

    def store(df: DataFrame, name: str) -> DataFrame:
        made.append(new_folder(spark, name))
        return _written(df, made[-1])

    try:
        yield store
    finally:
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def read_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def set_aside(df: DataFrame, *names: str) -> DataFrame:
    """Rename columns called like one of ``names``, so that an operator can add its own under that name."""
    return df.toDF(*[f"{c}_given" if c in names else c for c in df.columns])
