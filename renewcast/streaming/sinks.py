"""Tables that streams keep current.

A stream's result is one versioned table, and each micro-batch is folded
into it. The fold is a minimum, a maximum or another reduction that rows
arriving twice or in another order don't change, so a batch replayed after
a failure is harmless. Readers see the table as of the last finished batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from renewcast.sources import versions

# A reader may still be busy with these many of the last versions.
KEPT_VERSIONS = 5


class CurrentTable:
    """The versioned table at ``path``, as one run of a stream updates it.

    The run removes versions it wrote itself once newer ones have replaced
    them, so a stream that runs for months doesn't fill the storage.
    """

    def __init__(self, path: str) -> None:
        self.path = path
        self._written: list[str] = []

    def replace(self, rows: DataFrame) -> DataFrame:
        """Make ``rows`` the table's content; returns the table read back."""
        spark = rows.sparkSession
        self._written.append(versions.publish(rows, self.path))
        while len(self._written) > KEPT_VERSIONS:
            old = spark._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)
        return spark.read.parquet(self._written[-1])

    def fold_in(self, batch: DataFrame, fold: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Replace the table by ``fold`` of its rows and those of ``batch``, which have the same columns."""
        path = versions.current_path(batch.sparkSession, self.path)
        rows = batch if path is None else batch.sparkSession.read.parquet(path).unionByName(batch)
        return self.replace(fold(rows))


def start_query(writer: DataStreamWriter, checkpoint_path: str, available_now: bool) -> StreamingQuery:
    """Start ``writer`` with its progress kept in ``checkpoint_path``: until caught up, or for good with a batch a minute."""
    writer = writer.option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
