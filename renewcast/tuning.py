"""Session settings for large runs, applied only where the session leaves them unset.

The jobs rely on adaptive execution to coalesce small shuffle partitions,
split skewed join partitions and turn joins with a small measured side into
broadcasts; the initial shuffle width is sized from the input so each
partition stays near the advisory size before coalescing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Size of all files in ``folder``, in whichever store Spark reads it from."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(path).getLength()


def recommended(input_bytes: int | None = None) -> dict[str, str]:
    """Settings for a run over roughly ``input_bytes`` of compressed source tables."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Also split a skewed join whose result is grouped by the same key, at the cost of one more shuffle of that result.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.files.maxPartitionBytes": str(512 * 1024 * 1024),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if input_bytes:
        # Shuffles carry a few times the compressed input; start wide and let AQE coalesce.
        partitions = max(200, min(100_000, (4 * input_bytes) // ADVISORY_PARTITION_BYTES))
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    return settings


def apply_defaults(spark: SparkSession, input_bytes: int | None = None) -> dict[str, str]:
    """Set each recommended setting the session does not already carry; returns what was set."""
    applied = {}
    for key, value in recommended(input_bytes).items():
        if spark.conf.get(key, None) in (None, ""):
            try:
                spark.conf.set(key, value)
                applied[key] = value
            except Exception:  # static settings can only be given when the session starts
                continue
    return applied
