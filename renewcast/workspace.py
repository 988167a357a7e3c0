"""Where jobs keep intermediate tables, models and reports.

A job never invents a machine-local folder: its workspace is the folder named
by the session setting ``renewcast.work.dir`` or, failing that, a
``renewcast`` folder inside the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession


def setting(spark: SparkSession, key: str) -> str | None:
    """A session setting, falling back to the cluster's static Spark configuration."""
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session.

    Only a single-machine (``local``) session without one gets a fresh
    temporary folder; on a cluster the setting must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = setting(spark, "spark.checkpoint.dir")
    if not configured and (sc.master == "local" or sc.master.startswith("local[")):
        configured = tempfile.mkdtemp(prefix="renewcast-")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    return None


def work_dir(spark: SparkSession) -> str:
    explicit = setting(spark, "renewcast.work.dir")
    if explicit:
        return explicit.rstrip("/")
    shared = checkpoint_dir(spark)
    if not shared:
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) or renewcast.work.dir for job outputs")
    return shared.rstrip("/") + "/renewcast"


def area(spark: SparkSession, *parts: str) -> str:
    return "/".join([work_dir(spark), *[p.strip("/") for p in parts]])


def fingerprint(*values: object) -> str:
    """A short stable name for a set of job inputs and parameters."""
    return hashlib.sha1("|".join(map(str, values)).encode()).hexdigest()[:16]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` into the shared checkpoint folder so recovery does not replay its lineage."""
    if checkpoint_dir(df.sparkSession) is None:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder to cut lineage")
    return df.checkpoint(eager=True)
