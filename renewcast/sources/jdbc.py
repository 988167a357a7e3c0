"""Reading a source table over JDBC in parallel id ranges.

Spark splits ``[lower, upper]`` into ``num_partitions`` strides on the id
column; the first and last ranges are open-ended, so ids outside the bounds
are still read and every row is read exactly once. The per-statement time
limit is applied both to the driver's statements (``queryTimeout``, whole
seconds) and, for MySQL, to the session (``max_execution_time``, ms).
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from renewcast.sources.tables import conform

DEFAULT_STATEMENT_LIMIT_MS = 100_000_000


def mysql_session_limit(limit_ms: int) -> str:
    return f"SET SESSION max_execution_time={int(limit_ms)}"


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    source_table: str,
    table: str,
    lower: int,
    upper: int,
    num_partitions: int,
    statement_limit_ms: int = DEFAULT_STATEMENT_LIMIT_MS,
    session_init: str | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``source_table`` whole in ``num_partitions`` id ranges, conformed to the declared ``table`` schema."""
    options = {
        "url": url,
        "dbtable": source_table,
        "partitionColumn": "id",
        "lowerBound": str(lower),
        "upperBound": str(upper),
        "numPartitions": str(num_partitions),
        "queryTimeout": str(math.ceil(statement_limit_ms / 1000)),
        "fetchsize": str(fetch_size),
    }
    if session_init:
        options["sessionInitStatement"] = session_init
    options.update(properties or {})
    return conform(spark.read.format("jdbc").options(**options).load(), table)
