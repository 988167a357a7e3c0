"""Reading the seven source tables into their declared types."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from renewcast.schemas import SCHEMAS


def conform(df: DataFrame, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Select the declared columns of ``table`` by name and cast them to their types."""
    schema = SCHEMAS[table]
    wanted = columns or tuple(schema.fieldNames())
    return df.select(*[F.col(c).cast(schema[c].dataType).alias(c) for c in wanted])


def read_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read ``<root>/<table>.<fmt>`` and conform it. Column pruning reaches the scan."""
    path = f"{root.rstrip('/')}/{table}.{fmt}"
    return conform(spark.read.format(fmt).load(path), table)


def source_state(spark: SparkSession, root: str, fmt: str = "parquet") -> str:
    """Names, sizes and times of the source tables' files: equal only while no file was added, removed or rewritten."""
    found = []
    for table in SCHEMAS:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.{fmt}")
        for status in path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path):
            found.append(f"{status.getPath()}:{status.getLen()}:{status.getModificationTime()}")
    return "|".join(sorted(found))


@dataclass(frozen=True)
class SourceTables:
    """The seven tables one run reads."""

    subscriptions: DataFrame
    user_subscriptions: DataFrame
    meal_orders: DataFrame
    order_details: DataFrame
    order_histories: DataFrame
    order_issue: DataFrame
    meal_ratings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, fmt: str = "parquet") -> "SourceTables":
        return cls(**{name: read_table(spark, root, name, fmt) for name in SCHEMAS})

    def scheduled(self, first: Column, last: Column) -> "SourceTables":
        """The same tables with only the orders scheduled between two literal times, a filter that reaches the scan."""
        return replace(self, meal_orders=self.meal_orders.where(F.col("schedule_on").between(first, last)))

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SCHEMAS}
