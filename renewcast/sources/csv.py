"""Reading landed CSV copies of the source tables by header name.

Every field is read as text and cast by name to its declared type, so a
file whose columns come in another order, or with extra columns, still
binds correctly. Integers may carry a trailing ``.0`` (as pandas writes
nullable integers); anything that is not a whole number or a valid
timestamp fails the job instead of becoming null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegerType, LongType, StringType

from renewcast.schemas import SCHEMAS

# An unquoted empty field is read as null; a quoted one ("") as an empty string. Spark only
# tells them apart when its null marker is some other text, so the marker is set to a private-use
# character sequence that the source text never holds.
NULL_MARKER = "\ue000\ue001null"

READ_OPTIONS = {
    "header": "true",
    "nullValue": NULL_MARKER,
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "mode": "FAILFAST",
}


def _fail(text: Column, dtype: DataType, what: str) -> Column:
    return F.raise_error(F.concat(F.lit(what + ": "), text)).cast(dtype)


def _whole_number(text: Column, dtype: DataType, name: str) -> Column:
    value = text.try_cast("decimal(38,18)")
    return (
        F.when(text.isNull(), F.lit(None).cast(dtype))
        .when(value.isNotNull() & (value == F.floor(value)), value.try_cast(dtype))
        .otherwise(_fail(text, dtype, f"not a whole number in {name}"))
    )


def typed_column(text: Column, dtype: DataType, name: str) -> Column:
    """Cast one text column to its declared type; malformed values raise whatever the ANSI setting."""
    if isinstance(dtype, (LongType, IntegerType)):
        return _whole_number(text, dtype, name)
    if isinstance(dtype, StringType):
        return text
    parsed = text.try_cast(dtype)
    return F.when(text.isNull() | parsed.isNotNull(), parsed).otherwise(_fail(text, dtype, f"not a valid {dtype.simpleString()} in {name}"))


def read_landed_csv(spark: SparkSession, path: str, table: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Read a CSV copy of ``table`` (header row, any column order) into declared types."""
    schema = SCHEMAS[table]
    raw = spark.read.options(**READ_OPTIONS).csv(path)
    wanted = columns or tuple(schema.fieldNames())
    missing = [c for c in wanted if c not in raw.columns]
    if missing:
        raise ValueError(f"{path} lacks columns {missing}")
    return raw.select(*[typed_column(F.col(c), schema[c].dataType, c).alias(c) for c in wanted])
