"""Comparing a job's DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from renewcast.schemas import TABLES

SPARK_TO_DUCK = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "boolean": "BOOLEAN",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
    "date": "DATE",
}


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def run_sql(source_dir: str, sql: str) -> tuple[list[str], list[str], list[tuple]]:
    con = duck(source_dir)
    rel = con.sql(sql)
    return rel.columns, [str(t) for t in rel.types], rel.fetchall()


def _norm(v: object, digits: int) -> object:
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    return v


def compare(df: DataFrame, source_dir: str, sql: str, digits: int = 9) -> list[str]:
    """Problems found: differing columns, types or row multisets (floats rounded to ``digits``)."""
    problems: list[str] = []
    cols, types, rows = run_sql(source_dir, sql)
    spark_cols = df.columns
    if cols != spark_cols:
        problems.append(f"columns differ: spark {spark_cols} vs sql {cols}")
        return problems
    spark_types = [SPARK_TO_DUCK.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
    if spark_types != types:
        problems.append(f"types differ: spark {spark_types} vs sql {types}")
    got = Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v, digits) for v in r) for r in rows)
    if got != want:
        extra, missing = got - want, want - got
        problems.append(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}; "
            f"only in spark {list(extra.items())[:3]}; only in sql {list(missing.items())[:3]}"
        )
    return problems
