"""Every job with reference SQL returns the same columns, types and rows as DuckDB does."""

from __future__ import annotations

import pytest

from reference import compare
from renewcast import jobs
from renewcast.reference_sql import reference_sql

SQL = reference_sql()
NAMES = sorted(n for n in SQL if hasattr(jobs, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    source = f"{data_root}/{folder}"
    assert compare(getattr(jobs, name)(spark, source), source, SQL[name]) == []
