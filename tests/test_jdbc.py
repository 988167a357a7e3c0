"""The JDBC reader asks Spark for parallel id ranges and a statement time limit.

No database is started: the reader's calls are intercepted and a small
made-up frame stands in for the table the database would return.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql.readwriter import DataFrameReader

from builders import frame
from renewcast.sources import jdbc


def test_reader_options_and_conformed_result(spark, monkeypatch):
    seen: dict[str, str] = {}
    stand_in = frame(spark, "meal_orders", [
        {"id": 5, "user_subscription_id": None, "schedule_on": dt.datetime(2021, 3, 1, 12, 0, 0, 123456), "status": 5},
    ]).select("status", "id", "schedule_on", "user_subscription_id", "meal_count", "address_id", "created_at", "updated_at")

    def options(self, **kw):
        seen.update(kw)
        return self

    monkeypatch.setattr(DataFrameReader, "options", options)
    monkeypatch.setattr(DataFrameReader, "load", lambda self, *a, **k: stand_in)
    df = jdbc.read_jdbc_table(
        spark, "jdbc:mysql://db.example.invalid/service", "orders", "meal_orders", lower=1, upper=1000,
        num_partitions=16, session_init=jdbc.mysql_session_limit(jdbc.DEFAULT_STATEMENT_LIMIT_MS),
    )
    assert seen["partitionColumn"] == "id" and seen["numPartitions"] == "16"
    assert (seen["lowerBound"], seen["upperBound"]) == ("1", "1000")
    assert seen["queryTimeout"] == "100000" and seen["sessionInitStatement"] == "SET SESSION max_execution_time=100000000"
    assert df.columns[:4] == ["id", "user_subscription_id", "schedule_on", "status"]
    row = df.collect()[0]
    assert row["user_subscription_id"] is None and row["schedule_on"].microsecond == 123456
