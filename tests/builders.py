"""Small hand-made source tables for unit tests.

Every row here is made up for the tests; ids, dates and amounts only serve
to exercise one rule at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from renewcast.schemas import SCHEMAS
from renewcast.sources.tables import SourceTables

T = dt.datetime


def frame(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def plans(spark: SparkSession) -> DataFrame:
    return frame(spark, "subscriptions", [{"id": 2, "fee": 39.0}, {"id": 6, "fee": 35.0}, {"id": 3, "fee": 69.0}])


def tables(spark: SparkSession, **rows: list[dict]) -> SourceTables:
    parts = {name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS}
    if not rows.get("subscriptions"):
        parts["subscriptions"] = plans(spark)
    return SourceTables(**parts)


def term(id: int, user: int, start: T, end: T, cancelled: T | None = None, plan: int = 2, trial: int = 0,
         promo: int | None = None) -> dict:
    return {"id": id, "user_id": user, "subscription_id": plan, "promo_id": promo, "is_trial": trial,
            "start_date": start, "end_date": end, "cancelled_at": cancelled}


def order(id: int, term_id: int, day: T, status: int) -> dict:
    return {"id": id, "user_subscription_id": term_id, "schedule_on": day, "status": status}


def single_term_case(spark: SparkSession) -> SourceTables:
    """One plan-2 term in June 2021 with six orders, as worked out by hand."""

    def june(d: int, h: int = 0, m: int = 0) -> T:
        return T(2021, 6, d, h, m)

    orders = [order(101, 1, june(2), 5), order(102, 1, june(5), 8), order(103, 1, june(5), 8),
              order(104, 1, june(8), 6), order(105, 1, june(10), 5), order(106, 1, june(12), 10)]
    details = [{"order_id": 101, "user_delivery_time": "12:00 - 13:00", "total_saving": 20.0},
               {"order_id": 101, "user_delivery_time": "13:00 - 14:00", "total_saving": 10.0},
               {"order_id": 105, "user_delivery_time": "12:00 - 13:00", "total_saving": 15.0},
               {"order_id": 106, "user_delivery_time": "12:00 - 13:00", "total_saving": 7.0}]

    def event(o: int, status: int, d: int, h: int, m: int, expected: bool = True) -> dict:
        return {"order_id": o, "status": status, "created_at": june(d, h, m),
                "expected_time": june(d, 12) if expected and status != 1 else None}

    histories = [event(101, 1, 2, 9, 0), event(101, 5, 2, 12, 20), event(102, 8, 5, 9, 0), event(104, 6, 8, 9, 0),
                 event(105, 5, 10, 12, 15), event(106, 5, 12, 12, 30), event(106, 10, 12, 12, 10)]
    ratings = [{"order_id": 101, "rating": 4.0}, {"order_id": 101, "rating": 2.0},
               {"order_id": 105, "rating": 5.0}, {"order_id": 106, "rating": 3.0}]
    issues = [{"order_id": 101, "issue_id": 1}, {"order_id": 101, "issue_id": 2}]
    return tables(
        spark,
        user_subscriptions=[term(1, 1, june(1), T(2021, 7, 1))],
        meal_orders=orders, order_details=details, order_histories=histories,
        meal_ratings=ratings, order_issue=issues,
    )
