"""Declared schemas of the seven source tables of the subscription service.

Tables are conformed to these by column name, never by position.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, I, D, S, B, T = LongType(), IntegerType(), DoubleType(), StringType(), BooleanType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "subscriptions": _schema(
        ("id", L), ("name", S), ("fee", D), ("currency", S), ("term_days", I),
        ("meals_per_day", I), ("is_active", B), ("created_at", T),
    ),
    "user_subscriptions": _schema(
        ("id", L), ("user_id", L), ("subscription_id", L), ("promo_id", L), ("is_trial", I),
        ("start_date", T), ("end_date", T), ("cancelled_at", T), ("created_at", T), ("updated_at", T),
    ),
    "meal_orders": _schema(
        ("id", L), ("user_subscription_id", L), ("schedule_on", T), ("status", I),
        ("meal_count", I), ("address_id", L), ("created_at", T), ("updated_at", T),
    ),
    "order_details": _schema(
        ("order_id", L), ("user_delivery_time", S), ("total_saving", D), ("delivery_note", S),
    ),
    "order_histories": _schema(
        ("order_id", L), ("status", I), ("expected_time", T), ("created_at", T),
        ("source", S), ("note", S),
    ),
    "order_issue": _schema(
        ("order_id", L), ("issue_id", L), ("comment", S), ("created_at", T),
    ),
    "meal_ratings": _schema(
        ("order_id", L), ("rating", D), ("meal_id", L), ("comment", S), ("created_at", T),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Order status codes.
DELIVERED = 5
DELIVERED_TO_CONCIERGE = 10
PAYMENT_DECLINED = (6, 7)
CANCELLED = 8
UNRATED = -1.0

# The 11 model inputs, in the order the classifier sees them.
MODEL_INPUTS: tuple[str, ...] = (
    "last_failed_order", "last_order_OTIF", "last_order_issue", "subscription_type",
    "delivered_orders", "avg_rating", "total_order_issues", "payment_declined_orders",
    "total_cancel", "no_order_days", "otif_late",
)

# The 17 behavioural features, in output order.
FEATURES: tuple[str, ...] = (
    "last_order_rating", "last_failed_order", "last_order_OTIF", "last_order_issue",
    "subscription_type", "saving", "delivered_orders", "avg_rating", "total_order_issues",
    "payment_declined_orders", "total_cancel", "no_order_days", "remaining_days_sub",
    "otif_late", "order_cancel", "payment_fail", "issue_count",
)
