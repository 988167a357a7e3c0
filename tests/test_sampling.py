"""Laws of the model input, the undersampling and the split."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import PythonException

from renewcast.operators import sampling as smp
from renewcast.schemas import MODEL_INPUTS


def _frame(spark, n_cancel: int, n_renew: int):
    rows = [(i, "cancel" if i < n_cancel else "renew", float(i % 5), i) for i in range(n_cancel + n_renew)]
    df = spark.createDataFrame(rows, "user_subscription_id long, actual_Y string, avg_rating double, k long")
    return df.select(
        "user_subscription_id", "actual_Y",
        *[(F.col("k") if c == "delivered_orders" else F.lit(0)).alias(c) for c in MODEL_INPUTS if c != "avg_rating"],
        "avg_rating",
    ).withColumn(smp.TYPE_CODE, F.lit(0))


@pytest.mark.parametrize("n_cancel, n_renew", [(7, 20), (20, 7), (10, 10), (1, 300)])
def test_balanced_sample_is_exact_and_repeatable(spark, n_cancel, n_renew):
    df = _frame(spark, n_cancel, n_renew)
    a = smp.balanced_sample(df, seed=7, buckets=8)
    c = min(n_cancel, n_renew)
    counts = {r["actual_Y"]: r["count"] for r in a.groupBy("actual_Y").count().collect()}
    assert counts == {"cancel": c, "renew": c}
    b = smp.balanced_sample(df.repartition(5), seed=7, buckets=8)
    assert sorted(a.select("user_subscription_id").collect()) == sorted(b.select("user_subscription_id").collect())
    assert a.join(df, "user_subscription_id", "left_anti").count() == 0


def test_balanced_sample_rejects_a_single_class(spark):
    with pytest.raises(Exception) as err:
        smp.balanced_sample(_frame(spark, 0, 5)).collect()
    assert "fewer than two classes" in str(err.value) or isinstance(err.value, PythonException)


@pytest.mark.parametrize("n", [1, 10, 14, 101])
def test_split_sizes_and_disjointness(spark, n):
    df = _frame(spark, n // 2, n - n // 2)
    split = smp.split_train_test(df, seed=7, buckets=4)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert counts.get("test", 0) == math.ceil(0.2 * n)
    assert counts.get("test", 0) + counts.get("train", 0) == n
    assert split.select("user_subscription_id").distinct().count() == n
    again = smp.split_train_test(df.repartition(3), seed=7, buckets=4)
    assert sorted(split.select("user_subscription_id", "split").collect()) == sorted(
        again.select("user_subscription_id", "split").collect()
    )


def test_model_frame_keeps_lowest_id_and_its_label(spark):
    base = {c: 0 for c in MODEL_INPUTS}
    base.update(last_failed_order=False, last_order_OTIF=True, last_order_issue=False, subscription_type="new",
                avg_rating=3.25, otif_late=0.33)
    rows = [dict(base, user_subscription_id=i, actual_Y=y) for i, y in ((5, "renew"), (3, "cancel"), (9, "renew"))]
    cols = ["user_subscription_id", *MODEL_INPUTS, "actual_Y"]
    schema = ("user_subscription_id long, last_failed_order boolean, last_order_OTIF boolean, last_order_issue boolean,"
              " subscription_type string, delivered_orders long, avg_rating double, total_order_issues long,"
              " payment_declined_orders long, total_cancel long, no_order_days long, otif_late double, actual_Y string")
    df = spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], schema)
    out = smp.as_model_input(smp.model_frame(df, smp.fit_type_coding(df))).collect()
    assert len(out) == 1
    r = out[0]
    assert (r["user_subscription_id"], r["actual_Y"], r["subscription_type"]) == (3, "cancel", 0)
    assert r["avg_rating"] == 3.2 and r["otif_late"] == 30.0
