"""The streaming reductions equal their batch versions after stops, restarts and repeats."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from builders import T, frame, order, term
from renewcast.operators.orders import top_history_status
from renewcast.sources import versions
from renewcast.streaming import daily_counts, order_status, trouble
from renewcast.streaming.sinks import KEPT_VERSIONS, CurrentTable


def _land_in_batches(df, folder, weights, seed):
    parts = df.randomSplit(weights, seed=seed)
    return [(part, f"{folder}/part{i}") for i, part in enumerate(parts)]


def test_order_status_stream_survives_restart(spark, data_root, scratch):
    events = spark.read.parquet(f"{data_root}/odd/order_histories.parquet")
    batches = _land_in_batches(events, scratch + "/src", [0.2, 0.3, 0.5], 11)
    batches[0][0].write.parquet(batches[0][1])
    order_status.start(spark, scratch + "/src/*", scratch + "/res", scratch + "/ck").awaitTermination()
    # Late batches, plus a repeat of events already seen.
    batches[1][0].unionByName(batches[0][0].limit(200)).write.parquet(batches[1][1])
    batches[2][0].write.parquet(batches[2][1])
    order_status.start(spark, scratch + "/src/*", scratch + "/res", scratch + "/ck").awaitTermination()
    got, want = order_status.current(spark, scratch + "/res"), top_history_status(events)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_daily_counts_stream_counts_each_order_once(spark, data_root, scratch):
    orders = spark.read.parquet(f"{data_root}/odd/meal_orders.parquet")
    batches = _land_in_batches(orders, scratch + "/src", [0.5, 0.5], 5)
    batches[0][0].write.parquet(batches[0][1])
    daily_counts.start(spark, scratch + "/src/*", scratch + "/res", scratch + "/ck").awaitTermination()
    batches[1][0].unionByName(batches[0][0].limit(100)).write.parquet(batches[1][1])
    daily_counts.start(spark, scratch + "/src/*", scratch + "/res", scratch + "/ck").awaitTermination()
    got = daily_counts.current(spark, scratch + "/res")
    status = F.col("status")
    want = (
        orders.where(F.col("user_subscription_id").isNotNull() & F.col("schedule_on").isNotNull())
        .groupBy("user_subscription_id", F.to_date("schedule_on").alias("delivery_date"))
        .agg(F.count("*").alias("orders"), F.count_if(status.isin(5, 10)).alias("delivered"),
             F.count_if(status == 8).alias("cancelled"), F.count_if(status.isin(6, 7)).alias("payment_declined"))
    )
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_a_stream_removes_only_versions_it_replaced_itself(spark, scratch):
    foreign = versions.publish(spark.range(1), scratch + "/t")
    table = CurrentTable(scratch + "/t")
    for n in range(KEPT_VERSIONS + 3):
        table.fold_in(spark.range(n, n + 1), lambda rows: rows.distinct())
    left = {name for name in os.listdir(scratch + "/t") if name.startswith("v=")}
    assert len(left) == KEPT_VERSIONS + 1 and foreign.rsplit("/", 1)[1] in left
    assert versions.read_current(spark, scratch + "/t").count() == KEPT_VERSIONS + 3


def _alerts(spark, turned, terms):
    orders = [order(i, term_id, T(2021, 6, 1), 5) for i, (term_id, _) in enumerate(turned)]
    troubled = spark.createDataFrame([(i, at) for i, (_, at) in enumerate(turned)], "order_id long, troubled_at timestamp_ntz")
    found = trouble.trouble_alerts(troubled, frame(spark, "meal_orders", orders), frame(spark, "user_subscriptions", terms))
    return {r[0]: (r[1], r[2]) for r in found.collect()}


def test_four_troubled_orders_within_a_week_raise_an_alert(spark):
    def june(d, h=0, s=0):
        return T(2021, 6, d, h, 0, s)

    end = T(2021, 7, 1)
    terms = [term(i, i, june(1), end) for i in (1, 2, 3)] + [term(4, 4, june(1), end, cancelled=june(5)), term(5, 5, june(1), None)]
    turned = (
        [(1, june(d)) for d in (2, 3, 4, 9, 10)]  # the fourth comes exactly 168 hours after the first
        + [(2, june(d)) for d in (2, 3, 4)] + [(2, june(9, s=1))]  # one second too late
        + [(3, june(2)), (3, june(3)), (3, june(4)), (3, june(4)), (3, june(4))]  # three at once
        + [(4, june(d)) for d in (2, 3, 4, 5)]  # the last one at the cancellation doesn't count
        + [(5, june(20, h)) for h in range(4)]  # an open end sets no limit
        + [(9, june(20, h)) for h in range(4)]  # no such term
    )
    assert _alerts(spark, turned, terms) == {1: (june(9), 4), 3: (june(4), 5), 5: (june(20, 3), 4)}


def test_trouble_is_told_from_events(spark):
    def event(o, status, expected, created):
        return {"order_id": o, "status": status, "expected_time": expected, "created_at": created}

    noon = T(2021, 6, 1, 12)
    histories = frame(spark, "order_histories", [
        event(1, 8, None, noon), event(2, 6, None, noon), event(3, 5, noon, T(2021, 6, 1, 12, 15)), event(4, 5, noon, T(2021, 6, 1, 11, 44)),
        event(5, 5, None, noon), event(6, 8, noon, None), event(7, 10, noon, T(2021, 6, 1, 14)), event(8, None, noon, noon)])
    issues = frame(spark, "order_issue", [
        {"order_id": 9, "issue_id": 3, "created_at": noon}, {"order_id": 10, "created_at": noon}, {"order_id": 11, "issue_id": 3}])
    assert {r.order_id for r in trouble.trouble_events(histories, issues).collect()} == {1, 2, 4, 9}


def test_trouble_stream_survives_restart_in_any_order(spark, data_root, scratch):
    read = lambda name: spark.read.parquet(f"{data_root}/odd/{name}.parquet")
    histories, issues = read("order_histories"), read("order_issue")
    static = read("meal_orders"), read("user_subscriptions")
    late_first = _land_in_batches(histories, scratch + "/histories", [0.5, 0.5], 3)
    issues.write.parquet(scratch + "/issues/part0")
    for part, folder in reversed(late_first):
        part.unionByName(histories.limit(50)).write.parquet(folder)
        trouble.start(spark, scratch + "/histories/*", scratch + "/issues/*", *static, scratch + "/res", scratch + "/ck").awaitTermination()
    got = trouble.current(spark, scratch + "/res")
    want = trouble.trouble_alerts(trouble.first_troubles(trouble.trouble_events(histories, issues)), *static)
    assert want.count() > 0 and got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
