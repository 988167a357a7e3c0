"""Physical plans stay JVM-side, avoid pair explosions and push filters and columns into the scans."""

from __future__ import annotations

import pytest

from renewcast import jobs
from renewcast.functions.time import ts
from renewcast.plans import scoring, training
from renewcast.sources.tables import SourceTables

BANNED = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin")
CHECKED = ("training_set", "scoring_set", "scoring_set_backfill", "training_set_rolling", "daily_otif",
           "meal_rating_summary", "status_mix_by_month", "input_quality_report", "retention_curve", "top_history_status")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", CHECKED)
def test_plan_has_no_python_or_cartesian_operators(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    for banned in BANNED:
        assert banned not in plan, f"{name} plans {banned}"


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(jobs.top_history_status(spark, f"{data_root}/sf0.001"))
    assert "source" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_term_filters_reach_the_scan(spark, data_root):
    df = jobs.eligible_subscriptions(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "IsNull(promo_id)" in plan and "EqualTo(is_trial,0)" in plan


def _activity(spark, data_root, name):
    """The per-term plans of the feature tables, before anything is written or checkpointed."""
    tables = SourceTables.load(spark, f"{data_root}/sf0.001")
    if name == "training":
        return training.training_activity(tables)
    day = scoring.DEFAULT_AS_OF
    return scoring.scoring_activity(scoring.scored_terms(tables, day), scoring.scoring_period(tables, day, day), ts(day))


@pytest.mark.parametrize("name, earliest, latest", [("training", "2021-01-01", "2021-12-02"), ("scoring", "2021-05-14", "2021-06-15")])
def test_feature_plans_read_only_orders_of_their_period(spark, data_root, name, earliest, latest):
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)  # else the plan's text cuts the filters short
    plan = _plan(_activity(spark, data_root, name))
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert not [banned for banned in BANNED if banned in plan]
    scan = next(line for line in plan.split("\n") if "FileScan" in line and "meal_orders" in line)
    pushed = scan.split("PushedFilters")[1]
    assert f"GreaterThanOrEqual(schedule_on,{earliest}" in pushed and f"schedule_on,{latest}" in pushed
