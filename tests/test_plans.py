"""Physical-plan checks: pruning and pushdown reach the scan, silver has no shuffle, no Python in the models."""

from __future__ import annotations

from strata.plans import analytics, history
from strata.plans.marts import dim_users_model, fct_daily_sales_model
from strata.plans.pipeline import raw_zone
from strata.plans.staging import stg_orders_model, stg_users_model


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_is_one_stage_with_pushed_run_date_and_pruned_columns(spark, sf_small):
    orders = stg_orders_model(raw_zone(spark, sf_small).read("orders", "2026-08-11"))
    plan = _plan(orders)
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,2026-08-11)]" in plan
    assert "currency" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_gold_models_stay_in_the_jvm(spark, sf_small):
    raw = raw_zone(spark, sf_small)
    users = stg_users_model(raw.read("users", "2026-08-11"))
    orders = stg_orders_model(raw.read("orders", "2026-08-11"))
    for df in (dim_users_model(users, orders), fct_daily_sales_model(orders)):
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_rollup_aggregates_before_the_join(spark, sf_small):
    raw = raw_zone(spark, sf_small)
    users = stg_users_model(raw.read("users", "2026-08-11"))
    orders = stg_orders_model(raw.read("orders", "2026-08-11"))
    text = dim_users_model(users, orders)._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("Join LeftOuter") < text.index("Aggregate")


def test_history_pushes_the_range_to_the_scan(spark, sf_small):
    plan = _plan(history.snapshot_history(spark, sf_small))
    assert "GreaterThanOrEqual(run_date,2026-08-04)" in plan and "LessThanOrEqual(run_date,2026-08-10)" in plan


def test_top_buyers_is_a_top_k(spark, sf_small):
    plan = _plan(analytics.top_buyers(spark, sf_small))
    assert "TakeOrderedAndProject" in plan or "limit=100" in plan.replace(" ", "")


def _first_shuffle_input(plan: str) -> str:
    lines = [line for line in plan.split("== Initial Plan ==")[-1].split("\n") if line.strip()]
    deepest = max(i for i, line in enumerate(lines) if "Exchange" in line)
    return lines[deepest + 1]


def test_rollup_and_fact_aggregate_map_side(spark, sf_small):
    raw = raw_zone(spark, sf_small)
    users = stg_users_model(raw.read("users", "2026-08-11"))
    orders = stg_orders_model(raw.read("orders", "2026-08-11"))
    for df in (dim_users_model(users, orders), fct_daily_sales_model(orders)):
        plan = _plan(df)
        assert "partial_" in _first_shuffle_input(plan)
        assert "SortAggregate" not in plan
