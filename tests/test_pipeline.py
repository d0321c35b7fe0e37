"""Layer builds: missing snapshots fail cleanly, and multi-date builds equal per-date builds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import analytics, history, pipeline
from strata.plans.marts import dim_users_model
from strata.plans.staging import stg_orders_model, stg_users_model
from strata.sources.lake import Lake
from strata.sources.snapshots import SnapshotMissing


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_missing_users_snapshot_fails_and_writes_nothing(spark, sf_small, tmp_path):
    lake_root = str(tmp_path / "lake")
    with pytest.raises(SnapshotMissing):
        pipeline.stg_users(spark, sf_small, "2026-08-12", lake_root)
    with pytest.raises(SnapshotMissing):
        pipeline.build_silver(spark, sf_small, "2026-08-12", lake_root)
    lake = Lake(spark, lake_root)
    assert not lake.exists("silver", "stg_orders", "2026-08-12")
    assert not lake.exists("silver", "stg_users", "2026-08-12")


def test_silver_keeps_every_raw_row(spark, sf_small, tmp_path):
    out = {r.table_name: r.rows for r in pipeline.build_silver(spark, sf_small, "2026-08-11",
                                                                str(tmp_path / "lake")).collect()}
    raw = pipeline.raw_zone(spark, sf_small)
    assert out == {"stg_users": raw.read("users", "2026-08-11").count(),
                   "stg_orders": raw.read("orders", "2026-08-11").count()}


def test_backfill_equals_per_date_builds(spark, sf_small, tmp_path):
    lake_root = str(tmp_path / "lake")
    backfilled = pipeline.backfill(spark, sf_small, "2026-08-03", "2026-08-12", lake_root)
    built = sorted({r[0] for r in backfilled.select("run_date").distinct().collect()})
    assert "2026-08-12" not in {d.isoformat() for d in built}
    for d in (built[0], built[-1]):
        single = pipeline.fct_daily_sales(spark, sf_small, d, str(tmp_path / f"single-{d}"))
        assert _rows(backfilled.filter(F.col("run_date") == d).drop("run_date")) == _rows(single)


def test_dimension_history_equals_single_dates(spark, sf_small, tmp_path):
    hist = history.dim_users_history(spark, sf_small, str(tmp_path / "lake"))
    raw = pipeline.raw_zone(spark, sf_small)
    for d in ("2026-08-03", "2026-08-11"):
        dim = dim_users_model(stg_users_model(raw.read("users", d)), stg_orders_model(raw.read("orders", d)))
        want = dim.select("user_id", "total_orders", "completed_orders", "lifetime_spend", "customer_segment")
        got = hist.filter(F.col("run_date") == d).drop("run_date")
        assert _rows(got) == _rows(want)


def test_rerun_of_gold_replaces_only_that_date(spark, sf_small, tmp_path):
    lake_root = str(tmp_path / "lake")
    pipeline.build_gold(spark, sf_small, "2026-08-10", lake_root)
    first = pipeline.build_gold(spark, sf_small, "2026-08-11", lake_root).collect()
    again = pipeline.build_gold(spark, sf_small, "2026-08-11", lake_root).collect()
    assert first == again
    lake = Lake(spark, lake_root)
    written = {r.table_name: r.rows for r in again}
    assert lake.read("gold", "dim_users", "2026-08-11").count() == written["dim_users"]
    assert lake.exists("gold", "dim_users", "2026-08-10")


def test_segments_cover_every_user_row(spark, sf_small):
    counts = history.segment_counts(spark, sf_small)
    totals = {r[0]: r[1] for r in counts.groupBy("run_date").agg(F.sum("users")).collect()}
    per_date = {r[0]: r[1] for r in pipeline.raw_zone(spark, sf_small).history("users").groupBy("run_date").count().collect()}
    assert totals == per_date


def test_command_line_writes_a_job_result(spark, sf_small, tmp_path):
    from strata.__main__ import main
    out = str(tmp_path / "vip")
    main(["vip_customers", "--tables", sf_small, "--param", "run_date=2026-08-10", "--out", out])
    assert spark.read.parquet(out).count() == analytics.vip_customers(spark, sf_small, "2026-08-10").count()


@pytest.mark.parametrize("job", ["incremental_extract", "incremental_extract_feed", "feed_arrival_lag",
                                 "feed_changes_hourly", "late_arriving_orders", "fct_daily_sales"])
def test_results_do_not_depend_on_the_session_zone(spark, sf_small, job):
    from strata.__main__ import JOBS
    utc = sorted(map(repr, JOBS[job](spark, sf_small).collect()))
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        shifted = sorted(map(repr, JOBS[job](spark, sf_small).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == utc


def test_blocking_rule_stops_gold_but_keeps_the_results(spark, sf_small, tmp_path):
    from strata.plans.rules import QualityGateFailed
    lake_root = str(tmp_path / "lake")
    with pytest.raises(QualityGateFailed):
        pipeline.build_gold(spark, sf_small, "2026-08-11", lake_root, blocking=[("not_null", "orders", "user_id")])
    lake = Lake(spark, lake_root)
    assert not lake.exists("gold", "dim_users", "2026-08-11")
    results = {(r.rule, r.column_name): r.failures for r in lake.read("silver", "quality_checks", "2026-08-11").collect()}
    assert results[("not_null", "user_id")] > 0 and len(results) == 7
    pipeline.build_gold(spark, sf_small, "2026-08-11", lake_root)
    assert lake.exists("gold", "dim_users", "2026-08-11")


def test_multi_date_checks_equal_single_date_checks(spark, sf_small, tmp_path):
    from strata.plans.rules import gate_silver
    lake = Lake(spark, str(tmp_path / "lake"))
    pipeline.backfill_range(pipeline.raw_zone(spark, sf_small), lake, "2026-08-10", "2026-08-11", checks=True)
    many = _rows(lake.read("silver", "quality_checks", "2026-08-11"))
    single_lake = Lake(spark, str(tmp_path / "single"))
    pipeline.build_silver_tables(pipeline.raw_zone(spark, sf_small), single_lake, "2026-08-11")
    assert many == _rows(spark.read.parquet(gate_silver(single_lake, "2026-08-11").path))


def test_gold_sql_binds_parameters_over_gold_views(spark, sf_small, tmp_path):
    from strata.plans import serving
    lake_root = str(tmp_path / "lake")
    got = serving.gold_sql(spark, sf_small, "SELECT count(*) AS n FROM dim_users WHERE customer_segment = :seg",
                           {"seg": "VIP"}, "2026-08-11", lake_root).first().n
    dim = pipeline.dim_users(spark, sf_small, "2026-08-11", str(tmp_path / "other"))
    assert got == dim.filter(F.col("customer_segment") == "VIP").count()
    summary = {r.customer_segment: r.users for r in serving.gold_sql(spark, sf_small, lake_root=lake_root).collect()}
    assert sum(summary.values()) == dim.count()


def test_partitioned_raw_tables_give_the_same_results_and_prune(spark, sf_small, tmp_path):
    folder = tmp_path / "raw"
    for name in ("user_snapshots", "order_snapshots"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.partitionBy("run_date").parquet(
            str(folder / f"{name}.parquet"))
    assert pipeline.raw_zone(spark, str(folder)).run_dates("orders") == \
        pipeline.raw_zone(spark, sf_small).run_dates("orders")
    flat = pipeline.dim_users(spark, sf_small, "2026-08-11", str(tmp_path / "a"))
    parted = pipeline.dim_users(spark, str(folder), "2026-08-11", str(tmp_path / "b"))
    assert _rows(flat) == _rows(parted)
    orders = pipeline.raw_zone(spark, str(folder)).read("orders", "2026-08-11")
    plan = orders._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(run_date" in plan and "(run_date" in plan.split("PartitionFilters:")[1]
