"""Raw snapshot readers: run dates, missing dates, ranges, and the same answers from a lake layer."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans.pipeline import build_dates
from strata.sources.lake import Lake, LakeLayer
from strata.sources.snapshots import RawSnapshots, SnapshotMissing, SourceTables


def test_run_dates_are_ordered_and_skip_unlanded_days(spark, sf_small):
    raw = RawSnapshots(SourceTables(spark, sf_small))
    users, orders = raw.run_dates("users"), raw.run_dates("orders")
    assert users == sorted(users) and orders == sorted(orders)
    assert dt.date(2026, 8, 8) not in orders  # a weekend
    assert dt.date(2026, 8, 12) in orders and dt.date(2026, 8, 12) not in users


def test_missing_snapshot_is_an_error_and_existing_one_is_not(spark, sf_small):
    raw = RawSnapshots(SourceTables(spark, sf_small))
    with pytest.raises(SnapshotMissing):
        raw.read("users", "2026-08-12")
    assert raw.exists("orders", "2026-08-12")
    assert "run_date" not in raw.read("orders", "2026-08-12").columns


def test_history_bounds_are_inclusive(spark, sf_small):
    hist = RawSnapshots(SourceTables(spark, sf_small)).history("orders", "2026-08-04", "2026-08-06")
    assert sorted(r[0] for r in hist.select("run_date").distinct().collect()) == \
        [dt.date(2026, 8, 4), dt.date(2026, 8, 5), dt.date(2026, 8, 6)]


def test_lake_layer_answers_like_the_snapshot_tables(spark, sf_small, tmp_path):
    raw = RawSnapshots(SourceTables(spark, sf_small))
    lake = Lake(spark, str(tmp_path / "lake"))
    dates = raw.run_dates("orders")[:3]
    for d in dates:
        lake.publish(raw.read("orders", d), "bronze", "orders", d)
        lake.publish(raw.read("users", d), "bronze", "users", d)
    layer = LakeLayer(lake, "bronze")
    assert layer.run_dates("orders") == dates
    a = raw.history("orders", dates[0], dates[-1])
    b = layer.history("orders", dates[0], dates[-1]).select(*a.columns)
    assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    built = build_dates(layer, Lake(spark, str(tmp_path / "from-lake")), dates, count_rows=True)
    direct = build_dates(raw, Lake(spark, str(tmp_path / "from-tables")), dates, count_rows=True)
    assert [p.rows for p in built["fct_daily_sales"]] == [p.rows for p in direct["fct_daily_sales"]]
    assert [p.rows for p in built["dim_users"]] == [
        raw.read("users", d).count() for d in dates]
