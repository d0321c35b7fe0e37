"""Estimates stay inside their stated error bands, checked against exact answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import sketches
from strata.plans.pipeline import raw_zone
from strata.plans.staging import stg_orders_model


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_buyers_estimate_within_five_percent(spark, data_root, folder):
    sf_mid = str(data_root / folder)
    est = {r.order_date: (r.buyers_estimate, r.rows) for r in sketches.approx_daily_buyers(spark, sf_mid).collect()}
    orders = stg_orders_model(raw_zone(spark, sf_mid).read("orders", "2026-08-11"))
    exact = {r[0]: (r[1], r[2]) for r in orders.groupBy("order_date").agg(
        F.count_distinct("user_id"), F.count(F.lit(1))).collect()}
    assert est.keys() == exact.keys()
    for d, (buyers, rows) in exact.items():
        assert rows == est[d][1]
        assert abs(est[d][0] - buyers) <= 0.05 * buyers


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, data_root, folder):
    sf_mid = str(data_root / folder)
    got = {r.order_date: r for r in sketches.order_amount_quantiles(spark, sf_mid).collect()}
    orders = stg_orders_model(raw_zone(spark, sf_mid).read("orders", "2026-08-11"))
    done = orders.filter((F.col("clean_order_status") == "COMPLETED") & F.col("order_amount").isNotNull())
    amounts = {r[0]: sorted(float(a) for a in r[1]) for r in
               done.groupBy("order_date").agg(F.collect_list("order_amount")).collect()}
    assert got.keys() == amounts.keys()
    for d, values in amounts.items():
        n = len(values)
        assert got[d].n == n
        for q, v in ((0.5, got[d].p50), (0.9, got[d].p90), (0.99, got[d].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_buyers_report_all_and_only_heavy(spark, data_root, folder):
    sf_mid = str(data_root / folder)
    got = {r.user_id: r.rows_estimate for r in sketches.heavy_buyers(spark, sf_mid).collect()}
    orders = raw_zone(spark, sf_mid).history("orders")
    n = orders.count()
    exact = {r[0]: r[1] for r in orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").count().collect()}
    must = {u for u, c in exact.items() if c >= 0.01 * n}
    assert must <= got.keys()
    assert all(exact[u] >= 0.005 * n and abs(got[u] - exact[u]) <= 0.005 * n for u in got)
