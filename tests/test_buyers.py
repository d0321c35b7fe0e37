"""Buyer counts of any period and estimates of overlap and drift against exact answers."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from strata.plans import buyers, drift
from strata.plans.pipeline import raw_zone


def test_any_period_is_counted_from_bitmaps(spark):
    rng = random.Random(3)
    ids = [None, -1, 0, 1, 32_768, 32_769, -32_768, 2**62, *range(200, 260)]  # made up, some at the edges of a bitmap
    rows = [(dt.datetime(2026, 1, 1) + dt.timedelta(days=rng.randrange(80), seconds=5), rng.choice(ids)) for _ in range(700)]
    rows += [(dt.datetime(2027, 1, 1), None), (None, 5)]
    bitmaps = buyers.daily_buyer_bitmaps(spark.createDataFrame(rows, "created_at timestamp_ntz, user_id bigint")).cache()

    def exact(start, end):
        return len({u for t, u in rows if t and u is not None and start <= t.date() <= end})

    for start, end in [("2026-01-05", "2026-01-05"), ("2026-01-10", "2026-03-01"), ("2020-01-01", "2030-01-01"), ("2028-01-01", "2028-01-02")]:
        assert buyers.buyers_between(bitmaps, start, end).first().buyers == exact(dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    got = {r[0]: tuple(r)[1:] for r in buyers.period_buyers(bitmaps).collect()}
    assert got == {d: tuple(exact(d - dt.timedelta(n - 1), d) for n in (1, 7, 30)) for d in {t.date() for t, _ in rows if t}}
    assert buyers.period_buyers(bitmaps.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_overlap_lies_within_three_percent(spark, data_root, folder):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in buyers.buyer_overlap(spark, str(data_root / folder)).collect()}
    orders = raw_zone(spark, str(data_root / folder)).read("orders", "2026-08-11").filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    months: dict = {}
    for month, user in orders.select(F.trunc("created_at", "month"), "user_id").distinct().collect():
        months.setdefault(month, set()).add(user)
    assert set(got) == set(combinations(sorted(months), 2))
    for (a, b), found in got.items():
        a, b = months[a], months[b]
        assert all(abs(x - len(y)) <= 0.03 * len(a | b) and x >= 0 for x, y in zip(found, (a & b, a - b, b - a), strict=True))


def test_overlap_of_large_months(spark):
    # More buyers than a sketch keeps, so these are estimates.
    ids = spark.range(400_000)
    orders = ids.selectExpr("id AS user_id", "timestamp_ntz'2026-01-05 00:00:00' AS created_at").union(
        ids.selectExpr("id + 300000", "timestamp_ntz'2026-02-05 00:00:00'"))
    (found,) = buyers.month_overlaps(buyers.monthly_buyer_sketches(orders)).collect()
    assert all(abs(x - y) <= 0.03 * 700_000 for x, y in zip(found[2:], (100_000, 300_000, 300_000), strict=True))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_lies_within_two_percent(spark, data_root, folder):
    tables_dir = str(data_root / folder)
    raw = raw_zone(spark, tables_dir)
    held: dict = {d: ([], set()) for d in raw.run_dates("orders")}
    for day, order, amount in raw.history("orders").select("run_date", "order_id", F.col("order_amount").cast("double")).collect():
        held[day][0].append((order, amount))
        held[day][1].add(order)
    got = {r.run_date: r for r in drift.order_amount_drift(spark, tables_dir).collect()}
    dates = sorted(held)
    assert sorted(got) == dates[1:]
    for before, day in zip(dates, dates[1:]):
        new = sorted(a for o, a in held[day][0] if a is not None and o is not None and o not in held[before][1])
        old = sorted(a for _, a in held[before][0] if a is not None)
        assert (got[day].new_rows, got[day].earlier_rows) == (len(new), len(old))
        if not new or not old:
            assert got[day].distance is None
            continue
        exact = max(abs(sum(a <= x for a in new) / len(new) - sum(a <= x for a in old) / len(old)) for x in {*new, *old[:: max(1, len(old) // 500)]})
        assert abs(got[day].distance - exact) <= 0.02
