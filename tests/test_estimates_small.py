"""Estimate jobs on small hand-built snapshots with odd rows, against brute-force answers.

All rows are made up for the tests.
"""

from __future__ import annotations

import collections
import datetime as dt
import math
from decimal import Decimal

import pytest

from strata.plans import sketches

T = dt.datetime
D = dt.date(2026, 8, 11)
SCHEMA = ("order_id bigint, user_id bigint, order_status string, order_amount decimal(18,2), currency string, "
          "coupon_code string, created_at timestamp_ntz, updated_at timestamp_ntz, run_date date")


def _orders():
    rows = []
    for i in range(120):  # one guest buyer holding most rows, on two days
        rows.append((i, 7, "completed", Decimal(i % 13 + 1), "USD", None, T(2026, 8, 1 + i % 2, 10), T(2026, 8, 9), D))
    for i in range(40):
        rows.append((1000 + i, 100 + i % 9, " Completed" if i % 5 == 0 else "COMPLETED", Decimal(i) / 4, "USD", None,
                     T(2026, 8, 1, 12), T(2026, 8, 9), D))
    rows += [
        (2000, None, "completed", Decimal("3.00"), "USD", None, T(2026, 8, 1, 9), T(2026, 8, 9), D),
        (2001, 300, "completed", None, "USD", None, T(2026, 8, 2, 9), T(2026, 8, 9), D),
        (2002, 301, None, Decimal("1.00"), "USD", None, None, T(2026, 8, 9), D),
        (2002, 301, None, Decimal("1.00"), "USD", None, None, T(2026, 8, 9), D),
        (2003, 302, "completed", Decimal("9.00"), "USD", None, T(2026, 8, 3, 9), T(2026, 8, 9), dt.date(2026, 8, 10)),
    ]
    return rows


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("small")
    spark.createDataFrame(_orders(), SCHEMA).write.parquet(str(folder / "order_snapshots.parquet"))
    return str(folder)


def _of_run_date():
    return [r for r in _orders() if r[8] == D]


def test_daily_buyers_are_exact_on_small_groups(spark, tables):
    got = {r.order_date: (r.buyers_estimate, r.rows) for r in sketches.approx_daily_buyers(spark, tables).collect()}
    buyers, rows = collections.defaultdict(set), collections.Counter()
    for r in _of_run_date():
        day = r[6].date() if r[6] else None
        rows[day] += 1
        if r[1] is not None:
            buyers[day].add(r[1])
    assert got == {day: (float(len(buyers[day])), rows[day]) for day in rows}


def test_amount_quantiles_match_exact_ranks(spark, tables):
    got = {r.order_date: r for r in sketches.order_amount_quantiles(spark, tables).collect()}
    amounts = collections.defaultdict(list)
    for r in _of_run_date():
        if r[2] is not None and r[2].upper() == "COMPLETED" and r[3] is not None:
            amounts[r[6].date() if r[6] else None].append(float(r[3]))
    assert got.keys() == amounts.keys()
    for day, values in amounts.items():
        values.sort()
        n = len(values)
        assert got[day].n == n
        for q, v in ((0.5, got[day].p50), (0.9, got[day].p90), (0.99, got[day].p99)):
            assert v == values[max(1, math.ceil(q * n)) - 1]


def test_heavy_buyers_match_brute_force(spark, tables):
    rows = _orders()
    counts = collections.Counter(r[1] for r in rows if r[1] is not None)
    found = sketches.heavy_buyers(spark, tables, share=0.05, report_share=0.05)
    got = {r.user_id: r.rows_estimate for r in found.collect()}
    assert got == {u: c for u, c in counts.items() if c >= 0.05 * len(rows)}
