"""The carried fact equals a full rebuild after any changes, and only changed parts are touched. All orders are made up."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans import incremental
from strata.plans.marts import fct_daily_sales_model
from strata.plans.staging import stg_orders_model
from strata.sources.lake import Lake
from tests.fixtures import ORDERS_SCHEMA

START = dt.date(2026, 8, 3)


def changed(rng, rows):
    """The next snapshot: some orders inserted, updated, moved to another date, repeated or deleted."""
    rows = [r for r in rows if rng.random() > 0.05]
    for _ in range(4):
        i = rng.randrange(len(rows))
        rows[i] = (*rows[i][:2], rng.choice(["completed", "Pending", None]), rng.choice([None, Decimal("7.50")]), rows[i][4])
        at = rng.choice([None, dt.datetime(2026, 7, rng.randint(1, 20), 5)])
        rows.append((rng.choice([None, rng.randrange(1000)]), rng.choice([None, 3]), "completed", Decimal(rng.randint(1, 90)), at))
    return [*rows, rows[0]]


def snapshots(count=4):
    rng = random.Random(8)
    rows = [(i, i % 9, "completed", Decimal(i), dt.datetime(2026, 7, 1 + i % 25, 3)) for i in range(60)]
    out = [rows]
    while len(out) < count:
        out.append(changed(rng, out[-1]))
    return [*out, out[-1]]  # the last one changes nothing


def test_carried_fact_equals_a_rebuild(spark, tmp_path):
    lake, before, held = Lake(spark, str(tmp_path)), None, {}
    for i, rows in enumerate(snapshots()):
        day = START + dt.timedelta(i)
        orders = spark.createDataFrame(rows, ORDERS_SCHEMA)
        incremental.carry_daily_sales(lake, orders, day, before)
        fact = lake.read("gold", incremental.FACT, day)
        columns = ["order_date", *incremental.MEASURES]
        rebuilt = fct_daily_sales_model(stg_orders_model(orders)).select(columns)
        assert sorted(map(repr, fact.select(columns).collect())) == sorted(map(repr, rebuilt.collect()))
        last, content = {r.order_date: r.last_touched for r in fact.collect()}, {}
        for r in rows:
            content.setdefault(r[4] and r[4].date(), []).append(repr(r[:4]))
        content = {d: sorted(found) for d, found in content.items()}
        assert {d for d, t in last.items() if t == day} == {d for d in content if content[d] != held.get(d)}
        before, held = day, content
    assert day not in last.values()


def test_search_for_changed_ranges_skips_equal_parts(spark):
    rows = [(START + dt.timedelta(d), i, f"{i}") for d in range(3) for i in range(-500, 60_000, 7)]
    rows += [(START, None, "a"), (START, None, "a"), (START + dt.timedelta(1), None, "a"), (START + dt.timedelta(2), None, "a")]
    rows = [r for r in rows if r[:2] != (START + dt.timedelta(1), -500)] + [(START + dt.timedelta(2), 30_001, None)]
    history = spark.createDataFrame(rows, "run_date date, order_id bigint, note string")
    tree = incremental.summarize_ranges(history)
    dates = [START + dt.timedelta(d) for d in range(3)]
    got = {tuple(r)[1:] for r in incremental.differing_ranges(tree, dates).collect()}
    assert got == {(dates[1], None, 2, 1), (dates[1], -500, 2, 1), (dates[2], -500, 1, 2), (dates[2], 30_000, 1, 2)}
    widest = tree.filter(F.col("level") == incremental.LEVELS - 1).groupBy("run_date").agg(F.sum("rows")).collect()
    assert {r[0]: r[1] for r in widest} == {r[0]: r[1] for r in history.groupBy("run_date").count().collect()}
