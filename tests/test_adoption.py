"""Taking over plain date folders: rows are read in place, results are added once. All rows are made up."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from strata.plans.adoption import adopt_existing_lake
from strata.plans.marts import fct_daily_sales_model
from strata.plans.staging import stg_orders_model
from strata.sources.dated_folders import DatedFolders
from tests.fixtures import ORDERS, ORDERS_SCHEMA, USERS, USERS_SCHEMA

D = dt.date


def land(spark, root, table, day, rows, schema):
    folder = root / table / f"year={day.year}" / f"month={day.month:02d}" / f"day={day.day:02d}"
    folder.mkdir(parents=True)
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(folder / "written"))
    (part,) = (folder / "written").glob("part-*.parquet")
    part.rename(folder / f"{table}.parquet")
    for rest in [*(folder / "written").iterdir()]:
        rest.unlink()
    (folder / "written").rmdir()


def files(root) -> dict:
    return {str(p): (p.stat().st_mtime_ns, p.stat().st_size) for p in Path(root).rglob("*") if p.is_file()}


def test_adopted_dates_are_built_once(spark, tmp_path):
    raw, out = tmp_path / "shop_db", tmp_path / "lake"
    both, users_only, empty, late = D(2026, 8, 3), D(2026, 8, 4), D(2026, 8, 5), D(2026, 7, 31)
    for day, orders in ((both, ORDERS), (empty, [])):
        land(spark, raw, "orders", day, orders, ORDERS_SCHEMA)
    for day in (both, users_only, empty):
        land(spark, raw, "users", day, USERS, USERS_SCHEMA)
    before = files(raw)
    first = {r.run_date: tuple(r)[1:] for r in adopt_existing_lake(spark, str(raw), str(out)).collect()}
    fact = fct_daily_sales_model(stg_orders_model(spark.createDataFrame(ORDERS, ORDERS_SCHEMA)))
    days, revenue = fact.agg(F.count("*"), F.sum("total_revenue")).first()
    assert first == {both: (len(USERS), len(ORDERS), len(USERS), days, revenue), users_only: (len(USERS), None, None, None, None),
                     empty: (len(USERS), 0, len(USERS), 0, 0)}
    built = files(out)
    again = {r.run_date: tuple(r)[1:] for r in adopt_existing_lake(spark, str(raw), str(out)).collect()}
    assert again == first and files(out) == built and files(raw) == before

    land(spark, raw, "orders", late, ORDERS[:3], ORDERS_SCHEMA)
    land(spark, raw, "users", late, USERS[:2], USERS_SCHEMA)
    third = {r.run_date: tuple(r)[1:] for r in adopt_existing_lake(spark, str(raw), str(out)).collect()}
    assert third[late][:3] == (2, 3, 2) and {d: third[d] for d in first} == first
    assert built.items() <= files(out).items()
    # Another tool that reads a whole date folder sees each row once.
    assert spark.read.parquet(str(out / "gold/dim_users/year=2026/month=08/day=03")).count() == len(USERS)


def test_a_stopped_write_leaves_nothing_to_read(spark, tmp_path):
    folders = DatedFolders(spark, str(tmp_path))
    rows = spark.createDataFrame([(D(2026, 8, 3), 1), (D(2026, 8, 4), 2)], "run_date date, x int")
    broken = rows.withColumn("x", F.when(F.col("x") == 2, F.raise_error(F.lit("stopped"))).otherwise(F.col("x")))
    try:
        folders.add_dates(broken, "t", [D(2026, 8, 3), D(2026, 8, 4)])
        raise AssertionError("the write must fail")
    except Exception as error:
        assert "stopped" in str(error)
    assert folders.run_dates("t") == []
    assert folders.add_dates(rows, "t", [D(2026, 8, 3), D(2026, 8, 4)]) == [D(2026, 8, 3), D(2026, 8, 4)]
    assert folders.add_dates(rows, "t", [D(2026, 8, 4)]) == []
    assert sorted(map(tuple, folders.history("t").select("run_date", "x").collect())) == [(D(2026, 8, 3), 1), (D(2026, 8, 4), 2)]
