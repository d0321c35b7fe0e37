"""Storage behaviour of the lake: reruns, empty snapshots, failed writes, missing dates, history pruning."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.pipeline import build_silver_tables, land_tables
from strata.plans.staging import STG_ORDERS_COLUMNS
from strata.sources.lake import Lake, LakeLayer
from strata.sources.snapshots import SnapshotMissing

D = dt.date(2026, 8, 5)
SCHEMA = "order_id bigint, user_id bigint, order_status string, order_amount decimal(18,2), created_at timestamp_ntz"


@pytest.fixture()
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path / "lake"))


def _orders(spark, n=3, extra_col=False):
    rows = [(i, 1, "completed", None, dt.datetime(2025, 1, 1, 12)) for i in range(n)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.withColumn("coupon_code", F.lit("X")) if extra_col else df


def test_publish_files_by_run_date_and_reads_back(spark, lake):
    pub = lake.publish(_orders(spark), "bronze", "orders", D)
    assert "/year=2026/month=08/day=05/" in pub.path
    assert pub.rows == 3
    assert lake.read("bronze", "orders", D).count() == 3


def test_rerun_replaces_without_doubling_and_leaves_other_dates(spark, lake):
    other = D + dt.timedelta(days=1)
    lake.publish(_orders(spark, 2), "bronze", "orders", other)
    lake.publish(_orders(spark, 3), "bronze", "orders", D)
    lake.publish(_orders(spark, 3), "bronze", "orders", D)
    assert lake.read("bronze", "orders", D).count() == 3
    assert lake.read("bronze", "orders", other).count() == 2


def test_empty_rerun_gives_empty_snapshot_with_schema(spark, lake):
    lake.publish(_orders(spark, 3), "bronze", "orders", D)
    pub = lake.publish(_orders(spark, 0), "bronze", "orders", D)
    back = lake.read("bronze", "orders", D)
    assert pub.rows == 0 and back.count() == 0
    assert back.columns == ["order_id", "user_id", "order_status", "order_amount", "created_at"]


def test_failed_write_keeps_earlier_snapshot(spark, lake):
    lake.publish(_orders(spark, 3), "bronze", "orders", D)
    failing = _orders(spark, 3).withColumn("order_id", F.raise_error(F.lit("source went away")).cast("bigint"))
    with pytest.raises(Exception):
        lake.publish(failing, "bronze", "orders", D)
    assert lake.read("bronze", "orders", D).count() == 3


def test_missing_run_date_is_an_error(spark, lake):
    lake.publish(_orders(spark), "bronze", "orders", D)
    with pytest.raises(SnapshotMissing):
        lake.read("bronze", "orders", dt.date(2026, 8, 8))


def test_history_reads_only_dates_in_range(spark, lake):
    for i in range(4):
        lake.publish(_orders(spark, i + 1), "bronze", "orders", D + dt.timedelta(days=i))
    hist = lake.history("bronze", "orders", D + dt.timedelta(days=1), D + dt.timedelta(days=2))
    files = {f.split("/day=")[1][:2] for f in hist.inputFiles()}
    assert files == {"06", "07"}
    counts = {r[0]: r[1] for r in hist.groupBy("run_date").count().collect()}
    assert counts == {D + dt.timedelta(days=1): 2, D + dt.timedelta(days=2): 3}


def test_publish_by_date_publishes_empty_dates(spark, lake):
    d2 = D + dt.timedelta(days=1)
    df = _orders(spark, 2).withColumn("run_date", F.lit(D))
    pubs = lake.publish_by_date(df, "silver", "stg", [D, d2])
    assert [p.rows for p in pubs] == [2, 0]
    assert lake.read("silver", "stg", d2).count() == 0
    assert lake.read("silver", "stg", d2).columns == df.drop("run_date").columns


def test_a_large_date_is_written_by_many_tasks(spark, lake):
    setting = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8k")
    try:
        df = spark.range(50_000, numPartitions=8).withColumn("run_date", F.lit(D))
        (pub,) = lake.publish_by_date(df, "silver", "big", [D])
    finally:
        spark.conf.set(setting, before)
    back = lake.read("silver", "big", D)
    assert pub.rows == back.distinct().count() == 50_000 and back.columns == ["id"] and len(back.inputFiles()) > 1


def test_source_systems_keep_tables_of_one_name_apart(spark, tmp_path):
    shop, wholesale = (Lake(spark, str(tmp_path / "lake"), domain=name) for name in ("shop", "wholesale"))
    shop.publish(_orders(spark, 2), "bronze", "orders", D)
    wholesale.publish(_orders(spark, 3), "bronze", "orders", D)
    assert [x.read("bronze", "orders", D).count() for x in (shop, wholesale)] == [2, 3]
    assert wholesale.run_dates("bronze", "orders") == [D]


def test_new_source_column_lands_in_bronze_not_silver(spark, lake):
    users = spark.createDataFrame([(1, "A", "a@x.com", None)],
                                  "user_id bigint, full_name string, email string, signup_date timestamp_ntz")
    sources = {"users": lambda: users, "orders": lambda: _orders(spark, 2, extra_col=True)}
    landed, failed = land_tables(lake, sources, D)
    assert not failed and sorted(p.rows for p in landed) == [1, 2]
    assert "coupon_code" in lake.read("bronze", "orders", D).columns
    build_silver_tables(LakeLayer(lake, "bronze"), lake, D)
    assert tuple(lake.read("silver", "stg_orders", D).columns) == STG_ORDERS_COLUMNS


def test_one_failing_source_does_not_stop_the_other(spark, lake):
    def broken():
        raise ConnectionError("made-up outage for the test")
    landed, failed = land_tables(lake, {"users": broken, "orders": lambda: _orders(spark)}, D)
    assert [p.table for p in landed] == ["orders"] and list(failed) == ["users"]


def test_silver_needs_both_raw_snapshots(spark, lake):
    lake.publish(_orders(spark), "bronze", "orders", D)
    with pytest.raises(SnapshotMissing):
        build_silver_tables(LakeLayer(lake, "bronze"), lake, D)
    assert not lake.exists("silver", "stg_orders", D)


def test_superseded_versions_are_listed_not_deleted(spark, lake):
    first = lake.publish(_orders(spark, 2), "bronze", "orders", D)
    second = lake.publish(_orders(spark, 3), "bronze", "orders", D)
    other = lake.publish(_orders(spark, 1), "bronze", "orders", D + dt.timedelta(days=1))
    assert lake.superseded_versions("bronze", "orders") == [first.path]
    assert spark.read.parquet(first.path).count() == 2
    assert lake.latest("bronze", "orders", D) == second.path and other.path not in lake.superseded_versions(
        "bronze", "orders")


def test_a_failing_table_leaves_neither_silver_table_visible(spark, lake):
    from strata.plans.pipeline import build_silver_tables

    class OneTableBreaks:
        """Raw zone whose orders snapshot fails while being read (made up for the test)."""

        def exists(self, table, run_date):
            return True

        def read(self, table, run_date, check=True):
            if table == "users":
                return spark.createDataFrame([(1, "A", "a@x.com", None)],
                                             "user_id bigint, full_name string, email string, "
                                             "signup_date timestamp_ntz")
            return _orders(spark).withColumn("order_id", F.raise_error(F.lit("lost source")).cast("bigint"))

    with pytest.raises(Exception, match="lost source"):
        build_silver_tables(OneTableBreaks(), lake, D)
    assert not lake.exists("silver", "stg_users", D) and not lake.exists("silver", "stg_orders", D)
