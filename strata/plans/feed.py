"""The order change feed: typing, quarantine, de-duplication and merging into snapshots.

Feed rows carry text values; a row is usable only when every non-NULL amount
and timestamp converts (see :mod:`strata.functions.conversion`). Rows that do
not are quarantined, one row per failing value, and never applied.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import (
    COMPLETED,
    normalize_op,
    parse_amount,
    parse_timestamp,
    timestamp_ntz_literal,
)
from strata.operators.changes import apply_changes, latest_change, upsert
from strata.plans.marts import completed_spend
from strata.plans.pipeline import open_lake
from strata.plans.staging import stg_orders_model
from strata.sources.snapshots import SourceTables, as_date

FEED_TABLE = "order_feed"
FEED_COLUMNS = ("feed_id", "received_at", "op", "order_id", "user_id", "order_status", "order_amount", "currency",
                "created_at", "updated_at")
CHANGE_COLUMNS = ("op", "order_id", "user_id", "order_status", "order_amount", "currency", "created_at", "updated_at")
CURRENT_ORDER_COLUMNS = ("order_id", "user_id", "order_status", "order_amount", "currency", "created_at", "updated_at")
SNAPSHOT_ORDER_COLUMNS = ("order_id", "user_id", "order_status", "order_amount", "currency", "coupon_code",
                          "created_at", "updated_at")
FEED_BASE_RUN_DATE = "2026-08-12"


def typed_feed(feed: DataFrame) -> DataFrame:
    """Feed with typed values and a ``converts`` flag (all non-NULL texts convert)."""
    amount = parse_amount("order_amount")
    created = parse_timestamp("created_at")
    updated = parse_timestamp("updated_at")
    converts = ((F.col("order_amount").isNull() | amount.isNotNull())
                & (F.col("created_at").isNull() | created.isNotNull())
                & (F.col("updated_at").isNull() | updated.isNotNull()))
    return feed.select(
        "feed_id", "received_at", normalize_op("op").alias("op"), "order_id", "user_id", "order_status",
        amount.alias("order_amount"), "currency", created.alias("created_at"), updated.alias("updated_at"),
        converts.alias("converts"),
    )


def conform(feed: DataFrame) -> DataFrame:
    """Typed feed rows whose values all convert."""
    return typed_feed(feed).filter("converts").drop("converts")


def quarantine(feed: DataFrame) -> DataFrame:
    """One row per feed row and typed column whose non-NULL value does not convert (value as received)."""
    checks = {
        "order_amount": parse_amount("order_amount"),
        "created_at": parse_timestamp("created_at"),
        "updated_at": parse_timestamp("updated_at"),
    }
    failing = F.array(*[
        F.when(F.col(c).isNotNull() & parsed.isNull(), F.struct(F.lit(c).alias("column_name"),
                                                                  F.col(c).alias("raw_value")))
        for c, parsed in checks.items()
    ])
    return (feed.select("feed_id", F.explode(F.filter(failing, lambda x: x.isNotNull())).alias("bad"))
                .select("feed_id", "bad.column_name", "bad.raw_value"))


def dedup_feed(feed: DataFrame) -> DataFrame:
    """One row per change (rows equal in every column but feed_id and received_at): the smallest feed_id.

    A hash aggregate on the change columns with partial aggregation; NULLs group together.
    """
    return (feed.groupBy(*CHANGE_COLUMNS)
                .agg(F.min("feed_id").alias("feed_id"), F.min_by("received_at", "feed_id").alias("received_at"))
                .select(*FEED_COLUMNS))


def winning_changes(conformed: DataFrame) -> DataFrame:
    """Per non-NULL order id, the change with the latest updated_at, ties by the largest feed_id."""
    return latest_change(conformed, "order_id", [F.col("updated_at").desc_nulls_last(), F.col("feed_id").desc()])


# -- jobs ---------------------------------------------------------------------
def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SourceTables(spark, tables_dir).table(FEED_TABLE)


def _feed_base(spark: SparkSession, tables_dir: str, run_date) -> DataFrame:
    return SourceTables(spark, tables_dir).snapshot("order_snapshots", run_date).select(*CURRENT_ORDER_COLUMNS)


def conform_order_feed(spark: SparkSession, tables_dir: str, run_date=FEED_BASE_RUN_DATE,
                       lake_root: str | None = None) -> DataFrame:
    """Typed feed rows that convert; failing values are written to the quarantine table first."""
    feed = _feed(spark, tables_dir)
    open_lake(spark, lake_root, "feed").publish(quarantine(feed), "bronze", "order_feed_quarantine", run_date)
    return conform(feed)


def quarantine_order_feed(spark: SparkSession, tables_dir: str, run_date=FEED_BASE_RUN_DATE,
                          lake_root: str | None = None) -> DataFrame:
    """Quarantined feed values, written apart from the conformed rows and read back."""
    lake = open_lake(spark, lake_root, "feed")
    pub = lake.publish(quarantine(_feed(spark, tables_dir)), "bronze", "order_feed_quarantine", run_date)
    return spark.read.parquet(pub.path)


def dedup_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed without re-delivered copies."""
    return dedup_feed(_feed(spark, tables_dir))


def current_orders(spark: SparkSession, tables_dir: str, base_run_date=FEED_BASE_RUN_DATE) -> DataFrame:
    """The last orders snapshot with every convertible feed change applied, deletes included."""
    changes = conform(_feed(spark, tables_dir)).filter(F.col("order_id").isNotNull())
    return apply_changes(_feed_base(spark, tables_dir, base_run_date), winning_changes(changes), "order_id",
                         CURRENT_ORDER_COLUMNS)


def apply_order_feed(spark: SparkSession, tables_dir: str, base_run_date=FEED_BASE_RUN_DATE,
                     lake_root: str | None = None) -> DataFrame:
    """Merge all feed changes into the last snapshot and publish it as the current orders table."""
    lake = open_lake(spark, lake_root, "feed")
    feed = _feed(spark, tables_dir)
    lake.publish(quarantine(feed), "bronze", "order_feed_quarantine", base_run_date)
    pub = lake.publish(current_orders(spark, tables_dir, base_run_date), "silver", "current_orders", base_run_date)
    return spark.read.parquet(pub.path)


COMPARED_COLUMNS = ("created_at", "currency", "order_amount", "order_status", "user_id")


def disagreements(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Order ids whose rows differ between two orders tables, and in which columns.

    Every column value becomes a row of (order, column, value) that knows which tables hold it. A
    value that only one table holds is a difference. All steps are plain aggregations, so an order
    with very many rows is reduced before it is shuffled.
    """
    sides = (expected.withColumn("side", F.lit(1))
             .unionByName(actual.withColumn("side", F.lit(2)), allowMissingColumns=True))
    values = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value"))
                       for c in COMPARED_COLUMNS])
    held = (sides.filter(F.col("order_id").isNotNull()).groupBy("order_id", *COMPARED_COLUMNS)
            .agg(F.bit_or("side").alias("side"))
            .select("order_id", "side", F.inline(values))
            .groupBy("order_id", "name", "value").agg(F.bit_or("side").alias("side")))
    orders = held.groupBy("order_id").agg(
        F.bit_or("side").alias("sides"), F.collect_set(F.when(F.col("side") != 3, F.col("name"))).alias("names"))
    changed = F.col("sides") == 3
    return (orders.filter(F.size("names") > 0)
            .select("order_id",
                    F.when(changed, "changed").when(F.col("sides") == 1, "missing").otherwise("unexpected")
                    .alias("difference"),
                    F.when(changed, F.array_join(F.array_sort("names"), ",")).alias("differing_columns")))


def feed_snapshot_agreement(spark: SparkSession, tables_dir: str, base_run_date=FEED_BASE_RUN_DATE) -> DataFrame:
    """Orders whose state after merging the feed is not what the next landed snapshot holds."""
    landed = SourceTables(spark, tables_dir).table("next_order_snapshot")
    columns = ["order_id", *COMPARED_COLUMNS]
    return disagreements(current_orders(spark, tables_dir, base_run_date).select(columns), landed.select(columns))


def fresh_daily_sales(spark: SparkSession, tables_dir: str, base_run_date=FEED_BASE_RUN_DATE) -> DataFrame:
    """Daily orders, buyers, completed rows and revenue on the current orders table."""
    orders = stg_orders_model(current_orders(spark, tables_dir, base_run_date))
    return orders.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_buyers"),
        F.count_if(F.col("clean_order_status") == COMPLETED).alias("completed_orders"),
        completed_spend().alias("total_revenue"),
    )


def incremental_extract_feed(spark: SparkSession, tables_dir: str, base_run_date=FEED_BASE_RUN_DATE,
                             low="2026-08-12 02:00:00", high="2026-08-13 00:00:00",
                             lake_root: str | None = None) -> DataFrame:
    """Upsert the feed's inserts and updates with ``low < updated_at <= high`` into the last snapshot.

    Deletes are not applied; the result is published as a new orders snapshot.
    """
    hi = dt.datetime.fromisoformat(str(high))
    changes = (conform(_feed(spark, tables_dir))
               .filter(F.col("op").isin("insert", "update") & F.col("order_id").isNotNull()
                       & (F.col("updated_at") > timestamp_ntz_literal(low))
                       & (F.col("updated_at") <= timestamp_ntz_literal(high))))
    result = upsert(_feed_base(spark, tables_dir, base_run_date), winning_changes(changes), "order_id",
                    CURRENT_ORDER_COLUMNS)
    lake = open_lake(spark, lake_root, "feed")
    pub = lake.publish(result, "bronze", "orders", hi.date())
    return spark.read.parquet(pub.path)


def extract_incremental(previous: DataFrame, source: DataFrame, cursor: str, low, high, key: str,
                        columns) -> DataFrame:
    """Rows of ``source`` with ``low < cursor <= high`` upserted into ``previous`` (deletes are not seen).

    The cursor filter is a plain comparison, so it reaches the scan (Parquet
    row-group pruning, or the WHERE clause of a JDBC query).
    """
    delta = source.filter((F.col(cursor) > timestamp_ntz_literal(low)) & (F.col(cursor) <= timestamp_ntz_literal(high)))
    return upsert(previous, delta, key, columns)


def incremental_extract(spark: SparkSession, tables_dir: str, previous_run_date="2026-08-10",
                        run_date="2026-08-11", low="2026-08-10 02:00:00", high="2026-08-11 02:00:00",
                        lake_root: str | None = None) -> DataFrame:
    """Next orders snapshot from the previous one plus rows changed inside the cursor window; published."""
    tables = SourceTables(spark, tables_dir)
    previous = tables.snapshot("order_snapshots", previous_run_date)
    source = tables.snapshot("order_snapshots", run_date)
    result = extract_incremental(previous, source, "updated_at", low, high, "order_id", SNAPSHOT_ORDER_COLUMNS)
    lake = open_lake(spark, lake_root, "extract")
    pub = lake.publish(result, "bronze", "orders", as_date(run_date))
    return spark.read.parquet(pub.path)
