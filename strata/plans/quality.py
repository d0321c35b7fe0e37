"""Data-quality gates on the silver tables, and the deduplicated variants of the gold models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality as q
from strata.operators.dedup import deduplicate, latest_first
from strata.plans.history import _common_dates
from strata.plans.marts import daily_measures, dim_users_model
from strata.plans.pipeline import DEFAULT_RUN_DATE, build_silver_tables, open_lake, raw_zone
from strata.plans.rules import gate_silver, silver_rule_results
from strata.plans.staging import stg_orders_model, stg_users_model
from strata.sources.snapshots import RUN_DATE


def quality_checks(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                   lake_root: str | None = None) -> DataFrame:
    """Rule failures of one run date's silver tables, written beside the run date (the gate before gold)."""
    lake = open_lake(spark, lake_root, "lake")
    if not (lake.exists("silver", "stg_users", run_date) and lake.exists("silver", "stg_orders", run_date)):
        build_silver_tables(raw_zone(spark, tables_dir), lake, run_date)
    return spark.read.parquet(gate_silver(lake, run_date).path)


def quality_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule failures and checked rows for every run date with both snapshots, in one pass."""
    raw = raw_zone(spark, tables_dir)
    dates = _common_dates(raw)
    users = raw.history("users", dates[0], dates[-1]).filter(F.col(RUN_DATE).isin(dates))
    orders = raw.history("orders", dates[0], dates[-1]).filter(F.col(RUN_DATE).isin(dates))
    return silver_rule_results(users, orders, keys=(RUN_DATE,)).select(RUN_DATE, *q.RESULT_COLUMNS)


# -- deduplicated models --------------------------------------------------------
USER_COLUMNS = ("user_id", "full_name", "email", "signup_date", "updated_at")
ORDER_COLUMNS = ("order_id", "user_id", "order_status", "order_amount", "created_at", "updated_at")


def dedup_users_model(users: DataFrame, keep_null_ids: bool = True) -> DataFrame:
    """Latest row per user id (ties: email, full_name, signup_date ascending, NULLs last)."""
    return deduplicate(users.select(*USER_COLUMNS), ["user_id"],
                       latest_first("updated_at", "email", "full_name", "signup_date"), keep_null_ids)


def dedup_orders_model(orders: DataFrame, keep_null_ids: bool = True) -> DataFrame:
    """Latest row per order id (ties: status, amount, created_at, user_id ascending, NULLs last)."""
    return deduplicate(orders.select(*ORDER_COLUMNS), ["order_id"],
                       latest_first("updated_at", "order_status", "order_amount", "created_at", "user_id"),
                       keep_null_ids)


def dedup_users(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One users row per user id of one run date, the most recently updated; NULL ids all kept."""
    return dedup_users_model(raw_zone(spark, tables_dir).read("users", run_date))


def dedup_orders(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """One orders row per order id of one run date, the most recently updated; NULL ids all kept."""
    return dedup_orders_model(raw_zone(spark, tables_dir).read("orders", run_date))


def dim_users_dedup(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Customer dimension over deduplicated users and orders (NULL ids dropped): one row per user."""
    raw = raw_zone(spark, tables_dir)
    users = stg_users_model(dedup_users_model(raw.read("users", run_date), keep_null_ids=False))
    orders = stg_orders_model(dedup_orders_model(raw.read("orders", run_date), keep_null_ids=False))
    return dim_users_model(users, orders).select(
        "user_id", "email", "total_orders", "completed_orders", "lifetime_spend", "first_order_date",
        "most_recent_order_date", "customer_segment")


def fct_daily_sales_dedup(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Daily sales fact over deduplicated orders (NULL order ids dropped)."""
    orders = stg_orders_model(dedup_orders_model(raw_zone(spark, tables_dir).read("orders", run_date),
                                                 keep_null_ids=False))
    return orders.groupBy("order_date").agg(*daily_measures())
