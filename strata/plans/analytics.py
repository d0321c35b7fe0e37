"""Single-run-date analyses over the raw snapshots: buyers, cohorts, rankings and audits.

All measures follow the gold models' rules: completed means the status
upper-cased but not trimmed equals 'COMPLETED'; repeated rows count each time.
Orders are aggregated per buyer before any join with users, so the
guest-checkout account (a large share of all rows) becomes a single row early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import COMPLETED, RECOGNIZED_STATUSES, clean_status, customer_segment, email_key, upper_ascii
from strata.operators.dedup import deduplicate
from strata.plans.marts import (
    MONEY_SUM,
    completed_spend,
    daily_measures,
    dim_users_model,
    user_order_rollup_model,
    zero_money,
)
from strata.plans.pipeline import DEFAULT_RUN_DATE, open_lake, raw_zone
from strata.plans.staging import stg_orders_model, stg_users_model
from strata.sources.snapshots import SourceTables


def _silver(spark: SparkSession, tables_dir: str, run_date, users: bool = True):
    raw = raw_zone(spark, tables_dir)
    orders = stg_orders_model(raw.read("orders", run_date))
    return (stg_users_model(raw.read("users", run_date)) if users else None), orders


def _known_user_ids(stg_users: DataFrame) -> DataFrame:
    return stg_users.filter(F.col("user_id").isNotNull()).select("user_id").distinct()


def _spend_by_user(stg_orders: DataFrame) -> DataFrame:
    """Per non-NULL buyer: order rows, completed rows and completed spend."""
    return (stg_orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.count_if(F.col("clean_order_status") == COMPLETED).alias("completed_orders"),
        completed_spend().alias("spend"),
    ))


def user_order_rollup(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per buyer id of one run date's orders (NULL and unknown buyers included)."""
    _, orders = _silver(spark, tables_dir, run_date, users=False)
    return user_order_rollup_model(orders)


def vip_customers(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, vip_from=200) -> DataFrame:
    """Users rows (repeats kept) with a non-NULL id and completed spend >= ``vip_from``."""
    users, orders = _silver(spark, tables_dir, run_date)
    dim = dim_users_model(users, orders, vip_from=vip_from)
    return (dim.filter(F.col("user_id").isNotNull() & (F.col("lifetime_spend") >= F.lit(vip_from)))
               .select("user_id", "email", "lifetime_spend"))


def top_buyers(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, top: int = 100) -> DataFrame:
    """The ``top`` known users by completed spend (ties by user id); a top-k, so Spark keeps k rows per task."""
    users, orders = _silver(spark, tables_dir, run_date)
    spend = _spend_by_user(orders)
    ranked = (_known_user_ids(users).join(spend, "user_id", "left")
              .select("user_id", zero_money(F.col("spend")).alias("spend"),
                      F.coalesce("completed_orders", F.lit(0).cast("bigint")).alias("completed_orders"))
              .orderBy(F.col("spend").desc(), F.col("user_id").asc())
              .limit(top))
    window = Window.orderBy(F.col("spend").desc(), F.col("user_id").asc())
    return ranked.select(F.row_number().over(window).cast("int").alias("rank"), "user_id", "spend", "completed_orders")


def monthly_sales(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per calendar month of order time: distinct orders and buyers, completed rows and revenue."""
    _, orders = _silver(spark, tables_dir, run_date, users=False)
    return (orders.groupBy(F.year("created_at").alias("order_year"), F.month("created_at").alias("order_month"))
            .agg(F.count_distinct("order_id").alias("total_orders"),
                 F.count_distinct("user_id").alias("unique_buyers"),
                 F.count_if(F.col("clean_order_status") == COMPLETED).alias("completed_orders"),
                 completed_spend().alias("total_revenue")))


def new_buyers_per_day(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Known users counted on the calendar date of their first order of any status."""
    users, orders = _silver(spark, tables_dir, run_date)
    first = (orders.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
             .groupBy("user_id").agg(F.min("created_at").alias("first_order_at")))
    known = first.join(_known_user_ids(users), "user_id", "left_semi")
    return (known.groupBy(F.col("first_order_at").cast("date").alias("order_date"))
            .agg(F.count(F.lit(1)).alias("new_buyers")))


def signup_cohorts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, vip_from=200) -> DataFrame:
    """Per signup month: users, buyers, VIP users and completed spend."""
    users, orders = _silver(spark, tables_dir, run_date)
    cohort = (users.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.trunc(F.min("signup_date").cast("date"), "month").alias("signup_month")))
    per_user = cohort.join(_spend_by_user(orders), "user_id", "left")
    spend = zero_money(F.col("spend"))
    return (per_user.groupBy("signup_month").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.coalesce(F.col("order_rows"), F.lit(0)) > 0).alias("buyers"),
        F.count_if(spend >= F.lit(vip_from)).alias("vip_users"),
        F.sum(spend).cast(MONEY_SUM).alias("total_spend"),
    ))


def cohort_repeat_purchase(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per signup month: users, and those who ordered again in a later month than that of their first order."""
    users, orders = _silver(spark, tables_dir, run_date)
    cohort = (users.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.trunc(F.min("signup_date").cast("date"), "month").alias("signup_month")))
    ordered = orders.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        (F.trunc(F.min("order_date"), "month") < F.trunc(F.max("order_date"), "month")).alias("came_back"))
    counted = (cohort.join(ordered, "user_id", "left").groupBy("signup_month")
               .agg(F.count(F.lit(1)).alias("users"), F.count_if("came_back").alias("repeat_buyers")))
    return counted.withColumn("repeat_share", F.col("repeat_buyers") / F.col("users"))


def currency_daily_sales(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                         lake_root: str | None = None) -> DataFrame:
    """The daily sales fact split by currency, published in gold and read back; amounts of two currencies never add up."""
    orders = raw_zone(spark, tables_dir).read("orders", run_date).withColumn("currency", upper_ascii("currency"))
    fact = stg_orders_model(orders, ("currency",)).groupBy("order_date", "currency").agg(*daily_measures())
    pub = open_lake(spark, lake_root, "lake").publish(fact, "gold", "currency_daily_sales", run_date)
    return spark.read.parquet(pub.path)


def sales_cube(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Completed orders, buyers and revenue by month, buyer country and segment, with every subtotal.

    Orders shrink to one row per buyer and month before the join and the cube, so the
    cube's eight copies are made of those rows and not of the orders. The ``all_`` flags tell a
    subtotal from the group of a missing value.
    """
    raw = raw_zone(spark, tables_dir)
    orders = stg_orders_model(raw.read("orders", run_date)).filter(F.col("clean_order_status") == COMPLETED)
    monthly = orders.groupBy("user_id", F.trunc("order_date", "month").alias("order_month")).agg(
        F.count(F.lit(1)).alias("completed_orders"), F.sum("order_amount").alias("revenue"))
    buyer = Window.partitionBy("user_id")
    monthly = monthly.withColumn("segment", customer_segment(F.sum("revenue").over(buyer)))
    users = raw.read("users", run_date).select("user_id", "updated_at", upper_ascii("country_code").alias("country"))
    countries = deduplicate(users, ["user_id"], [F.col("updated_at").desc_nulls_last(), F.col("country").asc_nulls_last()],
                            keep_null_keys=False).select("user_id", "country", F.lit(True).alias("known"))
    placed = (monthly.join(countries, "user_id", "left")
              .withColumn("segment", F.when(F.col("known"), F.col("segment"))))
    flags = {"all_months": "order_month", "all_countries": "country", "all_segments": "segment"}
    return placed.cube(*flags.values()).agg(
        *((F.grouping(c) == 1).alias(flag) for flag, c in flags.items()),
        F.sum("completed_orders").alias("completed_orders"),
        F.count_distinct("user_id").alias("buyers"),
        zero_money(F.sum("revenue")).cast(MONEY_SUM).alias("revenue"))


def orphan_orders(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Orders rows whose non-NULL buyer has no users row of the same run date.

    The orphan buyer ids are found on aggregated ids first; the order rows are
    then filtered against that (usually tiny) id set, which adaptive execution
    broadcasts once its measured size allows it.
    """
    users, orders = _silver(spark, tables_dir, run_date)
    buyers = orders.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
    orphan_ids = buyers.join(_known_user_ids(users), "user_id", "left_anti")
    rows = orders.select("order_id", "user_id", "created_at", "order_amount")
    return rows.join(orphan_ids, "user_id", "left_semi").select(
        "order_id", "user_id", "created_at", "order_amount")


def duplicate_order_ids(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Order ids held by two or more rows: row copies and distinct row versions."""
    orders = raw_zone(spark, tables_dir).read("orders", run_date)
    distinct_rows = orders.filter(F.col("order_id").isNotNull()).groupBy(*orders.columns).agg(
        F.count(F.lit(1)).alias("n"))
    return (distinct_rows.groupBy("order_id")
            .agg(F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("copies") >= 2))


def email_conflicts(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Email keys (trimmed, lower-cased) shared by two or more user ids, with the ids in order."""
    users = raw_zone(spark, tables_dir).read("users", run_date)
    pairs = (users.filter(F.col("user_id").isNotNull() & F.col("email").isNotNull())
             .select(email_key("email").alias("email_key"), "user_id").distinct())
    return (pairs.groupBy("email_key")
            .agg(F.count(F.lit(1)).alias("users"), F.sort_array(F.collect_list("user_id")).alias("user_ids"))
            .filter(F.col("users") >= 2))


def status_spelling_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw status spelling per run date with its cleaned value and whether the models count it."""
    orders = raw_zone(spark, tables_dir).history("orders")
    counted = orders.groupBy("run_date", "order_status").agg(F.count(F.lit(1)).alias("rows"))
    clean = clean_status("order_status")
    return counted.select(
        "run_date", "order_status", clean.alias("clean_status"), "rows",
        F.coalesce(clean.isin(*RECOGNIZED_STATUSES), F.lit(False)).alias("recognized"))


def snapshot_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and NULL ids of every landed users and orders snapshot."""
    tables = SourceTables(spark, tables_dir)

    def inventory(name: str, table: str, id_col: str) -> DataFrame:
        return (tables.table(table).groupBy("run_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(id_col).alias("distinct_ids"),
            F.count_if(F.col(id_col).isNull()).alias("null_ids"))
            .select(F.lit(name).alias("table_name"), "run_date", "rows", "distinct_ids", "null_ids"))

    users = inventory("users", "user_snapshots", "user_id")
    return users.unionByName(inventory("orders", "order_snapshots", "order_id"))
