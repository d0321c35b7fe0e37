"""Run the gold models on the shared star-schema tables through a fixed column binding.

``customer`` and ``orders`` become the source ``users`` and ``orders``: statuses,
amounts below the VIP threshold and times of day are derived from their columns
so that every segment and status is exercised, and some buyers have no orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import COMPLETED
from strata.plans.marts import dim_users_model, is_status, zero_money
from strata.plans.staging import stg_orders_model, stg_users_model
from strata.sources.snapshots import SourceTables

# Orders of buyers whose key leaves this remainder modulo 50 are left out, so
# that some customers have no orders at all.
SKIPPED_BUYER_REMAINDER = 7


def bind_users(customer: DataFrame) -> DataFrame:
    """customer -> users (user_id, full_name, email, signup_date)."""
    return customer.select(
        F.col("c_custkey").alias("user_id"),
        F.col("c_name").alias("full_name"),
        F.concat(F.replace(F.col("c_name"), F.lit("#"), F.lit(".")), F.lit("@"), F.col("c_mktsegment"),
                 F.lit(".Example.com")).alias("email"),
        F.expr("timestamp_ntz'1994-01-01 00:00:00' + "
               "make_dt_interval(cast(c_custkey % 365 as int), cast(c_custkey % 24 as int))").alias("signup_date"),
    )


def bind_orders(orders: DataFrame) -> DataFrame:
    """orders -> orders (order_id, user_id, order_status, order_amount, created_at)."""
    return orders.filter(F.col("o_custkey") % 50 != SKIPPED_BUYER_REMAINDER).select(
        F.col("o_orderkey").alias("order_id"),
        F.col("o_custkey").alias("user_id"),
        F.when(F.col("o_orderstatus") == "F", "Completed").when(F.col("o_orderstatus") == "O", "pending")
         .otherwise("CANCELLED").alias("order_status"),
        F.expr("cast((cast(round(o_totalprice * 100) as bigint) div 4000) * 0.01 as decimal(18,2))")
         .alias("order_amount"),
        F.expr("o_orderdate + make_dt_interval(0, 0, 0, o_orderkey % 86400)").alias("created_at"),
    )


def bound_dim_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer dimension over the bound tables: one row per customer."""
    tables = SourceTables(spark, tables_dir)
    users = stg_users_model(bind_users(tables.table("customer")))
    orders = stg_orders_model(bind_orders(tables.table("orders")))
    return dim_users_model(users, orders).select(
        "user_id", "total_orders", "completed_orders", "lifetime_spend", "first_order_date",
        "most_recent_order_date", "customer_segment")


def bound_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sales fact over the bound orders, with the average as a double."""
    orders = stg_orders_model(bind_orders(SourceTables(spark, tables_dir).table("orders")))
    done = is_status(COMPLETED)
    completed_amount = F.when(done, F.col("order_amount"))
    return orders.groupBy("order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_buyers"),
        F.count_if(done).alias("completed_orders"),
        F.count_if(is_status("CANCELLED")).alias("cancelled_orders"),
        F.count_if(is_status("PENDING")).alias("pending_orders"),
        zero_money(F.sum(completed_amount)).alias("total_revenue"),
        F.coalesce(F.sum(completed_amount).cast("double") / F.count(completed_amount), F.lit(0.0))
         .alias("average_order_value"),
    )


__all__ = ["bind_orders", "bind_users", "bound_daily_sales", "bound_dim_users"]
