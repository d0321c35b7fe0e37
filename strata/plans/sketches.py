"""Estimates over one run date's orders: distinct buyers, amount quantiles and heavy buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import COMPLETED
from strata.operators.sketches import heavy_hitters
from strata.plans.pipeline import DEFAULT_RUN_DATE, raw_zone
from strata.plans.staging import stg_orders_model

# log2 of the number of HyperLogLog buckets: a relative standard error of about
# 0.8%, so a 5% band is over six standard errors. Small groups are counted
# exactly (the sketch keeps a list of hashed values until it fills up).
BUYERS_LG_K = 14
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_daily_buyers(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per order date: estimated distinct buyers (mergeable HyperLogLog sketch) and the exact row count.

    Each task builds one small sketch per date and only sketches are shuffled,
    whatever the number of buyers or the share of the busiest one.
    """
    orders = stg_orders_model(raw_zone(spark, tables_dir).read("orders", run_date))
    return orders.groupBy("order_date").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", BUYERS_LG_K)).cast("double").alias("buyers_estimate"),
        F.count(F.lit(1)).alias("rows"))


def order_amount_quantiles(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Per order date: median, 90th and 99th percentile of completed, non-NULL amounts."""
    orders = stg_orders_model(raw_zone(spark, tables_dir).read("orders", run_date))
    done = orders.filter((F.col("clean_order_status") == COMPLETED) & F.col("order_amount").isNotNull())
    q = F.percentile_approx(F.col("order_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return done.groupBy("order_date").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "order_date", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def heavy_buyers(spark: SparkSession, tables_dir: str, share: float = 0.01, report_share: float = 0.0075) -> DataFrame:
    """Buyer ids holding a large share of all order rows across every snapshot.

    Every buyer with at least ``share`` of all rows is reported, none below
    ``report_share``; counts are exact.
    """
    orders = raw_zone(spark, tables_dir).history("orders").select("user_id")
    return heavy_hitters(orders, "user_id", share, report_share)
