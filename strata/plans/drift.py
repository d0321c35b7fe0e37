"""Drift of order amounts between run dates, from one quantile sketch per run date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.neighbours import next_run_date
from strata.plans.pipeline import open_lake, raw_zone
from strata.sources.snapshots import RUN_DATE

# Sketch size: a rank error of about 0.2%. Distances are read off at every 0.2% of either distribution.
RANK_K = 4000
STEPS = 500


def summarize_amounts(orders: DataFrame, dates: list) -> DataFrame:
    """(run_date, rows, amounts, new_rows, new_amounts): counts and sketches of all amounts and of newly landed orders'.

    An order is new if the run date before does not hold its id; on the first run date none is.
    """
    amount = F.col("order_amount").cast("double")
    held = (orders.filter("order_id IS NOT NULL").select(next_run_date(dates).alias(RUN_DATE), "order_id").distinct()
            .withColumn("known", F.lit(True)))
    rows = orders.filter("order_amount IS NOT NULL").join(held, [RUN_DATE, "order_id"], "left")
    new = F.when(F.col("order_id").isNotNull() & F.col("known").isNull() & (F.col(RUN_DATE) != F.lit(min(dates))), amount)
    return rows.groupBy(RUN_DATE).agg(
        F.count("*").alias("rows"), F.kll_sketch_agg_double(amount, RANK_K).alias("amounts"),
        F.count(new).alias("new_rows"), F.kll_sketch_agg_double(new, RANK_K).alias("new_amounts"))


def largest_share_difference(one: str, other: str) -> Column:
    """The largest difference between the shares of two sketches at or below any value."""
    steps = F.array(*(F.lit(i / STEPS) for i in range(STEPS + 1)))
    a, b = (F.kll_sketch_get_quantile_double(sketch, steps) for sketch in (one, other))

    def at_most(quantiles: Column, value: Column) -> Column:
        return F.greatest(F.size(F.filter(quantiles, lambda q: q <= value)) - 1, F.lit(0)) / STEPS

    return F.array_max(F.transform(F.array_union(a, b), lambda v: F.abs(at_most(a, v) - at_most(b, v))))


def order_amount_drift(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """How unlike the amounts of newly landed orders are to those of the run date before, from 0 to 1.

    The sketches are kept in the lake; comparing two run dates reads no orders.
    """
    raw, lake = raw_zone(spark, tables_dir), open_lake(spark, lake_root, "amounts")
    dates = raw.run_dates("orders")
    lake.publish_by_date(summarize_amounts(raw.history("orders"), dates), "gold", "amount_summaries", dates, count_rows=False)
    stored = lake.history("gold", "amount_summaries", dates[0], dates[-1])
    # One row per run date on both sides.
    pairs = spark.createDataFrame(list(zip(dates[1:], dates)), "run_date date, previous date")
    now = stored.select(RUN_DATE, "new_rows", "new_amounts")
    before = stored.select(F.col(RUN_DATE).alias("previous"), F.col("rows").alias("earlier_rows"), "amounts")
    zero = F.lit(0).cast("bigint")
    both = pairs.join(now, RUN_DATE, "left").join(before, "previous", "left")
    return both.select(RUN_DATE, F.coalesce("new_rows", zero).alias("new_rows"), F.coalesce("earlier_rows", zero).alias("earlier_rows"),
                       F.when((F.col("new_rows") > 0) & (F.col("earlier_rows") > 0), largest_share_difference("new_amounts", "amounts"))
                       .alias("distance"))
