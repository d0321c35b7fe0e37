"""Buyers over time: exact counts for any period, overlap between months, and time to the second order.

Each job first reduces the orders to one small, mergeable summary per day or month, which is kept in the lake; every
further question is answered from the summaries.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import calendar_date
from strata.plans.pipeline import DEFAULT_RUN_DATE, open_lake, raw_zone
from strata.sources.lake import Lake
from strata.sources.snapshots import as_date

PERIODS = (1, 7, 30)
# log2 of the number of hashes that a theta sketch keeps: a standard error of about 0.6% of the buyers of both months.
OVERLAP_LG_K = 15
EPOCH = dt.date(1970, 1, 1)


def _dated_buyers(orders: DataFrame) -> DataFrame:
    return orders.select(calendar_date("created_at").alias("order_date"), "user_id").filter("order_date IS NOT NULL")


def daily_buyer_bitmaps(orders: DataFrame) -> DataFrame:
    """(order_date, bucket, buyers): one bitmap of 32,768 neighbouring user ids per order date and bucket with buyers.

    An order date whose buyers are all unknown has one empty bitmap with a NULL bucket.
    """
    return _dated_buyers(orders).groupBy("order_date", F.bitmap_bucket_number("user_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("buyers"))


def buyers_between(bitmaps: DataFrame, start, end) -> DataFrame:
    """One row ``buyers``: distinct buyers with an order from ``start`` to ``end``, both included."""
    within = bitmaps.filter(F.col("order_date").between(F.lit(as_date(start)), F.lit(as_date(end))) & F.col("bucket").isNotNull())
    merged = within.groupBy("bucket").agg(F.bitmap_count(F.bitmap_or_agg("buyers")).alias("n"))
    return merged.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("buyers"))


def _count_periods(days: np.ndarray, periods: tuple[int, ...]):
    """Buyers of one bucket in the periods that end on each of ``days`` (days since 1970, ascending)."""

    def count(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("day")
        own = bucket["day"].to_numpy()
        maps = np.stack([np.frombuffer(b, np.uint64) for b in bucket["buyers"].to_pylist()])
        last = np.searchsorted(own, days, "right")
        found = {}
        for length in periods:
            first = np.searchsorted(own, days - length, "right")
            found[f"n{length}"] = [int(np.bitwise_count(np.bitwise_or.reduce(maps[a:b])).sum()) if b > a else 0
                                   for a, b in zip(first.tolist(), last.tolist(), strict=True)]
        some = np.array(found[f"n{max(periods)}"]) > 0
        return pa.table({"day": days, **found}).filter(pa.array(some))

    return count


def period_buyers(bitmaps: DataFrame, periods: tuple[int, ...] = PERIODS) -> DataFrame:
    """Per order date, distinct buyers of the last 1, 7 and 30 days (or other ``periods``) that end with it.

    A bucket holds every user id of its range, so each bitmap is shuffled once and buckets simply add up.
    """
    day = F.date_diff("order_date", F.lit(EPOCH))
    dates = bitmaps.select("order_date").distinct()
    days = np.sort(dates.select(day.alias("day")).toArrow()["day"].to_numpy())  # at most one entry per calendar day
    names = [f"n{p}" for p in periods]
    counted = (bitmaps.filter("bucket IS NOT NULL").select("bucket", day.alias("day"), "buyers").groupBy("bucket")
               .applyInArrow(_count_periods(days, periods), "day int, " + ", ".join(f"{n} bigint" for n in names))
               .groupBy(F.date_add(F.lit(EPOCH), "day").alias("order_date")).agg(*(F.sum(n).alias(n) for n in names)))
    return dates.join(counted, "order_date", "left").select(
        "order_date", *(F.coalesce(f"n{p}", F.lit(0)).cast("bigint").alias(f"buyers_{p}d") for p in periods))


def active_buyers(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """Distinct buyers of the last 1, 7 and 30 days for every order date, from the stored bitmaps."""
    lake = open_lake(spark, lake_root, "buyers")
    lake.publish(daily_buyer_bitmaps(raw_zone(spark, tables_dir).read("orders", run_date)), "gold", "daily_buyers", run_date)
    return period_buyers(lake.read("gold", "daily_buyers", run_date))


def count_buyers(lake: Lake, start, end, run_date=DEFAULT_RUN_DATE) -> int:
    """Exact distinct buyers of any period, from the stored bitmaps of ``run_date``."""
    return buyers_between(lake.read("gold", "daily_buyers", run_date), start, end).first().buyers


def monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """(month, buyers): a theta sketch of each calendar month's distinct buyers."""
    return (_dated_buyers(orders).filter("user_id IS NOT NULL").groupBy(F.trunc("order_date", "month").alias("month"))
            .agg(F.theta_sketch_agg("user_id", OVERLAP_LG_K).alias("buyers")))


def month_overlaps(sketches: DataFrame) -> DataFrame:
    """For every pair of months, estimated buyers of both, of the earlier one only and of the later one only."""
    months = [r.month for r in sketches.select("month").collect()]  # one entry per calendar month
    later = F.filter(F.array(*map(F.lit, months)).cast("array<date>"), lambda m: m > F.col("month_a"))
    pairs = (sketches.select(F.col("month").alias("month_a"), F.col("buyers").alias("a")).withColumn("month_b", F.explode(later))
             .join(sketches.select(F.col("month").alias("month_b"), F.col("buyers").alias("b")), "month_b"))

    def estimate(sketch, name: str):
        return F.theta_sketch_estimate(sketch).cast("double").alias(name)

    return pairs.select("month_a", "month_b", estimate(F.theta_intersection("a", "b"), "buyers_both"),
                        estimate(F.theta_difference("a", "b"), "buyers_only_a"), estimate(F.theta_difference("b", "a"), "buyers_only_b"))


def buyer_overlap(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """Shared and separate buyers of every two months, estimated from one stored sketch per month."""
    lake = open_lake(spark, lake_root, "buyers")
    lake.publish(monthly_buyer_sketches(raw_zone(spark, tables_dir).read("orders", run_date)), "gold", "monthly_buyers", run_date)
    return month_overlaps(lake.read("gold", "monthly_buyers", run_date))


def days_to_second_order(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE) -> DataFrame:
    """Share of buyers who have not ordered again after so many days (a Kaplan-Meier estimate).

    Buyers who have not returned count as at risk for as long as they could be watched. Orders shrink to one
    row per buyer and day before each buyer's first two days are picked, and to one row per number of days
    before the running totals.
    """
    buyers = _dated_buyers(raw_zone(spark, tables_dir).read("orders", run_date)).filter("user_id IS NOT NULL")
    first = buyers.groupBy("user_id").agg(F.min("order_date").alias("first_day"))
    end = buyers.agg(F.max("order_date")).first()[0]
    second = (buyers.distinct().join(first, "user_id").groupBy("user_id", "first_day")
              .agg(F.min(F.when(F.col("order_date") > F.col("first_day"), F.col("order_date"))).alias("second_day")))
    until = F.coalesce("second_day", F.lit(end).cast("date"))
    per_day = second.groupBy(F.date_diff(until, F.col("first_day")).cast("int").alias("days")).agg(
        F.count("*").alias("left"), F.count("second_day").alias("returned"))
    # One row per number of days, so these running totals stay small whatever the number of buyers.
    onward, upward = Window.orderBy(F.desc("days")), Window.orderBy("days")
    watched = per_day.withColumn("at_risk", F.sum("left").over(onward)).filter("returned > 0")
    return watched.select("days", "at_risk", "returned",
                          F.product(1 - F.col("returned") / F.col("at_risk")).over(upward).alias("share_not_returned"))
