"""Keeping the daily sales fact up to date from run date to run date, and finding what changed between snapshots.

Full copies of the orders table arrive every run date, but few order dates change. Each published fact
therefore keeps a summary of the orders behind every order date. The next run date summarizes its own orders in one light
pass, recomputes the fact only where the summaries differ and carries the other order dates over.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import calendar_date
from strata.operators.content import SUMMARY, merge_summaries, same_content, summarize, summary_struct
from strata.operators.neighbours import next_run_date, previous_run_date
from strata.plans.marts import daily_measures
from strata.plans.pipeline import open_lake, raw_zone
from strata.plans.staging import stg_orders_model
from strata.sources.lake import Lake, Published
from strata.sources.snapshots import RUN_DATE, as_date

FACT = "daily_sales_carried"
# The orders columns that the fact's measures depend on.
MEASURED = ("order_id", "user_id", "order_status", "order_amount")
MEASURES = ("total_orders", "unique_buyers", "completed_orders", "cancelled_orders", "pending_orders", "total_revenue",
            "average_order_value")


def carry_daily_sales(lake: Lake, orders: DataFrame, run_date, previous=None) -> Published:
    """Publish the whole fact of ``run_date``, recomputing only order dates whose orders differ from ``previous``.

    ``previous`` is an earlier run date with a published fact; without one every order date is computed. Order dates
    without orders are left out. ``last_touched`` is the latest run date that changed an order date.
    """
    run_date = as_date(run_date)
    orders = orders.withColumn("order_date", calendar_date("created_at"))
    content = orders.groupBy("order_date").agg(*summarize(MEASURED)).select("order_date", summary_struct().alias("content"))
    if previous is None:
        carried, touched = None, content
    else:
        # One row per order date on both sides; NULL is an order date of its own.
        before = lake.read("gold", FACT, previous).withColumnsRenamed({"order_date": "date_before", "content": "content_before"})
        compared = content.join(before, F.col("order_date").eqNullSafe(F.col("date_before")), "left")
        same = same_content("content", "content_before")
        carried = compared.filter(same).select("order_date", "content", "last_touched", *MEASURES)
        touched = compared.filter(~same).select("order_date", "content")
    touched = touched.withColumnRenamed("order_date", "touched_date").withColumn("last_touched", F.lit(run_date))
    changed = stg_orders_model(orders).join(touched.select("touched_date"), F.col("order_date").eqNullSafe(F.col("touched_date")), "left_semi")
    measured = changed.groupBy("order_date").agg(*daily_measures())
    fact = (measured.join(touched, F.col("order_date").eqNullSafe(F.col("touched_date")))
            .select("order_date", "content", "last_touched", *MEASURES))
    return lake.publish(fact if carried is None else carried.unionByName(fact), "gold", FACT, run_date)


def incremental_daily_sales(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Daily sales fact of the latest run date, carried forward through all run dates.

    Run dates that the lake already holds are not computed again.
    """
    raw, lake = raw_zone(spark, tables_dir), open_lake(spark, lake_root, "carried")
    previous: dt.date | None = None
    for run_date in raw.run_dates("orders"):
        if not lake.exists("gold", FACT, run_date):
            carry_daily_sales(lake, raw.read("orders", run_date, check=False), run_date, previous)
        previous = run_date
    return lake.read("gold", FACT, previous).select("order_date", "last_touched", *MEASURES)


# -- changed ranges ----------------------------------------------------------
RANGE_IDS = 10
BRANCHES = 100  # ranges that make up one range of the level above
LEVELS = 4


def _range(ids: str, width: int):
    """The largest multiple of ``width`` that is not above the id."""
    return F.col(ids) - F.pmod(F.col(ids), F.lit(width).cast("bigint"))


def summarize_ranges(snapshots: DataFrame, width: int = RANGE_IDS, branches: int = BRANCHES, levels: int = LEVELS) -> DataFrame:
    """(run_date, level, range_start, rows, sum_a, sum_b): content of every order id range, level 0 being the finest.

    Rows without an id form one range with a NULL start on every level. Each level is added up from the one below.
    """
    columns = [c for c in snapshots.columns if c != RUN_DATE]
    level = (snapshots.withColumn("range_start", _range("order_id", width)).groupBy(RUN_DATE, "range_start")
             .agg(*summarize(columns)).withColumn("level", F.lit(0)))
    tree = level
    for depth in range(1, levels):
        level = (level.withColumn("range_start", _range("range_start", width * branches**depth))
                 .groupBy(RUN_DATE, "range_start").agg(*merge_summaries()).withColumn("level", F.lit(depth)))
        tree = tree.unionByName(level)
    return tree.select(RUN_DATE, "level", "range_start", *SUMMARY)


def differing_ranges(tree: DataFrame, dates: list, width: int = RANGE_IDS, branches: int = BRANCHES, levels: int = LEVELS) -> DataFrame:
    """Finest ranges whose content differs between neighbouring run dates, with the rows of both.

    The search starts at the widest ranges and looks only inside those that differ, so
    it reads little of the finest level when little has changed.
    """
    parents = None
    for depth in reversed(range(levels)):
        level = tree.filter(F.col("level") == depth)
        # Every summary counts for its own run date and, as the one before, for the next run date.
        sides = F.array(F.struct(F.col(RUN_DATE).alias("at"), F.lit(True).alias("current")),
                        F.struct(next_run_date(dates).alias("at"), F.lit(False).alias("current")))
        placed = (level.select("range_start", summary_struct().alias("content"), F.explode(sides).alias("side"))
                  .select(F.col("side.at").alias(RUN_DATE), "side.current", "range_start", "content")
                  .filter(previous_run_date(dates).isNotNull()))
        if parents is not None:
            inside = _range("range_start", width * branches**(depth + 1))
            placed = (placed.withColumn("parent", inside).join(
                parents, (F.col(RUN_DATE) == F.col("parent_date")) & F.col("parent").eqNullSafe(F.col("parent_start")), "left_semi"))
        pairs = placed.groupBy(RUN_DATE, "range_start").agg(
            F.max(F.when(F.col("current"), F.col("content"))).alias("now"), F.max(F.when(~F.col("current"), F.col("content"))).alias("before"))
        differing = pairs.filter(~same_content("now", "before"))
        parents = differing.select(F.col(RUN_DATE).alias("parent_date"), F.col("range_start").alias("parent_start"))
    zero = F.lit(0).cast("bigint")
    return differing.select(previous_run_date(dates).alias("previous_run_date"), RUN_DATE, "range_start",
                            F.coalesce("before.rows", zero).alias("previous_rows"), F.coalesce("now.rows", zero).alias("rows"))


def changed_order_ranges(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Order id ranges in which neighbouring snapshots of the orders table differ.

    The summaries are kept in the lake, so two copies can be compared without reading either.
    """
    raw, lake = raw_zone(spark, tables_dir), open_lake(spark, lake_root, "order-ranges")
    dates = raw.run_dates("orders")
    lake.publish_by_date(summarize_ranges(raw.history("orders")), "silver", "order_range_content", dates, count_rows=False)
    return differing_ranges(lake.history("silver", "order_range_content", dates[0], dates[-1]), dates)
