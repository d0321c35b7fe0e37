"""Analyses across run dates: dimension history, segments, restatements, deletes, late orders, diffs.

Run dates are few, so their ordered list is read once and neighbours are
looked up with a literal map (:mod:`strata.operators.neighbours`) inside each
task. Every comparison of neighbouring snapshots is then an equi-join on
``(run_date, id)`` with the earlier side shifted to its next run date, so no
join ever pairs rows within a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import COMPLETED, customer_segment, strip_outer_spaces
from strata.operators.dedup import deduplicate, latest_first
from strata.operators.neighbours import next_run_date, previous_run_date
from strata.plans.marts import completed_spend, dim_users_model, zero_money
from strata.plans.pipeline import open_lake, raw_zone
from strata.plans.staging import stg_orders_model, stg_users_model
from strata.sources.snapshots import RUN_DATE, as_date

DIM_HISTORY_COLUMNS = ("run_date", "user_id", "total_orders", "completed_orders", "lifetime_spend", "customer_segment")


def _common_dates(raw) -> list:
    return sorted(set(raw.run_dates("users")) & set(raw.run_dates("orders")))


def dimension_history(raw, dates) -> DataFrame:
    """Customer dimension of every run date in ``dates``, computed in one pass keyed by run date."""
    dates = list(dates)
    users = raw.history("users", dates[0], dates[-1]).filter(F.col(RUN_DATE).isin(dates))
    orders = raw.history("orders", dates[0], dates[-1]).filter(F.col(RUN_DATE).isin(dates))
    return dim_users_model(stg_users_model(users, (RUN_DATE,)), stg_orders_model(orders, (RUN_DATE,)), (RUN_DATE,))


def dim_users_history(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Customer dimension for every run date with both snapshots, each date published under itself."""
    raw = raw_zone(spark, tables_dir)
    dates = _common_dates(raw)
    lake = open_lake(spark, lake_root, "history")
    lake.publish_by_date(dimension_history(raw, dates), "gold", "dim_users", dates, count_rows=False)
    stored = lake.history("gold", "dim_users", dates[0], dates[-1]).filter(F.col(RUN_DATE).isin(dates))
    return stored.select(*DIM_HISTORY_COLUMNS)


def segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension rows per spend segment for every run date with both snapshots."""
    raw = raw_zone(spark, tables_dir)
    dim = dimension_history(raw, _common_dates(raw))
    return dim.groupBy(RUN_DATE, "customer_segment").agg(F.count(F.lit(1)).alias("users"))


SEGMENT_CODES = ("Inactive", "Active", "VIP")


def segment_migration(spark: SparkSession, tables_dir: str, previous_run_date="2026-08-10",
                      run_date="2026-08-11") -> DataFrame:
    """Users per (segment before, segment after) between two run dates; 'Absent' where a user is missing.

    Both dates are read in one pass per table; segments are carried as small
    integer codes so every aggregation is a hash aggregate, and each user's
    pair of segments is formed by one aggregation per user instead of a join.
    """
    raw = raw_zone(spark, tables_dir)
    before, after = as_date(previous_run_date), as_date(run_date)
    both = [before, after]
    users = (raw.history("users", before, after).filter(F.col(RUN_DATE).isin(both) & F.col("user_id").isNotNull())
             .select(RUN_DATE, "user_id").distinct())
    orders = stg_orders_model(raw.history("orders", before, after), (RUN_DATE,)).filter(
        F.col(RUN_DATE).isin(both) & F.col("user_id").isNotNull())
    spend = orders.groupBy(RUN_DATE, "user_id").agg(completed_spend().alias("spend"))
    segment = customer_segment("spend")
    code = F.when(segment == "VIP", 2).when(segment == "Active", 1).otherwise(0)
    coded = users.join(spend, [RUN_DATE, "user_id"], "left").select(RUN_DATE, "user_id", code.alias("code"))
    pairs = coded.groupBy("user_id").agg(
        F.max(F.when(F.col(RUN_DATE) == F.lit(before), F.col("code"))).alias("from_code"),
        F.max(F.when(F.col(RUN_DATE) == F.lit(after), F.col("code"))).alias("to_code"))
    names = F.create_map(*[x for i, n in enumerate(SEGMENT_CODES) for x in (F.lit(i), F.lit(n))])
    counted = pairs.groupBy("from_code", "to_code").agg(F.count(F.lit(1)).alias("users"))
    def named(code: str):
        return F.coalesce(F.try_element_at(names, F.col(code)), F.lit("Absent"))

    return counted.select(named("from_code").alias("from_segment"), named("to_code").alias("to_segment"), "users")


def fact_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date and order date, completed rows and revenue that differ from the previous run date's.

    The daily figures are computed once; each row is then emitted twice, as
    the current figures of its run date and as the previous figures of the
    next run date, and regrouped by (run date, order date). A second
    aggregation replaces a self-join, so the orders history is scanned once.
    """
    raw = raw_zone(spark, tables_dir)
    dates = raw.run_dates("orders")
    orders = stg_orders_model(raw.history("orders"), (RUN_DATE,)).filter(F.col("order_date").isNotNull())
    daily = orders.groupBy(RUN_DATE, "order_date").agg(
        F.count_if(F.col("clean_order_status") == COMPLETED).alias("completed"),
        completed_spend().alias("revenue"))
    roles = F.array(
        F.struct(F.col(RUN_DATE).alias("key"), F.lit(True).alias("current"), "completed", "revenue"),
        F.struct(next_run_date(dates).alias("key"), F.lit(False).alias("current"), "completed", "revenue"))
    placed = (daily.select("order_date", F.explode(roles).alias("r"))
              .select(F.col("r.key").alias(RUN_DATE), "order_date", "r.current", "r.completed", "r.revenue")
              .filter(previous_run_date(dates).isNotNull()))
    zero = F.lit(0).cast("decimal(28,2)")
    compared = placed.groupBy(RUN_DATE, "order_date").agg(
        F.coalesce(F.sum(F.when(~F.col("current"), F.col("completed"))), F.lit(0)).cast("bigint")
        .alias("previous_completed"),
        F.coalesce(F.sum(F.when(F.col("current"), F.col("completed"))), F.lit(0)).cast("bigint").alias("completed"),
        F.coalesce(F.sum(F.when(~F.col("current"), F.col("revenue"))), zero).cast("decimal(28,2)")
        .alias("previous_revenue"),
        F.coalesce(F.sum(F.when(F.col("current"), F.col("revenue"))), zero).cast("decimal(28,2)").alias("revenue"))
    return (compared.filter((F.col("completed") != F.col("previous_completed"))
                            | (F.col("revenue") != F.col("previous_revenue")))
            .select(RUN_DATE, previous_run_date(dates).alias("previous_run_date"), "order_date", "previous_completed",
                    "completed", "previous_revenue", "revenue",
                    (F.col("revenue") - F.col("previous_revenue")).cast("decimal(29,2)").alias("revenue_change")))


def deleted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders held by a snapshot and missing from the next one; one row per disappearance.

    Copies are removed map-side first (distinct (run date, order) pairs), so
    a hot order id never reaches one task with all its rows; the ``lead``
    window over each order's run dates then runs on the reduced pairs.
    """
    raw = raw_zone(spark, tables_dir)
    dates = raw.run_dates("orders")
    ids = raw.history("orders").filter(F.col("order_id").isNotNull()).select(RUN_DATE, "order_id").distinct()
    following = F.lead(RUN_DATE).over(Window.partitionBy("order_id").orderBy(RUN_DATE))
    gone = next_run_date(dates)
    return (ids.withColumn("following", following)
            .filter(gone.isNotNull() & ~gone.eqNullSafe(F.col("following")))
            .select("order_id", F.col(RUN_DATE).alias("last_run_date"), gone.alias("gone_run_date")))


def late_arriving_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders first seen in a snapshot although placed before the previous snapshot's run date."""
    raw = raw_zone(spark, tables_dir)
    dates = raw.run_dates("orders")
    # Two hash aggregations, each combined map-side before its shuffle: the earliest
    # order time per (order, run date), then per order the earliest run date and that
    # date's earliest time.
    orders = raw.history("orders").filter(F.col("order_id").isNotNull()).select("order_id", RUN_DATE, "created_at")
    per_date = orders.groupBy("order_id", RUN_DATE).agg(F.min("created_at").alias("created_at"))
    seen = per_date.groupBy("order_id").agg(
        F.min_by("created_at", RUN_DATE).alias("created_at"), F.min(RUN_DATE).alias("first_run_date"))
    before = previous_run_date(dates, "first_run_date")
    return (seen.filter(F.col("created_at").isNotNull() & before.isNotNull()
                        & (F.col("created_at") < before.cast("timestamp_ntz")))
                .select("order_id", "created_at", "first_run_date",
                        F.date_diff("first_run_date", F.col("created_at").cast("date")).cast("int").alias("days_late")))


def late_order_revenue_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders and revenue that each run date added to past order dates through late-arriving orders.

    Rows shrink to one per order, run date and order date first. Each order's earliest
    run date then comes from a window over those few rows.
    """
    raw = raw_zone(spark, tables_dir)
    dates = raw.run_dates("orders")
    orders = stg_orders_model(raw.history("orders"), (RUN_DATE,)).filter(F.col("order_id").isNotNull())
    daily = orders.groupBy("order_id", RUN_DATE, "order_date").agg(
        F.count_if(F.col("clean_order_status") == COMPLETED).alias("completed_orders"),
        completed_spend().alias("revenue"))
    by_order = Window.partitionBy("order_id")
    first = daily.withColumn("first_seen", F.min(RUN_DATE).over(by_order)).filter(F.col(RUN_DATE) == F.col("first_seen"))
    # A time before midnight of a day is a date before that day.
    late = (first.withColumn("placed", F.min("order_date").over(by_order))
            .filter(F.col("placed") < previous_run_date(dates)))
    return late.groupBy(RUN_DATE, "order_date").agg(
        F.count(F.lit(1)).alias("late_orders"), F.sum("completed_orders").alias("completed_orders"),
        F.sum("revenue").cast("decimal(28,2)").alias("added_revenue"))


def gold_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run date, completed revenue of the fact and of the dimension, and the three causes of their difference.

    The dimension leaves out revenue without a buyer or of unknown buyers, and counts a buyer's
    revenue once for each of the buyer's users rows.
    """
    raw = raw_zone(spark, tables_dir)
    both = F.col(RUN_DATE).isin(_common_dates(raw))
    spend = (stg_orders_model(raw.history("orders").filter(both), (RUN_DATE,))
             .groupBy(RUN_DATE, "user_id").agg(completed_spend().alias("revenue")))
    rows = (raw.history("users").filter(both & F.col("user_id").isNotNull())
            .groupBy(RUN_DATE, "user_id").agg(F.count(F.lit(1)).alias("copies")))
    known, no_buyer = F.col("copies").isNotNull(), F.col("user_id").isNull()
    parts = {
        "fact_revenue": F.col("revenue"),
        "dimension_spend": F.when(known, F.col("revenue") * F.col("copies")),
        "no_buyer_revenue": F.when(no_buyer, F.col("revenue")),
        "unknown_buyer_revenue": F.when(~no_buyer & ~known, F.col("revenue")),
        "repeated_user_spend": F.when(known, F.col("revenue") * (F.col("copies") - 1)),
    }
    return spend.join(rows, [RUN_DATE, "user_id"], "left").groupBy(RUN_DATE).agg(
        *(zero_money(F.sum(part), "decimal(38,2)").cast("decimal(38,2)").alias(name) for name, part in parts.items()))


def orders_with_buyer_asof(spark: SparkSession, tables_dir: str, run_date="2026-08-12") -> DataFrame:
    """Every orders row with its buyer's email and country as of the order date, or else as first known.

    A users row is valid from its run date to the buyer's next one, the first from the beginning of time.
    Validity is looked up once per distinct buyer and order date. Orders then join on both, which
    spreads a buyer with very many orders.
    """
    raw = raw_zone(spark, tables_dir)
    orders = raw.read("orders", run_date).select("order_id", "user_id", "created_at", "order_amount",
                                                 F.col("created_at").cast("date").alias("order_date"))
    users = deduplicate(raw.history("users"), [RUN_DATE, "user_id"], latest_first("updated_at", "email", "country_code"),
                        keep_null_keys=False)
    in_order = Window.partitionBy("user_id").orderBy(RUN_DATE)
    versions = users.select(
        "user_id", F.col(RUN_DATE).alias("buyer_run_date"), F.col("email").alias("buyer_email"),
        F.col("country_code").alias("buyer_country"), F.lag(RUN_DATE).over(in_order).isNull().alias("first"),
        F.lead(RUN_DATE).over(in_order).alias("until"))
    valid = ((F.col("first") | (F.col("buyer_run_date") <= F.col("order_date")))
             & (F.col("until").isNull() | (F.col("order_date") < F.col("until"))))
    wanted = orders.select("user_id", "order_date").dropna().distinct()
    found = (wanted.join(versions.withColumnRenamed("user_id", "buyer"), (F.col("user_id") == F.col("buyer")) & valid)
             .select("user_id", "order_date", "buyer_run_date", "buyer_email", "buyer_country"))
    return orders.join(found, ["user_id", "order_date"], "left").select(
        "order_id", "user_id", "created_at", "order_amount", "buyer_run_date", "buyer_email", "buyer_country")


def order_status_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per (old status, new status) between neighbouring snapshots, unchanged pairs left out.

    The latest row per (run date, order) is kept with a per-key limit that
    Spark applies map-side before the shuffle, so copies of a hot order never
    gather in one task; the status of the same order in the previous snapshot
    (``lag``) is then a window over the reduced rows.
    """
    raw = raw_zone(spark, tables_dir)
    dates = raw.run_dates("orders")
    orders = raw.history("orders").filter(F.col("order_id").isNotNull())
    latest = deduplicate(orders, [RUN_DATE, "order_id"],
                         [F.col("updated_at").desc_nulls_last(), F.col("order_status").asc_nulls_last()],
                         keep_null_keys=False)
    status = latest.select(RUN_DATE, "order_id", F.upper(strip_outer_spaces("order_status")).alias("to_status"))
    by_order = Window.partitionBy("order_id").orderBy(RUN_DATE)
    paired = status.select("*", F.lag(RUN_DATE).over(by_order).alias("seen_before"),
                           F.lag("to_status").over(by_order).alias("from_status"))
    changed = paired.filter(F.col("seen_before").eqNullSafe(previous_run_date(dates))
                            & F.col("seen_before").isNotNull()
                            & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    return (changed.groupBy(F.col("seen_before").alias("previous_run_date"), RUN_DATE, "from_status", "to_status")
            .agg(F.count(F.lit(1)).alias("orders")))


def _flag(name: str):
    return F.col(name).cast("int")


def user_snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users added, removed, changed and unchanged between neighbouring users snapshots.

    Repeated rows are removed map-side first (distinct rows); the reduced rows
    are then placed by user id once, and each user's content per run date (its
    distinct rows, sorted) and its neighbours in the previous and next
    snapshots (``lag``/``lead``) are computed on that partitioning.
    """
    raw = raw_zone(spark, tables_dir)
    dates = raw.run_dates("users")
    users = raw.history("users").filter(F.col("user_id").isNotNull())
    content = (users.select(RUN_DATE, "user_id", "full_name", "email", "signup_date").distinct()
               .repartition("user_id")
               .groupBy(RUN_DATE, "user_id")
               .agg(F.array_sort(F.collect_list(F.struct("full_name", "email", "signup_date"))).alias("content")))
    by_user = Window.partitionBy("user_id").orderBy(RUN_DATE)
    prev_date, next_date = previous_run_date(dates), next_run_date(dates)
    marked = content.select(
        RUN_DATE, next_date.alias("next_date"), prev_date.alias("prev_date"),
        F.lag(RUN_DATE).over(by_user).eqNullSafe(prev_date).alias("was_there"),
        F.lead(RUN_DATE).over(by_user).eqNullSafe(next_date).alias("stays"),
        F.lag("content").over(by_user).eqNullSafe(F.col("content")).alias("same"))
    # Each row adds to its own date's pair (added, changed, unchanged) and, when the user is gone from the
    # next snapshot, to the next date's pair (removed); one aggregation counts both.
    events = F.array(
        F.when(F.col("prev_date").isNotNull(), F.struct(
            F.col(RUN_DATE).alias("key"), (1 - _flag("was_there")).alias("added"), F.lit(0).alias("removed"),
            (_flag("was_there") * (1 - _flag("same"))).alias("changed"),
            (_flag("was_there") * _flag("same")).alias("unchanged"))),
        F.when(F.col("next_date").isNotNull() & ~F.col("stays"), F.struct(
            F.col("next_date").alias("key"), F.lit(0).alias("added"), F.lit(1).alias("removed"),
            F.lit(0).alias("changed"), F.lit(0).alias("unchanged"))))
    counts = (marked.select(F.explode(F.filter(events, lambda e: e.isNotNull())).alias("e"))
              .groupBy(F.col("e.key").alias(RUN_DATE))
              .agg(*[F.sum(f"e.{c}").cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")]))
    pairs = spark.createDataFrame(list(zip(dates, dates[1:])), T.StructType([
        T.StructField("previous_run_date", T.DateType()), T.StructField(RUN_DATE, T.DateType())]))
    zero = F.lit(0).cast("bigint")
    return (pairs.join(counts, RUN_DATE, "left")
            .select("previous_run_date", RUN_DATE,
                    *[F.coalesce(c, zero).alias(c) for c in ("added", "removed", "changed", "unchanged")]))


def snapshot_history(spark: SparkSession, tables_dir: str, start="2026-08-04", end="2026-08-10") -> DataFrame:
    """Every orders row of run dates in ``[start, end]``, labelled by run date; only those dates are read."""
    return raw_zone(spark, tables_dir).history("orders", as_date(start), as_date(end))
