"""Layer builds: source -> bronze -> silver -> gold for one explicit run date.

Every build takes one ``run_date`` for all layers, reads only that date's
snapshots, and publishes each table under that date through
:meth:`strata.sources.lake.Lake.publish`, which replaces the date's earlier
version for readers and leaves other dates alone. Gold reads silver back from
the lake rather than reusing the in-memory plan, so each layer is a separate,
restartable stage with short lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.landings import landed_tables
from strata.plans.marts import FCT_DAILY_SALES_COLUMNS, dim_users_model, fct_daily_sales_model
from strata.plans.rules import gate_silver, silver_rule_results
from strata.plans.staging import stg_orders_model, stg_users_model
from strata.session import work_folder
from strata.sources.lake import Lake, LakeLayer, Published
from strata.sources.snapshots import RUN_DATE, RawSnapshots, SnapshotMissing, SourceTables, as_date

DEFAULT_RUN_DATE = "2026-08-11"
SOURCE_TABLES = ("users", "orders")

BUILD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("rows", T.LongType()),
])
RUN_SCHEMA = T.StructType([T.StructField("layer", T.StringType()), *BUILD_SCHEMA.fields])


def open_lake(spark: SparkSession, lake_root: str | None, purpose: str) -> Lake:
    """The lake at ``lake_root``, or a new one under the shared checkpoint folder."""
    return Lake(spark, lake_root or work_folder(spark, purpose))


def raw_zone(spark: SparkSession, tables_dir: str) -> RawSnapshots:
    return RawSnapshots(SourceTables(spark, tables_dir))


def summary(spark: SparkSession, published: list[Published], with_layer: bool = False) -> DataFrame:
    """One row per published table (metadata only: name, date, observed row count)."""
    if with_layer:
        rows = [(p.layer, p.table, p.run_date, p.rows) for p in published]
        return spark.createDataFrame(rows, RUN_SCHEMA)
    return spark.createDataFrame([(p.table, p.run_date, p.rows) for p in published], BUILD_SCHEMA)


def run_concurrently(tasks: Mapping[str, Callable[[], object]]) -> tuple[dict[str, object], dict[str, BaseException]]:
    """Run independent Spark jobs from parallel driver threads; returns (results, errors) by name.

    The jobs share the cluster, so one job's long tail does not leave it idle;
    a failing job does not stop the others.
    """
    results, errors = {}, {}
    if not tasks:
        return results, errors
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        for name, future in futures.items():
            try:
                results[name] = future.result()
            except Exception as error:  # reported per job to the caller
                errors[name] = error
    return results, errors


def _all_or_raise(tasks: Mapping[str, Callable[[], object]]) -> list:
    results, errors = run_concurrently(tasks)
    if errors:
        raise next(iter(errors.values()))
    return [results[name] for name in tasks]


# -- bronze ----------------------------------------------------------------
def land_tables(lake: Lake, sources: Mapping[str, Callable[[], DataFrame]], run_date,
                ) -> tuple[list[Published], dict[str, BaseException]]:
    """Copy each source table whole into bronze under ``run_date``, independently.

    ``sources`` maps a table name to a reader (for example
    :func:`strata.sources.jdbc.read_jdbc_table`). A table that fails does not
    stop the others; its earlier snapshot stays current. Rows are counted by
    reading the landed snapshot back.
    """
    d = as_date(run_date)

    def land(table: str, read: Callable[[], DataFrame]) -> Published:
        pub = lake.publish(read(), "bronze", table, d)
        return Published(pub.layer, pub.table, d, pub.path, lake.spark.read.parquet(pub.path).count())

    results, failed = run_concurrently({t: (lambda t=t, r=r: land(t, r)) for t, r in sources.items()})
    return [results[t] for t in sources if t in results], failed


# -- silver ----------------------------------------------------------------
def build_silver_tables(raw, lake: Lake, run_date) -> list[Published]:
    """Build ``stg_users`` and ``stg_orders`` of ``run_date``; nothing is written unless both raw snapshots exist."""
    d = as_date(run_date)
    missing = [t for t in SOURCE_TABLES if not raw.exists(t, d)]
    if missing:
        raise SnapshotMissing(f"raw snapshot of {', '.join(missing)} missing for run date {d.isoformat()}")
    users, orders = raw.read("users", d, check=False), raw.read("orders", d, check=False)
    written = _all_or_raise({
        "stg_users": lambda: lake.publish(stg_users_model(users), "silver", "stg_users", d, commit=False),
        "stg_orders": lambda: lake.publish(stg_orders_model(orders), "silver", "stg_orders", d, commit=False),
    })
    lake.commit(written)  # both tables become visible together
    return written


# -- gold ------------------------------------------------------------------
def build_gold_tables(lake: Lake, run_date, tables=("dim_users", "fct_daily_sales")) -> list[Published]:
    """Build the gold tables of ``run_date`` from that date's silver tables only."""
    d = as_date(run_date)
    orders = lake.read("silver", "stg_orders", d)
    jobs = {}
    if "dim_users" in tables:
        users = lake.read("silver", "stg_users", d)
        jobs["dim_users"] = lambda: lake.publish(dim_users_model(users, orders), "gold", "dim_users", d,
                                                 commit=False)
    if "fct_daily_sales" in tables:
        jobs["fct_daily_sales"] = lambda: lake.publish(fct_daily_sales_model(orders), "gold", "fct_daily_sales", d,
                                                       commit=False)
    written = _all_or_raise(jobs)
    lake.commit(written)  # the gold tables of a date become visible together
    return written


def medallion(lake: Lake, sources: Mapping[str, Callable[[], DataFrame]], run_date, blocking=()) -> list[Published]:
    """One run date end to end: land both tables, then silver, the quality gate, then gold."""
    d = as_date(run_date)
    landed, failed = land_tables(lake, sources, d)
    if failed:
        raise RuntimeError(f"landing failed for {sorted(failed)}; silver not started") from next(iter(failed.values()))
    silver = build_silver_tables(LakeLayer(lake, "bronze"), lake, d)
    gate_silver(lake, d, blocking)
    gold = build_gold_tables(lake, d)
    return [*landed, *silver, *gold]


# -- jobs over the raw snapshot tables --------------------------------------
def stg_users(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
              lake_root: str | None = None) -> DataFrame:
    """Silver users of one run date, published in the lake and read back."""
    lake = open_lake(spark, lake_root, "lake")
    pub = lake.publish(stg_users_model(raw_zone(spark, tables_dir).read("users", run_date)),
                       "silver", "stg_users", run_date)
    return spark.read.parquet(pub.path)


def stg_orders(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
               lake_root: str | None = None) -> DataFrame:
    """Silver orders of one run date, published in the lake and read back."""
    lake = open_lake(spark, lake_root, "lake")
    pub = lake.publish(stg_orders_model(raw_zone(spark, tables_dir).read("orders", run_date)),
                       "silver", "stg_orders", run_date)
    return spark.read.parquet(pub.path)


def dim_users(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
              lake_root: str | None = None) -> DataFrame:
    """Customer dimension of one run date: silver is built, then gold from silver, and read back."""
    lake = open_lake(spark, lake_root, "lake")
    build_silver_tables(raw_zone(spark, tables_dir), lake, run_date)
    (pub,) = build_gold_tables(lake, run_date, tables=("dim_users",))
    return spark.read.parquet(pub.path)


def fct_daily_sales(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE,
                    lake_root: str | None = None) -> DataFrame:
    """Daily sales fact of one run date: silver orders are built, then the fact, and read back."""
    lake = open_lake(spark, lake_root, "lake")
    raw = raw_zone(spark, tables_dir)
    lake.publish(stg_orders_model(raw.read("orders", run_date)), "silver", "stg_orders", run_date)
    (pub,) = build_gold_tables(lake, run_date, tables=("fct_daily_sales",))
    return spark.read.parquet(pub.path)


def build_silver(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, lake_root: str | None = None,
                 require_landed: bool = True) -> DataFrame:
    """Rebuild both silver tables of one run date; one summary row per table written.

    With ``require_landed`` the landing log (``landings``) must also show a
    successful landing of both tables for the date, so that a snapshot that is
    still being written is never standardized.
    """
    tables = SourceTables(spark, tables_dir)
    d = as_date(run_date)
    if require_landed:
        missing = set(SOURCE_TABLES) - landed_tables(tables.table("landings"), d)
        if missing:
            raise SnapshotMissing(f"no successful landing of {sorted(missing)} for run date {d.isoformat()}")
    lake = open_lake(spark, lake_root, "lake")
    return summary(spark, build_silver_tables(RawSnapshots(tables), lake, d))


def build_gold(spark: SparkSession, tables_dir: str, run_date=DEFAULT_RUN_DATE, lake_root: str | None = None,
               blocking=()) -> DataFrame:
    """Rebuild both gold tables of one run date from its silver tables (built first from raw).

    The quality gate runs on silver first; its results are written beside the
    run date, and failures of ``blocking`` rules stop the build.
    """
    lake = open_lake(spark, lake_root, "lake")
    build_silver_tables(raw_zone(spark, tables_dir), lake, run_date)
    gate_silver(lake, run_date, blocking)
    return summary(spark, build_gold_tables(lake, run_date))


def medallion_run(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]], run_date=DEFAULT_RUN_DATE,
                  lake_root: str | None = None, blocking=()) -> DataFrame:
    """Source tables -> bronze -> silver -> gold for one run date; one row per table written."""
    lake = open_lake(spark, lake_root, "lake")
    return summary(spark, medallion(lake, sources, run_date, blocking), with_layer=True)


def ingest_tables(spark: SparkSession, sources: Mapping[str, Callable[[], DataFrame]], run_date=DEFAULT_RUN_DATE,
                  lake_root: str | None = None) -> DataFrame:
    """Land whole copies of the source tables as the bronze snapshot of one run date.

    Tables that fail are left out of the summary (their earlier snapshot stays
    current); the error is raised only when no table landed.
    """
    lake = open_lake(spark, lake_root, "lake")
    landed, failed = land_tables(lake, sources, run_date)
    if failed and not landed:
        raise RuntimeError(f"no table landed: {sorted(failed)}") from next(iter(failed.values()))
    return summary(spark, landed)


SOURCE_SCHEMA = T.StructType([
    T.StructField("source_system", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("rows", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
])


def land_sources(spark: SparkSession, systems: Mapping[str, Mapping[str, Callable[[], DataFrame]]],
                 run_date=DEFAULT_RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """Land the tables of several source systems side by side; tables of the same name stay apart.

    ``systems`` maps a source system to its table readers. One row per landed table, as read
    back; a table that fails is left out and stops no other.
    """
    root = lake_root or work_folder(spark, "lake")
    rows = []
    for system, sources in systems.items():
        landed, _ = land_tables(Lake(spark, root, domain=system), sources, run_date)
        rows += [(system, p.table, p.run_date, p.rows, len(spark.read.parquet(p.path).columns)) for p in landed]
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


# -- backfill ----------------------------------------------------------------
def backfill_dates(raw, start, end) -> list[dt.date]:
    """Run dates in ``[start, end]`` that have both raw snapshots."""
    lo, hi = as_date(start), as_date(end)
    both = set(raw.run_dates("users")) & set(raw.run_dates("orders"))
    return sorted(d for d in both if lo <= d <= hi)


def backfill_range(raw, lake: Lake, start, end, checks: bool = False) -> list[dt.date]:
    """Rebuild silver and gold of every run date in range that has both raw snapshots."""
    dates = backfill_dates(raw, start, end)
    if dates:
        build_dates(raw, lake, dates, checks=checks)
    return dates


def build_dates(raw, lake: Lake, dates, count_rows: bool = False, checks: bool = False) -> dict[str, list[Published]]:
    """Rebuild silver and gold of the given run dates from stored raw snapshots.

    All dates are computed together (the run date joins every group and join
    key), written in one distributed job per table and published per date,
    empty results included. With ``count_rows`` the gold row counts per date
    are reported; with ``checks`` the silver quality rules of every date are
    evaluated in one pass and written beside each date before gold.
    """
    dates = sorted({as_date(d) for d in dates})
    keys = (RUN_DATE,)
    users = raw.history("users", dates[0], dates[-1]).filter(_in_dates(dates))
    orders = raw.history("orders", dates[0], dates[-1]).filter(_in_dates(dates))
    # Silver is a projection of the scan: written by the scan tasks, without a shuffle. Both silver
    # tables of all dates are committed together once both are written; the same holds for gold.
    silver = [
        *lake.publish_by_date(stg_users_model(users, keys), "silver", "stg_users", dates, spread=False,
                              count_rows=False, commit=False),
        *lake.publish_by_date(stg_orders_model(orders, keys), "silver", "stg_orders", dates, spread=False,
                              count_rows=False, commit=False),
    ]
    lake.commit(silver)
    s_users = lake.history("silver", "stg_users", dates[0], dates[-1]).filter(_in_dates(dates))
    s_orders = lake.history("silver", "stg_orders", dates[0], dates[-1]).filter(_in_dates(dates))
    if checks:
        results = silver_rule_results(s_users, s_orders, keys).select(
            RUN_DATE, "rule", "table_name", "column_name", "failures")
        lake.publish_by_date(results, "silver", "quality_checks", dates, count_rows=False)
    gold = {
        "dim_users": lake.publish_by_date(dim_users_model(s_users, s_orders, keys), "gold", "dim_users", dates,
                                          count_rows=count_rows, commit=False),
        "fct_daily_sales": lake.publish_by_date(fct_daily_sales_model(s_orders, keys), "gold", "fct_daily_sales",
                                                dates, count_rows=count_rows, commit=False),
    }
    lake.commit([p for written in gold.values() for p in written])
    return gold


def _in_dates(dates) -> Column:
    return F.col(RUN_DATE).isin(list(dates))


def backfill(spark: SparkSession, tables_dir: str, start="2026-08-03", end="2026-08-12",
             lake_root: str | None = None, checks: bool = False) -> DataFrame:
    """Backfill a range of run dates; returns the daily sales fact of every built date, labelled by run date.

    With ``checks`` the silver quality results of every date are rewritten too.
    """
    lake = open_lake(spark, lake_root, "lake")
    dates = backfill_range(raw_zone(spark, tables_dir), lake, start, end, checks)
    if not dates:
        raise SnapshotMissing(f"no run date between {start} and {end} has both raw snapshots")
    fact = lake.history("gold", "fct_daily_sales", dates[0], dates[-1]).filter(_in_dates(dates))
    return fact.select(RUN_DATE, *FCT_DAILY_SALES_COLUMNS)
