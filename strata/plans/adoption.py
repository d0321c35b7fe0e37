"""Taking over a lake of plain date folders that another tool writes.

The raw folders are read where they lie and never changed. Silver and gold of every run date with both tables are
added in the same plain form, so the tools that read the old lake can read them too. Running the job again builds
only dates that have arrived since.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.marts import MONEY_SUM, dim_users_model, fct_daily_sales_model
from strata.plans.staging import stg_orders_model, stg_users_model
from strata.session import work_folder
from strata.sources.dated_folders import DatedFolders
from strata.sources.snapshots import RUN_DATE

KEYS = (RUN_DATE,)


def build_missing_dates(raw: DatedFolders, silver: DatedFolders, gold: DatedFolders) -> list[dt.date]:
    """Build silver and gold of every run date that has both raw tables and lacks a result; returns all built dates.

    Each table is looked at on its own, so a run that stopped halfway is completed by the next.
    """
    dates = sorted(set(raw.run_dates("users")) & set(raw.run_dates("orders")))

    def add(layer: DatedFolders, table: str, rows) -> None:
        missing = sorted(set(dates) - set(layer.run_dates(table)))
        if missing:
            layer.add_dates(rows(missing[0], missing[-1]), table, missing)

    add(silver, "stg_users", lambda lo, hi: stg_users_model(raw.history("users", lo, hi), KEYS))
    add(silver, "stg_orders", lambda lo, hi: stg_orders_model(raw.history("orders", lo, hi), KEYS))
    add(gold, "dim_users", lambda lo, hi: dim_users_model(
        silver.history("stg_users", lo, hi), silver.history("stg_orders", lo, hi), KEYS))
    # Distinct orders are counted in memory: dealt out by id, a large file's rows don't meet in one task.
    add(gold, "fct_daily_sales", lambda lo, hi: fct_daily_sales_model(
        silver.history("stg_orders", lo, hi).repartition("order_id"), KEYS))
    return dates


def _per_date(folders: DatedFolders, table: str, **measures) -> DataFrame:
    """Measures of every date that has a folder, also of dates without rows."""
    dates = folders.spark.createDataFrame([(d,) for d in folders.run_dates(table)], T.StructType([T.StructField(RUN_DATE, T.DateType())]))
    if dates.isEmpty():
        return dates.select(RUN_DATE, *(F.lit(0).alias(name) for name in measures))
    found = folders.history(table).groupBy(RUN_DATE).agg(*(m.alias(name) for name, m in measures.items()))
    return dates.join(found, RUN_DATE, "left").na.fill(0)


def adopt_existing_lake(spark: SparkSession, raw_root: str, lake_root: str | None = None) -> DataFrame:
    """Build what is missing, then report rows and revenue of every run date that has a raw folder.

    ``raw_root`` holds ``users`` and ``orders``. A table without a folder for a date, and results of dates that lack
    one of both, are NULL.
    """
    root = lake_root or work_folder(spark, "adopted")
    raw, silver, gold = DatedFolders(spark, raw_root), DatedFolders(spark, f"{root}/silver"), DatedFolders(spark, f"{root}/gold")
    build_missing_dates(raw, silver, gold)
    rows = F.count(F.lit(1))
    return (_per_date(raw, "users", users_rows=rows).join(_per_date(raw, "orders", orders_rows=rows), RUN_DATE, "full")
            .join(_per_date(gold, "dim_users", dim_users_rows=rows), RUN_DATE, "left")
            .join(_per_date(gold, "fct_daily_sales", fct_daily_sales_rows=rows, total_revenue=F.sum("total_revenue")), RUN_DATE, "left")
            .select(RUN_DATE, *(F.col(c).cast("bigint").alias(c) for c in ("users_rows", "orders_rows", "dim_users_rows", "fct_daily_sales_rows")),
                    F.col("total_revenue").cast(MONEY_SUM).alias("total_revenue")))
