"""Ad-hoc SQL over the gold tables of one run date.

The gold snapshots of the date are registered as temporary views
(``dim_users``, ``fct_daily_sales``) and the analyst's SQL runs through Spark
SQL with named parameters, so values are bound, never pasted into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.plans.pipeline import DEFAULT_RUN_DATE, build_gold_tables, build_silver_tables, open_lake, raw_zone
from strata.sources.lake import Lake

GOLD_TABLES = ("dim_users", "fct_daily_sales")

# An example analyst question: customers and completed spend per segment.
SEGMENT_SUMMARY_SQL = """
SELECT customer_segment,
       count(*)              AS users,
       sum(total_orders)     AS orders,
       sum(lifetime_spend)   AS spend,
       min(lifetime_spend)   AS min_spend,
       max(lifetime_spend)   AS max_spend
FROM dim_users
WHERE lifetime_spend >= :min_spend
GROUP BY customer_segment
"""


def register_gold_views(lake: Lake, run_date, prefix: str = "") -> list[str]:
    """Register the gold snapshots of ``run_date`` as temporary views; returns the view names."""
    names = []
    for table in GOLD_TABLES:
        lake.read("gold", table, run_date).createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    return names


def run_sql(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run one SQL statement with named parameters (``:name``)."""
    return spark.sql(sql, args=args or {})


def gold_sql(spark: SparkSession, tables_dir: str, sql: str = SEGMENT_SUMMARY_SQL, args: dict | None = None,
             run_date=DEFAULT_RUN_DATE, lake_root: str | None = None) -> DataFrame:
    """Build gold of ``run_date`` (when the lake has none) and run ``sql`` over it."""
    lake = open_lake(spark, lake_root, "lake")
    if not all(lake.exists("gold", t, run_date) for t in GOLD_TABLES):
        build_silver_tables(raw_zone(spark, tables_dir), lake, run_date)
        build_gold_tables(lake, run_date)
    register_gold_views(lake, run_date)
    return run_sql(spark, sql, args if args is not None else {"min_spend": 0})
