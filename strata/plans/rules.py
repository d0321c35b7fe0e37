"""The data-quality gate between silver and gold.

The rules run on the published silver tables of a run date; their results are
written beside that date (``silver/quality_checks``) before gold is built.
Rules named in ``blocking`` stop the gold build when they fail.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import RECOGNIZED_STATUSES
from strata.operators import quality as q
from strata.sources.lake import Lake, Published

# The rules every silver build is checked against before gold is published.
SILVER_RULES = (
    q.not_null("users", "user_id"),
    q.not_null("orders", "order_id"),
    q.not_null("orders", "user_id"),
    q.not_null("orders", "created_at"),
    q.unique("users", "user_id"),
    q.unique("orders", "order_id"),
    q.accepted_values("orders", "order_status", RECOGNIZED_STATUSES, transform=F.upper),
    q.relationships("orders", "user_id", "users", "user_id"),
)


class QualityGateFailed(RuntimeError):
    """A blocking rule found failures; gold was not published."""


def silver_rule_results(users: DataFrame, orders: DataFrame, keys=()) -> DataFrame:
    """Failures and checked rows of every silver rule (per key, e.g. per run date)."""
    return q.check({"users": users, "orders": orders}, SILVER_RULES, keys)


def gate_silver(lake: Lake, run_date, blocking: Iterable[tuple[str, str, str]] = ()) -> Published:
    """Check the silver tables of ``run_date``, publish the results, and enforce blocking rules.

    ``blocking`` holds (rule, table_name, column_name) triples; any failure of
    one of them raises :class:`QualityGateFailed` after the results are written.
    """
    users = lake.read("silver", "stg_users", run_date)
    orders = lake.read("silver", "stg_orders", run_date)
    results = silver_rule_results(users, orders).select("rule", "table_name", "column_name", "failures")
    published = lake.publish(results, "silver", "quality_checks", run_date)
    wanted = set(blocking)
    if wanted:
        failing = [(r.rule, r.table_name, r.column_name) for r in lake.spark.read.parquet(published.path)
                   .filter(F.col("failures") > 0).collect()]
        hit = sorted(set(failing) & wanted)
        if hit:
            raise QualityGateFailed(f"blocking rules failed for {run_date}: {hit}")
    return published
