"""Laws the models must keep, whatever the data or its partitioning."""

from __future__ import annotations

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from strata.functions import parse_amount
from strata.plans import analytics
from strata.plans.marts import dim_users_model, fct_daily_sales_model
from strata.plans.pipeline import raw_zone
from strata.plans.staging import stg_orders_model, stg_users_model


def _silver(spark, folder, partitions=None):
    raw = raw_zone(spark, folder)
    users, orders = raw.read("users", "2026-08-11"), raw.read("orders", "2026-08-11")
    if partitions:
        users, orders = users.repartition(partitions), orders.repartition(partitions)
    return stg_users_model(users), stg_orders_model(orders)


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    a_users, a_orders = _silver(spark, sf_small)
    b_users, b_orders = _silver(spark, sf_small, partitions=13)
    assert sorted(map(repr, dim_users_model(a_users, a_orders).collect())) == \
        sorted(map(repr, dim_users_model(b_users, b_orders).collect()))
    assert sorted(map(repr, fct_daily_sales_model(a_orders).collect())) == \
        sorted(map(repr, fct_daily_sales_model(b_orders).collect()))


def test_fact_revenue_sums_to_completed_amounts(spark, sf_small):
    _, orders = _silver(spark, sf_small)
    fact_total = fct_daily_sales_model(orders).agg(F.sum("total_revenue")).first()[0]
    direct = orders.filter(F.col("clean_order_status") == "COMPLETED").agg(F.sum("order_amount")).first()[0]
    assert fact_total == direct


def test_monthly_rollup_equals_sum_of_days(spark, sf_small):
    _, orders = _silver(spark, sf_small)
    days = (fct_daily_sales_model(orders).groupBy("order_year", "order_month")
            .agg(F.sum("completed_orders").alias("c"), F.sum("total_revenue").alias("r")))
    months = analytics.monthly_sales(spark, sf_small).select("order_year", "order_month",
                                                             F.col("completed_orders").alias("c"),
                                                             F.col("total_revenue").alias("r"))
    assert sorted(map(repr, days.collect())) == sorted(map(repr, months.collect()))


def _reference_amount(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", t):
        return None
    value = Decimal(t).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return value if abs(value) < Decimal("1e16") else None


amount_texts = st.one_of(
    st.none(),
    st.from_regex(r"\A ?[+-]?[0-9]{1,8}(\.[0-9]{1,4})? ?\Z"),
    st.text(alphabet="0123456789.,-+eE aN/", max_size=8),
)


@settings(max_examples=15, deadline=None)
@given(st.lists(amount_texts, min_size=1, max_size=30))
def test_amount_parsing_matches_a_plain_python_reference(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_amount("t").alias("v")).collect()]
    assert got == [_reference_amount(t) for t in texts]
