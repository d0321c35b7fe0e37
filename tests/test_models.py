"""Golden tests of the silver and gold models on hand-built edge cases."""

from __future__ import annotations

import pytest

from strata.plans.marts import DIM_USERS_COLUMNS, FCT_DAILY_SALES_COLUMNS, dim_users_model, fct_daily_sales_model
from strata.plans.staging import STG_ORDERS_COLUMNS, STG_USERS_COLUMNS, stg_orders_model, stg_users_model
from tests import fixtures as fx


@pytest.fixture(scope="module")
def silver(spark):
    users = spark.createDataFrame(fx.USERS, fx.USERS_SCHEMA)
    orders = spark.createDataFrame(fx.ORDERS, fx.ORDERS_SCHEMA)
    return stg_users_model(users), stg_orders_model(orders)


def _key(row):
    return tuple((v is None, v) for v in row)


def test_silver_keeps_rows_and_columns(silver):
    users, orders = silver
    assert tuple(users.columns) == STG_USERS_COLUMNS
    assert tuple(orders.columns) == STG_ORDERS_COLUMNS
    assert users.count() == len(fx.USERS)
    assert orders.count() == len(fx.ORDERS)
    statuses = {r.order_status: r.clean_order_status for r in orders.collect()}
    assert statuses[" completed"] == " COMPLETED"
    assert statuses["canceled"] == "CANCELED"
    assert statuses[None] is None


def test_dim_users_golden(silver):
    users, orders = silver
    dim = dim_users_model(users, orders)
    assert tuple(dim.columns) == DIM_USERS_COLUMNS
    got = sorted(((r.user_id, r.email, r.signup_day, r.total_orders, r.completed_orders, r.lifetime_spend,
                   r.first_order_date, r.most_recent_order_date, r.customer_segment) for r in dim.collect()), key=_key)
    assert got == sorted(fx.EXPECTED_DIM, key=_key)
    types = dict(dim.dtypes)
    assert types["lifetime_spend"] == "decimal(28,2)"
    assert types["first_order_date"] == "timestamp_ntz"


def test_fct_daily_sales_golden(silver):
    _, orders = silver
    fact = fct_daily_sales_model(orders)
    assert tuple(fact.columns) == FCT_DAILY_SALES_COLUMNS
    got = sorted((tuple(r) for r in fact.collect()), key=_key)
    assert got == sorted(fx.EXPECTED_FACT, key=_key)
    types = dict(fact.dtypes)
    assert types["average_order_value"] == "decimal(22,6)"
    assert types["order_year"] == "int"
