"""Silver models: standardize one raw snapshot without dropping or merging rows.

Both are a single projection over the scan: no shuffle, one stage, and the
Parquet reader only fetches the listed columns (extra source columns such as
``currency`` or ``marketing_opt_in`` are never read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.functions import calendar_date, clean_email, clean_status

STG_USERS_COLUMNS = ("user_id", "full_name", "email", "signup_date", "clean_email", "signup_day")
STG_ORDERS_COLUMNS = ("order_id", "user_id", "order_status", "order_amount", "created_at",
                      "clean_order_status", "order_date")


def stg_users_model(users: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Raw users -> silver ``stg_users``: adds ``clean_email`` and ``signup_day``; keeps every row.

    ``keys`` are extra columns kept in front, e.g. ``("run_date",)`` for many dates at once.
    """
    return users.select(
        *keys, "user_id", "full_name", "email", "signup_date",
        clean_email("email").alias("clean_email"),
        calendar_date("signup_date").alias("signup_day"),
    )


def stg_orders_model(orders: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Raw orders -> silver ``stg_orders``: adds ``clean_order_status`` and ``order_date``; keeps every row."""
    return orders.select(
        *keys, "order_id", "user_id", "order_status", "order_amount", "created_at",
        clean_status("order_status").alias("clean_order_status"),
        calendar_date("created_at").alias("order_date"),
    )


__all__ = ["STG_ORDERS_COLUMNS", "STG_USERS_COLUMNS", "stg_orders_model", "stg_users_model"]
