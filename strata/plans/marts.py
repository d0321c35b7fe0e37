"""Gold models: the customer dimension and the daily sales fact.

Plans, and why they hold at scale:

* ``user_order_rollup`` aggregates orders by ``user_id`` *before* the join, with
  partial (map-side) aggregation, so a buyer holding a third of all order rows
  (the guest-checkout account) leaves each map task as a single row.
* ``dim_users_model`` left-joins users to that rollup: at most one rollup row
  per user, so the join is never skewed; adaptive execution broadcasts the
  rollup only when its measured size is small and otherwise sort-merges.
* ``fct_daily_sales_model`` groups by the order date alone (the year, month
  and day columns are derived afterwards, from the same groups) and counts
  distinct orders and buyers exactly, through Spark's expand-and-aggregate
  plan, which partially aggregates each (date, id) pair map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions import ACTIVE_ABOVE, CANCELLED, COMPLETED, PENDING, VIP_FROM, customer_segment

MONEY_SUM = "decimal(28,2)"
MONEY_AVG = "decimal(22,6)"

DIM_USERS_COLUMNS = ("user_id", "full_name", "email", "signup_date", "signup_day", "total_orders",
                     "completed_orders", "lifetime_spend", "first_order_date", "most_recent_order_date",
                     "customer_segment")
FCT_DAILY_SALES_COLUMNS = ("order_date", "order_year", "order_month", "order_day", "total_orders",
                           "unique_buyers", "completed_orders", "cancelled_orders", "pending_orders",
                           "total_revenue", "average_order_value")


def is_status(status: str, clean_col: str = "clean_order_status") -> Column:
    return F.col(clean_col) == F.lit(status)


def zero_money(c: Column, type_: str = MONEY_SUM) -> Column:
    return F.coalesce(c, F.lit(0).cast(type_))


def completed_spend(clean_col: str = "clean_order_status", amount: str = "order_amount") -> Column:
    """Sum of non-NULL amounts of completed rows, 0.00 when there are none."""
    return zero_money(F.sum(F.when(is_status(COMPLETED, clean_col), F.col(amount))))


def user_order_rollup_model(stg_orders: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per ``user_id`` (NULL is one group): order rows, completed rows, completed spend, first/last order time."""
    return stg_orders.groupBy(*keys, "user_id").agg(
        F.count("order_id").alias("total_orders"),
        F.count_if(is_status(COMPLETED)).alias("completed_orders"),
        completed_spend().alias("lifetime_spend"),
        F.min("created_at").alias("first_order_date"),
        F.max("created_at").alias("most_recent_order_date"),
    )


def dim_users_model(stg_users: DataFrame, stg_orders: DataFrame, keys: tuple[str, ...] = (),
                    vip_from=VIP_FROM, active_above=ACTIVE_ABOVE) -> DataFrame:
    """Every silver users row (repeats kept) with zero-filled order measures and a spend segment.

    ``keys`` (e.g. ``("run_date",)``) are added to the rollup's group key and
    to the join key, so many run dates are built in one pass.
    """
    rollup = user_order_rollup_model(stg_orders.filter(F.col("user_id").isNotNull()), keys)
    users = stg_users.select(*keys, "user_id", "full_name", F.col("clean_email").alias("email"),
                             "signup_date", "signup_day")
    joined = users.join(rollup, on=[*keys, "user_id"], how="left")
    spend = zero_money(F.col("lifetime_spend"))
    return joined.select(
        *keys, "user_id", "full_name", "email", "signup_date", "signup_day",
        F.coalesce("total_orders", F.lit(0).cast("bigint")).alias("total_orders"),
        F.coalesce("completed_orders", F.lit(0).cast("bigint")).alias("completed_orders"),
        spend.alias("lifetime_spend"),
        "first_order_date", "most_recent_order_date",
        customer_segment(spend, vip_from, active_above).alias("customer_segment"),
    )


def daily_measures(clean_col: str = "clean_order_status") -> list[Column]:
    """The fact's measures over one group of silver order rows."""
    return [
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("unique_buyers"),
        F.count_if(is_status(COMPLETED, clean_col)).alias("completed_orders"),
        F.count_if(is_status(CANCELLED, clean_col)).alias("cancelled_orders"),
        F.count_if(is_status(PENDING, clean_col)).alias("pending_orders"),
        completed_spend(clean_col).alias("total_revenue"),
        zero_money(F.avg(F.when(is_status(COMPLETED, clean_col), F.col("order_amount"))), MONEY_AVG)
        .alias("average_order_value"),
    ]


def with_date_parts(df: DataFrame, date_col: str = "order_date") -> DataFrame:
    return df.withColumns({
        "order_year": F.year(date_col),
        "order_month": F.month(date_col),
        "order_day": F.dayofmonth(date_col),
    })


def fct_daily_sales_model(stg_orders: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per order date (NULL is one group): distinct orders and buyers, status counts, revenue, average.

    ``keys`` are extra leading group keys, e.g. ``("run_date",)`` to build many
    run dates in one pass.
    """
    grouped = stg_orders.groupBy(*keys, "order_date").agg(*daily_measures())
    return with_date_parts(grouped).select(*keys, *FCT_DAILY_SALES_COLUMNS)
