"""Run one job from the command line.

    python -m strata dim_users --tables /data/raw --lake s3a://lake --param run_date=2026-08-11
    python -m strata backfill --tables /data/raw --lake s3a://lake --param start=2026-08-03 --param end=2026-08-12

The job's result is written as Parquet to ``--out`` when given, otherwise its
first rows are shown.
"""

from __future__ import annotations

import argparse

from strata.plans import (
    adoption,
    analytics,
    binding,
    buyers,
    drift,
    feed,
    history,
    identity,
    incremental,
    pipeline,
    quality,
    serving,
    sketches,
)
from strata.session import build_session
from strata.streaming import feed_streams, landing_streams

# Jobs taking (spark, tables_dir, **params); those that write to the lake also take lake_root.
JOBS = {
    "stg_users": pipeline.stg_users,
    "stg_orders": pipeline.stg_orders,
    "dim_users": pipeline.dim_users,
    "fct_daily_sales": pipeline.fct_daily_sales,
    "build_silver": pipeline.build_silver,
    "build_gold": pipeline.build_gold,
    "backfill": pipeline.backfill,
    "user_order_rollup": analytics.user_order_rollup,
    "vip_customers": analytics.vip_customers,
    "top_buyers": analytics.top_buyers,
    "monthly_sales": analytics.monthly_sales,
    "new_buyers_per_day": analytics.new_buyers_per_day,
    "signup_cohorts": analytics.signup_cohorts,
    "orphan_orders": analytics.orphan_orders,
    "duplicate_order_ids": analytics.duplicate_order_ids,
    "email_conflicts": analytics.email_conflicts,
    "status_spelling_audit": analytics.status_spelling_audit,
    "snapshot_inventory": analytics.snapshot_inventory,
    "snapshot_history": history.snapshot_history,
    "dim_users_history": history.dim_users_history,
    "segment_counts": history.segment_counts,
    "segment_migration": history.segment_migration,
    "fact_restatements": history.fact_restatements,
    "deleted_orders": history.deleted_orders,
    "late_arriving_orders": history.late_arriving_orders,
    "order_status_transitions": history.order_status_transitions,
    "user_snapshot_diff": history.user_snapshot_diff,
    "user_scd2_history": identity.user_scd2_history,
    "account_clusters": identity.account_clusters,
    "quality_checks": quality.quality_checks,
    "quality_trend": quality.quality_trend,
    "dedup_users": quality.dedup_users,
    "dedup_orders": quality.dedup_orders,
    "dim_users_dedup": quality.dim_users_dedup,
    "fct_daily_sales_dedup": quality.fct_daily_sales_dedup,
    "conform_order_feed": feed.conform_order_feed,
    "quarantine_order_feed": feed.quarantine_order_feed,
    "dedup_order_feed": feed.dedup_order_feed,
    "apply_order_feed": feed.apply_order_feed,
    "fresh_daily_sales": feed.fresh_daily_sales,
    "incremental_extract": feed.incremental_extract,
    "incremental_extract_feed": feed.incremental_extract_feed,
    "approx_daily_buyers": sketches.approx_daily_buyers,
    "order_amount_quantiles": sketches.order_amount_quantiles,
    "heavy_buyers": sketches.heavy_buyers,
    "bound_dim_users": binding.bound_dim_users,
    "bound_daily_sales": binding.bound_daily_sales,
    "gold_sql": serving.gold_sql,
    "stream_feed_upsert": feed_streams.stream_feed_upsert,
    "feed_changes_hourly": feed_streams.feed_changes_hourly,
    "feed_arrival_lag": feed_streams.feed_arrival_lag,
    "landing_status": landing_streams.landing_status,
    "refresh_on_arrival": landing_streams.refresh_on_arrival,
    "cohort_repeat_purchase": analytics.cohort_repeat_purchase,
    "currency_daily_sales": analytics.currency_daily_sales,
    "sales_cube": analytics.sales_cube,
    "late_order_revenue_impact": history.late_order_revenue_impact,
    "gold_reconciliation": history.gold_reconciliation,
    "orders_with_buyer_asof": history.orders_with_buyer_asof,
    "feed_snapshot_agreement": feed.feed_snapshot_agreement,
    "adopt_existing_lake": adoption.adopt_existing_lake,
    "incremental_daily_sales": incremental.incremental_daily_sales,
    "changed_order_ranges": incremental.changed_order_ranges,
    "active_buyers": buyers.active_buyers,
    "buyer_overlap": buyers.buyer_overlap,
    "days_to_second_order": buyers.days_to_second_order,
    "order_amount_drift": drift.order_amount_drift,
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="strata", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--tables", required=True, help="folder of the raw tables ({name}.parquet)")
    parser.add_argument("--lake", help="lake root for jobs that publish tables")
    parser.add_argument("--param", action="append", default=[], help="job parameter as key=value")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--master", help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)
    params = dict(p.split("=", 1) for p in args.param)
    if args.lake:
        params["lake_root"] = args.lake
    spark = build_session(master=args.master, app_name=f"strata-{args.job}")
    result = JOBS[args.job](spark, args.tables, **params)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=False)


if __name__ == "__main__":
    main()
