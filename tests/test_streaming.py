"""Streaming jobs resume from their checkpoints and agree with the batch definitions.

All feed and landing rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from pyspark.errors import AnalysisException
from strata.operators.changes import apply_changes
from strata.plans.feed import CURRENT_ORDER_COLUMNS, conform, winning_changes
from strata.sources.snapshots import RawSnapshots, SourceTables
from strata.sources.lake import Lake
from strata.streaming import feed_streams, landing_streams
from strata.streaming.feed_streams import (
    CHANGE_SCHEMA,
    FEED_SCHEMA,
    QUARANTINE_SCHEMA,
    compact_changes,
    current_table,
    hourly_changes,
    read_feed_stream,
    run_complete,
    run_feed_upsert,
)
from strata.streaming.landing_streams import (
    LANDINGS_SCHEMA,
    STATUS_SCHEMA,
    builds,
    read_landings_stream,
    run_landing_status,
    run_refresh,
)
from strata.streaming.sinks import read_all, read_latest, write_batch

T = dt.datetime
BASE_SCHEMA = ("order_id bigint, user_id bigint, order_status string, order_amount decimal(18,2), currency string, "
               "created_at timestamp_ntz, updated_at timestamp_ntz")
BASE = [
    (1, 10, "pending", Decimal("5.00"), "USD", T(2026, 8, 1), T(2026, 8, 1)),
    (2, 11, "pending", Decimal("6.00"), "USD", T(2026, 8, 1), T(2026, 8, 1)),
    (3, 12, "completed", Decimal("7.00"), "USD", T(2026, 8, 1), T(2026, 8, 1)),
    (None, 13, "completed", Decimal("8.00"), "USD", T(2026, 8, 1), T(2026, 8, 1)),
]
FEED_1 = [
    (101, T(2026, 8, 12, 3), "update", 1, 10, "completed", "5.50", "USD", "2026-08-01 00:00:00", "2026-08-12T02:30:00"),
    (102, T(2026, 8, 12, 4), "insert", 4, 14, "pending", " 9.999 ", "EUR", "2026-08-12T03:00:00Z", "2026-08-12 03:00:00"),
    (103, T(2026, 8, 12, 5), "UPDATE", 2, 11, "shipped", "N/A", "USD", "2026-08-01 00:00:00", "2026-08-12 04:00:00"),
]
FEED_2 = [
    # An older change of order 1 arriving late must not overwrite the newer one.
    (104, T(2026, 8, 13, 1), "update", 1, 10, "cancelled", "5.00", "USD", "2026-08-01 00:00:00", "2026-08-12 02:10:00"),
    (105, T(2026, 8, 13, 2), "delete", 3, None, None, None, None, None, "2026-08-12 05:00:00"),
    (106, T(2026, 8, 13, 3), "update", 4, 14, "completed", "10.00", "EUR", "2026-08-12T03:00:00", "2026-08-12 06:00:00"),
    (107, T(2026, 8, 13, 4), "update", 4, 14, "completed", "10.00", "EUR", "2026-08-12T03:00:00", "2026-08-12 06:00:00"),
]


def _write(spark, rows, schema, folder, name):
    """Add one Parquet file to a stream's source folder (written aside, then moved in whole)."""
    aside = Path(folder).parent / f"{Path(folder).name}-{name}"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(aside))
    Path(folder).mkdir(parents=True, exist_ok=True)
    (part,) = aside.glob("part-*.parquet")
    part.rename(Path(folder) / f"{name}.parquet")


def test_feed_upsert_resumes_and_matches_batch_merge(spark, tmp_path):
    source, root = str(tmp_path / "feed"), str(tmp_path / "state")
    base = spark.createDataFrame(BASE, BASE_SCHEMA)
    _write(spark, FEED_1, FEED_SCHEMA, source, "part1")
    run_feed_upsert(read_feed_stream(spark, source, max_files_per_trigger=1), root)
    first = {r.order_id: r.order_status for r in current_table(spark, base, root).collect()}
    assert first[1] == "completed" and first[4] == "pending" and first[2] == "pending"
    assert compact_changes(spark, root) == 0
    _write(spark, FEED_2, FEED_SCHEMA, source, "part2")
    run_feed_upsert(read_feed_stream(spark, source, max_files_per_trigger=1), root)
    run_feed_upsert(read_feed_stream(spark, source, max_files_per_trigger=1), root)  # nothing new to apply
    got = sorted((tuple(r) for r in current_table(spark, base, root).collect()), key=repr)
    assert compact_changes(spark, root) == 1
    compacted = sorted((tuple(r) for r in current_table(spark, base, root).collect()), key=repr)
    assert compacted == got
    everything = spark.createDataFrame(FEED_1 + FEED_2, FEED_SCHEMA)
    changes = conform(everything).filter(F.col("order_id").isNotNull())
    want = sorted((tuple(r) for r in apply_changes(base, winning_changes(changes), "order_id",
                                                   CURRENT_ORDER_COLUMNS).collect()), key=repr)
    assert got == want
    by_id = {r[0]: r for r in got}
    assert by_id[1][2] == "completed" and 3 not in by_id and by_id[4][3] == Decimal("10.00")
    assert len([r for r in got if r[0] is None]) == 1
    # Older changes logged again in a later batch (a replay or a late copy) must not change the merged table.
    replay = read_all(spark, root, "changes", CHANGE_SCHEMA).filter(F.col("feed_id") <= 103)
    write_batch(replay, root, "changes", 5)
    assert sorted((tuple(r) for r in current_table(spark, base, root).collect()), key=repr) == got
    bad = read_all(spark, root, "quarantine", QUARANTINE_SCHEMA).collect()
    assert [(r.feed_id, r.column_name) for r in bad] == [(103, "order_amount")]


def test_hourly_changes_count_redeliveries_once_across_restarts(spark, tmp_path):
    source, root = str(tmp_path / "feed"), str(tmp_path / "hourly")
    _write(spark, FEED_1, FEED_SCHEMA, source, "part1")
    run_complete(hourly_changes(read_feed_stream(spark, source)), root, "hourly")
    _write(spark, FEED_2, FEED_SCHEMA, source, "part2")
    run_complete(hourly_changes(read_feed_stream(spark, source)), root, "hourly")
    got = {(r.window_start, r.op): r.changes for r in
           read_latest(spark, root, "hourly", "window_start timestamp_ntz, op string, changes bigint").collect()}
    assert got == {(T(2026, 8, 12, 2), "update"): 2, (T(2026, 8, 12, 3), "insert"): 1,
                   (T(2026, 8, 12, 4), "update"): 1, (T(2026, 8, 12, 5), "delete"): 1,
                   (T(2026, 8, 12, 6), "update"): 1}


D1, D2 = dt.date(2026, 8, 3), dt.date(2026, 8, 4)


def _landing(i, table, d, status, minute):
    return (i, table, d, T(2026, 8, 5, 2, minute), status, f"shop_db/{table}/{d}")


LANDINGS_1 = [_landing(1, "users", D1, "success", 0), _landing(2, "orders", D1, "failed", 1)]
LANDINGS_2 = [_landing(3, "orders", D1, "success", 2), _landing(4, "orders", D2, "success", 3)]
LANDINGS_3 = [_landing(5, "users", D2, "success", 4), _landing(6, "users", D1, "success", 5)]


def _raw_tables(spark, folder):
    users = [(1, "A", "a@x.com", T(2026, 1, 1), D1), (2, "B", "b@x.com", T(2026, 1, 2), D1),
             (1, "A", "a@x.com", T(2026, 1, 1), D2)]
    orders = [(9, 1, "completed", Decimal("250.00"), T(2026, 8, 1, 9), D1),
              (9, 1, "completed", Decimal("250.00"), T(2026, 8, 1, 9), D2),
              (10, 2, "pending", Decimal("3.00"), None, D2)]
    spark.createDataFrame(users, "user_id bigint, full_name string, email string, signup_date timestamp_ntz, "
                          "run_date date").write.parquet(f"{folder}/user_snapshots.parquet")
    spark.createDataFrame(orders, "order_id bigint, user_id bigint, order_status string, order_amount decimal(18,2), "
                          "created_at timestamp_ntz, run_date date").write.parquet(f"{folder}/order_snapshots.parquet")
    return RawSnapshots(SourceTables(spark, folder))


def test_refresh_on_arrival_waits_for_both_tables_and_resumes(spark, tmp_path):
    raw = _raw_tables(spark, str(tmp_path / "raw"))
    source, root = str(tmp_path / "landings"), str(tmp_path / "refresh")
    lake = Lake(spark, str(tmp_path / "lake"))
    _write(spark, LANDINGS_1, LANDINGS_SCHEMA, source, "part1")
    run_refresh(read_landings_stream(spark, source), raw, lake, root)
    assert builds(spark, root).count() == 0
    _write(spark, LANDINGS_2, LANDINGS_SCHEMA, source, "part2")
    run_refresh(read_landings_stream(spark, source), raw, lake, root)
    assert [tuple(r) for r in builds(spark, root).collect()] == [(D1, 1, 3, 2, 1)]
    _write(spark, LANDINGS_3, LANDINGS_SCHEMA, source, "part3")
    run_refresh(read_landings_stream(spark, source), raw, lake, root)
    got = sorted(tuple(r) for r in builds(spark, root).collect())
    assert got == [(D1, 6, 3, 2, 1), (D2, 5, 4, 1, 2)]
    assert lake.read("gold", "dim_users", D2).count() == 1
    assert lake.read("gold", "fct_daily_sales", D2).count() == 2


def test_landing_status_over_restarts(spark, tmp_path):
    source, root = str(tmp_path / "landings"), str(tmp_path / "status")
    for i, rows in enumerate([LANDINGS_1, LANDINGS_2, LANDINGS_3]):
        _write(spark, rows, LANDINGS_SCHEMA, source, f"part{i}")
        run_landing_status(read_landings_stream(spark, source), root)
    got = {(r.run_date, r.table_name): (r.attempts, r.failures, r.ready)
           for r in read_latest(spark, root, "status", STATUS_SCHEMA).collect()}
    assert got == {(D1, "users"): (2, 0, True), (D1, "orders"): (2, 1, True),
                   (D2, "orders"): (1, 0, True), (D2, "users"): (1, 0, True)}


@pytest.mark.parametrize("name", ["stream_feed_upsert", "feed_changes_hourly", "feed_arrival_lag", "landing_status",
                                  "refresh_on_arrival"])
def test_streams_read_files_and_folders_alike(spark, sf_small, tmp_path, name):
    job = getattr(feed_streams, name, None) or getattr(landing_streams, name)
    for table in ("order_feed", "landings", "order_snapshots", "user_snapshots"):
        rows = spark.read.parquet(f"{sf_small}/{table}.parquet")
        rows.repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    columns = [c for c in job(spark, sf_small).columns if not c.endswith("_path")]
    one, many = (sorted(map(repr, job(spark, d).select(columns).collect())) for d in (sf_small, str(tmp_path)))
    assert one == many and one


def test_streaming_a_missing_table_fails(spark, tmp_path):
    with pytest.raises(AnalysisException):
        feed_streams.feed_arrival_lag(spark, str(tmp_path))
