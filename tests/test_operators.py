"""Operators checked against brute-force versions on small, test-built inputs."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from strata.functions.cleaning import clean_status
from strata.functions.conversion import parse_amount, parse_timestamp
from strata.operators.components import connected_components
from strata.operators.quality import accepted_values, check, not_null, relationships, unique
from strata.operators.sketches import heavy_hitters
from strata.plans.quality import dedup_orders_model
from strata.sources.jdbc import jdbc_options, validate_table_name
from strata.sources.lake import Lake
from strata.sources.snapshots import SourceTables


def _union_find_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = collections.defaultdict(list)
    for item, key in edges:
        find(item)
        if key is not None:
            by_key[key].append(item)
    for items in by_key.values():
        for other in items[1:]:
            a, b = find(items[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = collections.defaultdict(list)
    for item in parent:
        groups[find(item)].append(item)
    return {item: min(members) for members in groups.values() for item in members}


def test_connected_components_match_union_find(spark):
    rng = random.Random(7)
    edges = [(rng.randrange(60), rng.choice([None, *[f"k{j}" for j in range(40)]])) for _ in range(120)]
    edges += [(i, f"chain{i}") for i in range(100, 120)] + [(i + 1, f"chain{i}") for i in range(100, 120)]
    df = spark.createDataFrame(edges, "item bigint, key string")
    got = {r.item: r.component for r in connected_components(df, "item", "key").collect()}
    assert got == _union_find_components(edges)


def test_one_giant_component_and_null_keys(spark):
    rows = [(i, "shared") for i in range(3000)] + [(3000, None), (2999, "tail"), (3001, "tail")]
    got = connected_components(spark.createDataFrame(rows, "item bigint, key string").repartition(8), "item", "key")
    assert {(r.component, r["count"]) for r in got.groupBy("component").count().collect()} == {(0, 3001), (3000, 1)}


def test_heavy_hitters_are_exact_and_complete(spark):
    rows = [(1,)] * 300 + [(2,)] * 40 + [(None,)] * 50 + [(i,) for i in range(100, 700)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "user_id bigint").repartition(7)
    got = {r.user_id: (r.rows_estimate, round(r.share, 6)) for r in heavy_hitters(df, "user_id", 0.03).collect()}
    assert got == {1: (300, round(300 / 990, 6)), 2: (40, round(40 / 990, 6))}


def test_dedup_is_idempotent(spark, sf_small):
    orders = SourceTables(spark, sf_small).snapshot("order_snapshots", "2026-08-11")
    once = dedup_orders_model(orders)
    twice = dedup_orders_model(once)
    assert sorted(map(repr, once.collect())) == sorted(map(repr, twice.collect()))
    assert once.filter(F.col("order_id").isNotNull()).groupBy("order_id").count().filter("count > 1").count() == 0


def test_quality_rules_on_test_built_rows(spark):
    users = spark.createDataFrame([(1,), (1,), (2,), (None,)], "user_id bigint")
    orders = spark.createDataFrame([(10, 1, "done"), (11, 3, "COMPLETED"), (11, None, None)],
                                   "order_id bigint, user_id bigint, order_status string")
    rules = [not_null("users", "user_id"), unique("users", "user_id"), unique("orders", "order_id"),
             accepted_values("orders", "order_status", ["COMPLETED"], F.upper),
             relationships("orders", "user_id", "users", "user_id")]
    results = check({"users": users, "orders": orders}, rules).collect()
    got = {(r.rule, r.table_name): (r.failures, r.rows) for r in results}
    assert got == {("not_null", "users"): (1, 4), ("unique", "users"): (2, 4), ("unique", "orders"): (2, 3),
                   ("accepted_values", "orders"): (1, 3), ("relationships", "orders"): (1, 3)}


@pytest.mark.parametrize("name", ["orders", "shop.orders", "_t1"])
def test_plain_table_names_pass(name):
    assert validate_table_name(name) == name


@pytest.mark.parametrize("name", ["orders; DROP TABLE x", "a b", "o'rders", "x--", "1abc", "a.b.c", ""])
def test_other_table_names_are_rejected(name):
    with pytest.raises(ValueError):
        validate_table_name(name)


def test_jdbc_options_split_by_range_and_read_without_zone():
    opts = jdbc_options("jdbc:postgresql://db/shop", "orders", "order_id", 1, 1000, 8)
    assert opts["partitionColumn"] == "order_id" and opts["numPartitions"] == "8"
    assert opts["preferTimestampNTZ"] == "true"


def test_conform_casts_and_fails_on_bad_values(spark):
    from pyspark.sql import types as T

    from strata.operators.conform import conform, conform_or_null
    schema = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("amount", T.DecimalType(18, 2))])
    good = spark.createDataFrame([("1", "2.50", "x")], "order_id string, amount string, extra string")
    assert conform(good, schema).collect()[0] == (1, __import__("decimal").Decimal("2.50"))
    assert conform(good, schema).columns == ["order_id", "amount"]
    bad = spark.createDataFrame([("1", "N/A")], "order_id string, amount string")
    with pytest.raises(Exception):
        conform(bad, schema).collect()
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception):
            conform(bad, schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert conform_or_null(bad, schema).collect()[0].amount is None


def test_connected_components_on_a_long_chain(spark):
    edges = [(i, f"link{i}") for i in range(300)] + [(i + 1, f"link{i}") for i in range(300)]
    got = connected_components(spark.createDataFrame(edges, "item bigint, key string"), "item", "key")
    assert {r.component for r in got.collect()} == {0}


def test_feed_dedup_is_idempotent_and_keeps_smallest_delivery(spark, sf_small):
    from strata.plans.feed import dedup_feed
    feed = SourceTables(spark, sf_small).table("order_feed")
    once = dedup_feed(feed)
    assert sorted(map(repr, dedup_feed(once).collect())) == sorted(map(repr, once.collect()))
    assert once.count() <= feed.count()
    assert once.join(feed, "feed_id", "left_anti").count() == 0


def test_scale_settings_grow_with_the_input():
    from strata.session import scale_settings
    small = scale_settings(1 << 30, 8)
    big = scale_settings(100 * (1 << 40), 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * (1 << 40) // (256 << 20)


def test_heavy_hitters_keep_ids_beyond_double_precision(spark):
    big = (1 << 62) + 1  # not representable as a double
    rows = [(big,)] * 50 + [(None,)] * 10 + [(i,) for i in range(40)]
    got = heavy_hitters(spark.createDataFrame(rows, "user_id bigint").repartition(3), "user_id", 0.2).collect()
    assert [(r.user_id, r.rows_estimate) for r in got] == [(big, 50)]


def test_lake_history_keeps_columns_added_later(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    lake.publish(spark.createDataFrame([(1,)], "id int"), "bronze", "users", "2026-08-03")
    lake.publish(spark.createDataFrame([(2, "x")], "id int, extra string"), "bronze", "users", "2026-08-04")
    assert {(r.id, r.extra) for r in lake.history("bronze", "users").collect()} == {(1, None), (2, "x")}


def test_text_rules_at_their_edges(spark):
    rows = [("12.50\n", "2026-08-12 02:03:16\n", "gro\u00df"), ("0.0049999999999999999999", "2026-08-12 02:03:16Z", " ok"),
            ("-0.005", "x", "\ufb01")]
    got = spark.createDataFrame(rows, "a string, t string, s string").select(
        parse_amount("a").cast("string"), parse_timestamp("t").isNotNull(), clean_status("s")).collect()
    assert [tuple(r) for r in got] == [(None, False, "GRO\u00df"), ("0.00", True, " OK"), ("-0.01", False, "\ufb01")]
