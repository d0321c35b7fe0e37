"""Data-quality rules evaluated as aggregations, one small result row per rule.

* ``not_null``       rows whose column is NULL
* ``unique``         rows whose non-NULL value occurs in more than one row (all copies)
* ``accepted_values`` rows whose non-NULL (transformed) value is outside a list
* ``relationships``  rows whose non-NULL value matches no row of a parent table

Rules carry optional ``keys`` (e.g. the run date) so one pass checks many
snapshots. Uniqueness and relationships aggregate values first, so a hot value
(one buyer holding a third of all rows) is a single row before any shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESULT_COLUMNS = ("rule", "table_name", "column_name", "failures", "rows")


@dataclass(frozen=True)
class Rule:
    rule: str
    table: str
    column: str
    values: tuple = ()
    transform: Callable[[Column], Column] | None = None
    parent_table: str | None = None
    parent_column: str | None = None
    extra: dict = field(default_factory=dict)


def not_null(table: str, column: str) -> Rule:
    return Rule("not_null", table, column)


def unique(table: str, column: str) -> Rule:
    return Rule("unique", table, column)


def accepted_values(table: str, column: str, values: Sequence, transform=None) -> Rule:
    return Rule("accepted_values", table, column, tuple(values), transform)


def relationships(table: str, column: str, parent_table: str, parent_column: str) -> Rule:
    return Rule("relationships", table, column, parent_table=parent_table, parent_column=parent_column)


ROW_RULES = ("not_null", "accepted_values")


def _row_failure(rule: Rule) -> Column:
    """Per-row failure condition of a rule decided by the row alone."""
    c = F.col(rule.column)
    if rule.rule == "not_null":
        return c.isNull()
    value = rule.transform(c) if rule.transform else c
    return c.isNotNull() & ~value.isin(*rule.values)


def _grouped_failures(rule: Rule, tables: Mapping[str, DataFrame], keys: list[str]) -> DataFrame:
    """Failures of a rule that needs the whole column: one aggregation (per key)."""
    df = tables[rule.table]
    c = F.col(rule.column)
    counts = df.filter(c.isNotNull()).groupBy(*keys, rule.column).agg(F.count(F.lit(1)).alias("n"))
    if rule.rule == "unique":
        failing = counts.filter(F.col("n") > 1)
    elif rule.rule == "relationships":
        parent = (tables[rule.parent_table].filter(F.col(rule.parent_column).isNotNull())
                  .select(*keys, F.col(rule.parent_column).alias(rule.column)).distinct())
        failing = counts.join(parent, [*keys, rule.column], "left_anti")
    else:
        raise ValueError(f"unknown rule {rule.rule!r}")
    return failing.groupBy(*keys).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("failures"))


def check(tables: Mapping[str, DataFrame], rules: Sequence[Rule], keys: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``rules``; one row per rule (and key): rule, table_name, column_name, failures, rows.

    Each checked table is aggregated once for its row count and all of its
    row-level rules (not-null, accepted values); uniqueness and relationships
    add one aggregation each and are joined onto that summary by key. The
    resulting wide row per key is then exploded into one row per rule, so
    every aggregate is computed once. A rule without failures reports 0.
    """
    keys = list(keys)
    per_table = []
    for name in dict.fromkeys(r.table for r in rules):
        own = [r for r in rules if r.table == name]
        measures = [F.count(F.lit(1)).alias("rows")]
        measures += [F.count_if(_row_failure(r)).alias(f"f{i}") for i, r in enumerate(own) if r.rule in ROW_RULES]
        wide = tables[name].groupBy(*keys).agg(*measures)
        for i, rule in enumerate(own):
            if rule.rule in ROW_RULES:
                continue
            grouped = _grouped_failures(rule, tables, keys).withColumnRenamed("failures", f"f{i}")
            if keys:
                wide = wide.join(grouped, keys, "left")
            else:
                # Global aggregates give exactly one row; the failure count is a scalar subquery.
                wide = wide.withColumn(f"f{i}", grouped.scalar())
        entries = F.array(*[
            F.struct(F.lit(r.rule).alias("rule"), F.lit(r.table).alias("table_name"),
                     F.lit(r.column).alias("column_name"),
                     F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("bigint").alias("failures"))
            for i, r in enumerate(own)])
        per_table.append(wide.select(*keys, F.explode(entries).alias("e"), F.col("rows").cast("bigint").alias("rows"))
                         .select(*keys, "e.rule", "e.table_name", "e.column_name", "e.failures", "rows"))
    out = per_table[0]
    for df in per_table[1:]:
        out = out.unionByName(df)
    return out
