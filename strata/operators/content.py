"""Compare whole groups of rows by a short summary of their content.

A summary adds up two 64-bit hashes of every row. It does not depend on the order of the rows, counts repeated
rows as often as they occur, and summaries of parts add up to the summary of the whole. Groups
with different rows have different summaries but for odds of about one in 2**100.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SUMMARY = ("rows", "sum_a", "sum_b")
WIDE = "decimal(38,0)"  # holds the sum of any number of 64-bit hashes


def row_hashes(columns: Iterable[str]) -> tuple[Column, Column]:
    """Two hashes of a row. Spark's hash skips NULLs, so a text of flags says where they are."""
    columns = list(columns)
    flags = F.concat(*(F.isnull(c).cast("int").cast("string") for c in columns))
    return F.xxhash64(flags, *columns), F.xxhash64(F.lit("b"), *reversed(columns), flags)


def summarize(columns: Iterable[str]) -> list[Column]:
    """Aggregates that summarize the rows of a group by these columns."""
    a, b = row_hashes(columns)
    return [F.count(F.lit(1)).alias("rows"), F.sum(a.cast(WIDE)).cast(WIDE).alias("sum_a"), F.sum(b.cast(WIDE)).cast(WIDE).alias("sum_b")]


def merge_summaries() -> list[Column]:
    """Aggregates that turn summaries of parts into the summary of the whole."""
    return [F.sum("rows").alias("rows"), F.sum("sum_a").cast(WIDE).alias("sum_a"), F.sum("sum_b").cast(WIDE).alias("sum_b")]


def same_content(one: str, other: str) -> Column:
    """Whether two summaries, columns of structs, are of equal content; a missing one equals only a missing one."""
    return F.col(one).eqNullSafe(F.col(other))


def summary_struct() -> Column:
    return F.struct(*SUMMARY)
