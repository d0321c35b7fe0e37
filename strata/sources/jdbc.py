"""Parallel, unchanged reads of whole database tables over JDBC.

A source table is read by ``numPartitions`` concurrent range queries on a
numeric column, so executors pull and write their slices directly and the
driver never holds table data. Timestamps are read without time zone, so that
no session zone shifts them; decimals keep their declared scale.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_IDENTIFIER = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def validate_table_name(name: str) -> str:
    """Accept ``table`` or ``schema.table`` made of plain identifiers; reject anything else.

    The name is placed into SQL sent to the database, so quotes, spaces,
    semicolons and comments are refused rather than escaped.
    """
    if not isinstance(name, str) or not _IDENTIFIER.match(name):
        raise ValueError(f"not a plain table identifier: {name!r}")
    return name


def jdbc_options(url: str, table: str, partition_column: str | None = None, lower_bound=None, upper_bound=None,
                 num_partitions: int = 1, fetch_size: int = 10_000, extra: dict | None = None) -> dict:
    """Reader options for a whole-table read, split into ranges of ``partition_column``."""
    options = {
        "url": url,
        "dbtable": validate_table_name(table),
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
    }
    if partition_column and num_partitions > 1 and lower_bound is not None and upper_bound is not None:
        validate_table_name(partition_column)
        options.update({
            "partitionColumn": partition_column,
            "lowerBound": str(lower_bound),
            "upperBound": str(upper_bound),
            "numPartitions": str(num_partitions),
        })
    options.update(extra or {})
    return options


def read_jdbc_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
                    num_partitions: int = 1, properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read every row and column of ``table``.

    With a ``partition_column`` the bounds are looked up first with one
    ``min``/``max`` query that the database answers; the ranges only split the
    work: rows outside the bounds and NULL keys still land in the first and
    last slices, so the result never depends on the number of slices.
    """
    validate_table_name(table)
    extra = dict(properties or {})
    lower = upper = None
    if partition_column and num_partitions > 1:
        validate_table_name(partition_column)
        bounds = (spark.read.format("jdbc")
                  .options(url=url, query=f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                          f"FROM {table}", **extra)
                  .load().collect()[0])
        lower, upper = bounds[0], bounds[1]
        if lower is None:
            partition_column = None
    options = jdbc_options(url, table, partition_column, lower, upper, num_partitions, fetch_size, extra)
    return spark.read.format("jdbc").options(**options).load()
