"""Approximate and heavy-hitter aggregates.

* distinct counts use HyperLogLog sketches (``hll_sketch_agg``), merged from
  per-task sketches instead of shuffling every distinct value, and exact while
  a group is small;
* quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``);
* heavy hitters are found exactly in two passes (Arrow inside the tasks): a value holding at least a
  share ``s`` of all rows holds at least ``s`` of the rows of some task, so each
  task proposes only its locally frequent values (at most ``1/s`` of them) and
  a second pass counts just those candidates.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _local_candidates(column: str, share: float):
    """Per task: values holding at least ``share`` of the task's rows (exact 64-bit counts in Arrow)."""
    def propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, total = [], 0
        for batch in batches:
            total += batch.num_rows
            counted = pc.value_counts(batch.column(0).drop_null())
            parts.append(pa.table({"value": counted.field("values"), "n": counted.field("counts")}))
        if not parts or total == 0:
            return
        merged = pa.concat_tables(parts).group_by("value").aggregate([("n", "sum")])
        frequent = merged.filter(pc.greater_equal(merged["n_sum"], share * total))
        yield pa.RecordBatch.from_arrays([frequent["value"].combine_chunks().cast(pa.int64())], names=[column])
    return propose


def heavy_hitters(df: DataFrame, column: str, share: float, report_share: float | None = None,
                  max_candidates: int | None = None) -> DataFrame:
    """Values of a bigint ``column`` holding at least ``share`` of all rows, with exact row counts.

    ``report_share`` (default ``share``) is the reported cut; the candidate set
    holds at most ``num_partitions / share`` values, a proven bound, so it is
    broadcast to the counting pass.
    """
    report_share = share if report_share is None else report_share
    partitions = df.rdd.getNumPartitions()
    bound = max_candidates or int(partitions / share) + 1
    schema = T.StructType([T.StructField(column, T.LongType())])
    candidates = df.select(column).mapInArrow(_local_candidates(column, share), schema).distinct()
    if candidates.count() > bound:
        raise RuntimeError("candidate set exceeds its bound")
    counted = (df.join(F.broadcast(candidates), column, "left_semi")
                 .groupBy(column).agg(F.count(F.lit(1)).alias("rows_estimate")))
    total = df.agg(F.count(F.lit(1)).alias("n"))
    n = total.scalar()
    return (counted.withColumn("share", F.col("rows_estimate") / n)
                   .filter(F.col("rows_estimate") >= F.lit(report_share) * n))
