"""Publish snapshots while the first attempt of some tasks fails; print what readers see as JSON.

Run in its own process, because task retries need a master with a failure budget.
"""

from __future__ import annotations

import json
import sys

from pyspark import TaskContext
from pyspark.sql import functions as F

from strata.sources.lake import Lake
from strata.session import build_session


def flaky(batches):
    """Fail the first attempt of every even partition (a stand-in for a lost executor)."""
    ctx = TaskContext.get()
    if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0:
        raise RuntimeError("simulated executor loss")
    for batch in batches:
        yield batch


def main(root: str) -> None:
    spark = build_session("local[4,3]", app_name="retried-publish", shuffle_partitions=4)
    rows = spark.range(0, 10_000, numPartitions=8).withColumn("v", F.col("id") * 2)
    flaky_rows = rows.mapInPandas(flaky, rows.schema)
    lake = Lake(spark, root)
    single = lake.publish(flaky_rows, "bronze", "numbers", "2026-08-05")
    dated = flaky_rows.withColumn("run_date", F.when(F.col("id") % 2 == 0, F.lit("2026-08-06"))
                                  .otherwise(F.lit("2026-08-07")).cast("date"))
    many = lake.publish_by_date(dated, "silver", "numbers", ["2026-08-06", "2026-08-07"])
    back = lake.read("bronze", "numbers", "2026-08-05")
    out = {
        "observed": single.rows,
        "rows": back.count(),
        "distinct": back.distinct().count(),
        "sum": back.agg(F.sum("id")).first()[0],
        "by_date": [p.rows for p in many],
        "by_date_read": [lake.read("silver", "numbers", d).count() for d in ("2026-08-06", "2026-08-07")],
    }
    print(json.dumps(out))


if __name__ == "__main__":
    main(sys.argv[1])
