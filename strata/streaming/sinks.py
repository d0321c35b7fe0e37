"""Per-batch folders written from ``foreachBatch``, and their readers.

Layout: ``{root}/{name}/batch_id={id}/attempt={uuid}/`` with Spark's ``_SUCCESS``
marker. A batch that is replayed after a failure writes a new attempt; readers
only see committed attempts and take either all of them (logs whose consumers
are idempotent) or the newest batch (complete-mode results).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

SUCCESS = "_SUCCESS"


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> str:
    path = f"{root}/{name}/batch_id={batch_id:012d}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return path


def committed_batches(spark: SparkSession, root: str, name: str) -> list[str]:
    """Committed attempt folders of ``name``, oldest batch first."""
    jvm = spark._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{root}/{name}/batch_id=*/attempt=*/{SUCCESS}")
    statuses = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    folders = [] if statuses is None else [s.getPath().getParent().toString() for s in statuses]
    return sorted(folders)


def read_all(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """Union of every committed batch (empty with ``schema`` when there is none)."""
    folders = committed_batches(spark, root, name)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_latest(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The newest committed batch (the full result of a complete-mode aggregation)."""
    folders = committed_batches(spark, root, name)
    if not folders:
        return spark.createDataFrame([], schema)
    # Attempts of one batch hold the same rows, so any committed attempt of the newest batch will do.
    return spark.read.schema(schema).parquet(folders[-1])


def batch_id_of(folder: str) -> int:
    return int(folder.split("batch_id=")[1].split("/")[0])


def read_batches_after(spark: SparkSession, root: str, name: str, schema, after: int) -> DataFrame:
    """Union of the committed batches with an id above ``after``."""
    folders = [f for f in committed_batches(spark, root, name) if batch_id_of(f) > after]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
