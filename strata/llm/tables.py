"""Reading input tables and keeping intermediate ones in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, purpose: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    The written table cuts the lineage, is computed once however often it is read, and
    survives the loss of any executor.
    """
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_row_keys(df: DataFrame, name: str = "row_key") -> DataFrame:
    """``df`` with a column ``name`` that differs in every row; stored, so that a key always names the same row."""
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "keyed-rows", "zstd")
