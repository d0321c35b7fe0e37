"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before it kept: poor documents go, then exact and near copies,
then sources are brought to their target weights, and what is left is packed. Every stage is
written as Parquet under the shared work folder and read back by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import exact_dedup, mixing, near_dedup, packing, quality
from strata.llm.tables import read_table, stored


def drop_poor(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return quality.drop_poor_documents(docs, quality.read_annotations(spark, tables_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_dedup.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return mixing.repeat_to_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return packing.pack_sequences(docs)


STAGES = [
    ("quality", drop_poor),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mix sources", mix),
    ("pack", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
