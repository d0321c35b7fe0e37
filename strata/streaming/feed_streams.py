"""The order change feed read as a stream.

* :func:`run_feed_upsert` keeps the current orders table: each micro-batch's
  convertible changes (one winner per order id) are appended to a change log,
  failing values to a quarantine log; the current table is the base snapshot
  with the winning change of every order applied (merge on read). Winners are
  chosen by change time, then delivery id, so late or replayed changes never
  overwrite newer ones and the result does not depend on arrival order.
* :func:`run_changes_hourly` counts distinct changes per hour of change time.
* :func:`run_arrival_lag` measures delivery delay per hour of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions import hour_start, normalize_op, parse_timestamp
from strata.operators.changes import apply_changes
from strata.plans.feed import (
    CHANGE_COLUMNS,
    CURRENT_ORDER_COLUMNS,
    FEED_BASE_RUN_DATE,
    quarantine,
    typed_feed,
    winning_changes,
)
from strata.session import work_folder
from strata.sources.snapshots import SourceTables
from strata.streaming.sinks import batch_id_of, committed_batches, read_batches_after, read_latest, write_batch

FEED_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_amount", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("updated_at", T.StringType()),
])
CHANGE_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("order_amount", T.DecimalType(18, 2)),
    T.StructField("currency", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("raw_value", T.StringType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("op", T.StringType()),
    T.StructField("changes", T.LongType()),
])
LAG_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("rows", T.LongType()),
    T.StructField("max_lag_seconds", T.DoubleType()),
    T.StructField("late_rows", T.LongType()),
])
LATE_AFTER_SECONDS = 3600


def read_feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Feed files at ``path`` (a file, a folder or a pattern) as a stream, in arrival order."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(query_builder, checkpoint: str):
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# -- current orders ---------------------------------------------------------------
def run_feed_upsert(stream: DataFrame, root: str):
    """Append each micro-batch's winning changes and quarantined values under ``root``."""
    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        typed = typed_feed(batch)
        good = typed.filter(F.col("converts") & F.col("order_id").isNotNull()).drop("converts")
        write_batch(winning_changes(good).select(*CHANGE_SCHEMA.fieldNames()), root, "changes", batch_id)
        write_batch(quarantine(batch), root, "quarantine", batch_id)

    return _run(stream.writeStream.foreachBatch(apply_batch), f"{root}/checkpoint")


def _compacted(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """The newest compacted winners and the last change batch they cover (-1 when none)."""
    folders = committed_batches(spark, root, "compacted")
    if not folders:
        return spark.createDataFrame([], CHANGE_SCHEMA), -1
    return spark.read.schema(CHANGE_SCHEMA).parquet(folders[-1]), batch_id_of(folders[-1])


def logged_winners(spark: SparkSession, root: str) -> DataFrame:
    """The winning change per order over the compacted winners and every later change batch."""
    compacted, through = _compacted(spark, root)
    later = read_batches_after(spark, root, "changes", CHANGE_SCHEMA, through)
    return winning_changes(compacted.unionByName(later))


def compact_changes(spark: SparkSession, root: str) -> int:
    """Fold all committed change batches into one winners table; returns the last batch covered.

    Choosing the latest change per order is associative and idempotent, so
    readers get the same current table before and after, and the log they
    read shrinks to one row per changed order plus the newer batches.
    """
    batches = committed_batches(spark, root, "changes")
    if not batches:
        return -1
    through = batch_id_of(batches[-1])
    compacted, done = _compacted(spark, root)
    if done >= through:
        return done
    later = [f for f in batches if done < batch_id_of(f) <= through]
    winners = winning_changes(compacted.unionByName(spark.read.schema(CHANGE_SCHEMA).parquet(*later)))
    write_batch(winners, root, "compacted", through)
    return through


def current_table(spark: SparkSession, base: DataFrame, root: str) -> DataFrame:
    """Base snapshot with the winning logged change of every order applied (deletes remove the order)."""
    return apply_changes(base, logged_winners(spark, root), "order_id", CURRENT_ORDER_COLUMNS)


def stream_feed_upsert(spark: SparkSession, tables_dir: str, base_run_date=FEED_BASE_RUN_DATE,
                       root: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current orders after merging the whole order feed, read as a stream, into the last snapshot."""
    root = root or work_folder(spark, "feed-upsert")
    run_feed_upsert(read_feed_stream(spark, SourceTables(spark, tables_dir).stream_path("order_feed"), max_files_per_trigger), root)
    compact_changes(spark, root)
    base = SourceTables(spark, tables_dir).snapshot("order_snapshots", base_run_date).select(*CURRENT_ORDER_COLUMNS)
    return current_table(spark, base, root)


# -- hourly change counts ---------------------------------------------------------
def hourly_changes(stream: DataFrame) -> DataFrame:
    """Distinct changes (re-deliveries collapsed) per hour of change time and operation.

    Re-deliveries can arrive days late, so the de-duplication keeps its keys without a
    watermark: exact, with state that grows with the number of distinct changes (use the
    RocksDB state store on clusters).
    """
    distinct = stream.filter(parse_timestamp("updated_at").isNotNull()).dropDuplicates(list(CHANGE_COLUMNS))
    return (distinct.groupBy(hour_start(parse_timestamp("updated_at")).alias("window_start"),
                             normalize_op("op").alias("op"))
            .agg(F.count(F.lit(1)).alias("changes")))


def run_complete(result: DataFrame, root: str, name: str):
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, root, name, batch_id)
    return _run(result.writeStream.outputMode("complete").foreachBatch(keep), f"{root}/checkpoint-{name}")


def feed_changes_hourly(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Distinct order changes per hour of change time and operation, with the feed read as a stream."""
    root = root or work_folder(spark, "feed-hourly")
    run_complete(hourly_changes(read_feed_stream(spark, SourceTables(spark, tables_dir).stream_path("order_feed"))), root, "hourly")
    return read_latest(spark, root, "hourly", HOURLY_SCHEMA)


# -- arrival lag ------------------------------------------------------------------
def arrival_lag(stream: DataFrame) -> DataFrame:
    """Per hour of arrival: rows, largest delay in seconds and rows delayed over an hour."""
    lag = F.timestamp_diff("MICROSECOND", parse_timestamp("updated_at"), F.col("received_at")) / F.lit(1e6)
    return (stream.groupBy(hour_start("received_at").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("rows"), F.max(lag).alias("max_lag_seconds"),
                 F.count_if(lag > LATE_AFTER_SECONDS).alias("late_rows")))


def feed_arrival_lag(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rows, largest delivery delay and rows over an hour late, per hour of arrival, over the streamed feed."""
    root = root or work_folder(spark, "feed-lag")
    run_complete(arrival_lag(read_feed_stream(spark, SourceTables(spark, tables_dir).stream_path("order_feed"))), root, "lag")
    return read_latest(spark, root, "lag", LAG_SCHEMA)
