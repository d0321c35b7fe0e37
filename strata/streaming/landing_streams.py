"""The landing log read as a stream: landing status, and refreshing silver and gold on arrival.

:func:`run_refresh` rebuilds a run date once both of its raw snapshots have a
successful landing, and again after any later successful landing of it. Each
micro-batch appends its successful landings to a log; the dates touched by the
batch whose two tables are both landed (per the whole log) are rebuilt in one
multi-date job and recorded in a build log. The checkpoint guarantees that a
restart resumes after the last completed batch, so built dates are not rebuilt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.landings import FAILED, SUCCESS
from strata.plans.pipeline import SOURCE_TABLES, build_dates, open_lake, raw_zone
from strata.session import work_folder
from strata.sources.lake import Lake
from strata.sources.snapshots import SourceTables
from strata.streaming.sinks import read_all, read_latest, write_batch

LANDINGS_SCHEMA = T.StructType([
    T.StructField("landing_id", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("landed_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("object_key", T.StringType()),
])
STATUS_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("attempts", T.LongType()),
    T.StructField("failures", T.LongType()),
    T.StructField("first_success_at", T.TimestampNTZType()),
    T.StructField("last_success_at", T.TimestampNTZType()),
    T.StructField("ready", T.BooleanType()),
])
BUILD_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("users_landing_id", T.LongType()),
    T.StructField("orders_landing_id", T.LongType()),
    T.StructField("dim_users_rows", T.LongType()),
    T.StructField("fct_daily_sales_rows", T.LongType()),
])
LANDED_SCHEMA = T.StructType([
    T.StructField("run_date", T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("landing_id", T.LongType()),
])


def read_landings_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(LANDINGS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _run(builder, checkpoint: str):
    query = builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# -- landing status ---------------------------------------------------------------
def landing_counts(stream: DataFrame) -> DataFrame:
    ok = F.col("status") == SUCCESS
    return stream.groupBy("run_date", "table_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == FAILED).alias("failures"),
        F.min(F.when(ok, F.col("landed_at"))).alias("first_success_at"),
        F.max(F.when(ok, F.col("landed_at"))).alias("last_success_at"))


def with_ready(counts: DataFrame) -> DataFrame:
    """ready: both source tables of the run date have a success (same value on both rows)."""
    by_date = Window.partitionBy("run_date")
    landed = F.col("first_success_at").isNotNull()
    ready = F.lit(True)
    for table in SOURCE_TABLES:
        ready = ready & (F.max(F.when(landed & (F.col("table_name") == table), 1).otherwise(0)).over(by_date) == 1)
    return counts.withColumn("ready", ready)


def run_landing_status(stream: DataFrame, root: str):
    def keep(batch: DataFrame, batch_id: int) -> None:
        write_batch(with_ready(batch), root, "status", batch_id)
    return _run(landing_counts(stream).writeStream.outputMode("complete").foreachBatch(keep), f"{root}/checkpoint")


def landing_status(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Landing attempts, failures, success times and readiness per run date and table, over the streamed log."""
    root = root or work_folder(spark, "landing-status")
    run_landing_status(read_landings_stream(spark, SourceTables(spark, tables_dir).stream_path("landings")), root)
    return read_latest(spark, root, "status", STATUS_SCHEMA)


# -- refresh on arrival -----------------------------------------------------------
def run_refresh(stream: DataFrame, raw, lake: Lake, root: str):
    """Rebuild silver and gold of each run date whose both tables have landed, as landings arrive."""
    spark = stream.sparkSession

    def refresh(batch: DataFrame, batch_id: int) -> None:
        landed = batch.filter(F.col("status") == SUCCESS).select("run_date", "table_name", "landing_id")
        write_batch(landed, root, "landed", batch_id)
        # Only landing metadata reaches the driver: at most one row per run date touched by this batch.
        touched = [r[0] for r in landed.select("run_date").distinct().collect()]
        if not touched:
            return
        latest = (read_all(spark, root, "landed", LANDED_SCHEMA)
                  .filter(F.col("run_date").isin(touched))
                  .groupBy("run_date").pivot("table_name", list(SOURCE_TABLES)).agg(F.max("landing_id")))
        # A batch replayed after a stop finds its dates in the build log and leaves them alone.
        done = {(r["run_date"], r["users_landing_id"], r["orders_landing_id"])
                for r in read_all(spark, root, "builds", BUILD_SCHEMA).filter(F.col("run_date").isin(touched)).collect()}
        ready = [r for r in latest.filter(F.col("users").isNotNull() & F.col("orders").isNotNull()).collect()
                 if (r["run_date"], r["users"], r["orders"]) not in done]
        if not ready:
            return
        built = build_dates(raw, lake, [r["run_date"] for r in ready], count_rows=True, checks=True)
        dim_rows = {p.run_date: p.rows for p in built["dim_users"]}
        fct_rows = {p.run_date: p.rows for p in built["fct_daily_sales"]}
        records = [(r["run_date"], r["users"], r["orders"], dim_rows[r["run_date"]], fct_rows[r["run_date"]])
                   for r in ready]
        write_batch(spark.createDataFrame(records, BUILD_SCHEMA), root, "builds", batch_id)

    return _run(stream.writeStream.foreachBatch(refresh), f"{root}/checkpoint")


def builds(spark: SparkSession, root: str) -> DataFrame:
    """The latest build of every run date (by its landing ids)."""
    log = read_all(spark, root, "builds", BUILD_SCHEMA)
    newest = Window.partitionBy("run_date").orderBy(F.col("users_landing_id").desc(), F.col("orders_landing_id").desc())
    return (log.withColumn("n", F.row_number().over(newest)).filter("n = 1").drop("n"))


def refresh_on_arrival(spark: SparkSession, tables_dir: str, root: str | None = None,
                       lake_root: str | None = None) -> DataFrame:
    """Stream the landing log and rebuild silver and gold of each fully landed run date."""
    root = root or work_folder(spark, "refresh")
    lake = open_lake(spark, lake_root, "lake")
    stream = read_landings_stream(spark, SourceTables(spark, tables_dir).stream_path("landings"))
    run_refresh(stream, raw_zone(spark, tables_dir), lake, root)
    return builds(spark, root)
