"""The layered lake: bronze, silver and gold tables filed by run date.

Layout: ``{root}/{layer}/{table}/year=YYYY/month=MM/day=DD/version={stamp}/``. A lake opened for
one source system (``domain``) keeps its tables apart, under ``{root}/{layer}/{domain}/{table}``.

Each publication of a run date writes a new, immutable ``version=`` folder and
becomes visible only when the lake's commit marker ``_COMMITTED`` is added to
it after the write finished. Readers take the newest committed version, so

* a rerun replaces that date's snapshot for every reader and leaves other
  dates alone, without deleting anything first;
* a failed or half-written job leaves the earlier snapshot readable;
* an empty result is still a published snapshot that keeps its schema;
* a build can write several tables first and commit them together
  (:meth:`Lake.publish` with ``commit=False``, then :meth:`Lake.commit`), so a
  failure in one table leaves none of them visible.

Superseded versions stay on storage until a retention job removes them.
Listing touches only folder names (driver-side metadata, one entry per run
date and version); all table data is read and written by the executors.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.snapshots import RUN_DATE, SnapshotMissing, as_date

COMMITTED = "_COMMITTED"
LAYERS = ("bronze", "silver", "gold")


@dataclass(frozen=True)
class Published:
    """One committed snapshot: where it is and how many rows it holds."""

    layer: str
    table: str
    run_date: dt.date
    path: str
    rows: int | None


def _stamp() -> str:
    # Zero-padded nanoseconds first, so that names sort in publication order.
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Lake:
    """Snapshot tables under one root URI (``file:``, ``hdfs:``, ``s3a:`` ...), of one source system if given."""

    def __init__(self, spark: SparkSession, root: str, domain: str | None = None):
        self.spark = spark
        self.domain = domain
        # Fully qualified (scheme included), so written and listed paths compare equal.
        path = self._path(root.rstrip("/"))
        self.root = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString().rstrip("/")

    # -- paths -------------------------------------------------------------
    def table_root(self, layer: str, table: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}; expected one of {LAYERS}")
        return "/".join([self.root, layer, *([self.domain] if self.domain else []), table])

    def leaf(self, layer: str, table: str, run_date) -> str:
        d = as_date(run_date)
        return f"{self.table_root(layer, table)}/year={d.year:04d}/month={d.month:02d}/day={d.day:02d}"

    # -- Hadoop file system helpers (driver-side metadata only) -------------
    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _glob(self, pattern: str) -> list[str]:
        statuses = self._fs(pattern).globStatus(self._path(pattern))
        return [] if statuses is None else [s.getPath().toString() for s in statuses]

    # -- writing ------------------------------------------------------------
    def publish(self, df: DataFrame, layer: str, table: str, run_date, commit: bool = True) -> Published:
        """Write ``df`` as the snapshot of ``run_date``; the row count is observed during the write.

        With ``commit=False`` the written version stays invisible until
        :meth:`commit` is called for it.
        """
        d = as_date(run_date)
        target = f"{self.leaf(layer, table, d)}/version={_stamp()}"
        observation = Observation(f"rows_{uuid.uuid4().hex}")
        (df.observe(observation, F.count(F.lit(1)).alias("rows"))
           .write.mode("errorifexists").option("compression", "snappy").parquet(target))
        rows = int(observation.get.get("rows", 0) or 0)
        published = Published(layer, table, d, target, rows)
        if commit:
            self.commit([published])
        return published

    def commit(self, published: list[Published]) -> None:
        """Make written versions visible to readers (one small marker file each)."""
        for p in published:
            self._fs(p.path).create(self._path(f"{p.path}/{COMMITTED}")).close()

    def publish_by_date(self, df: DataFrame, layer: str, table: str, run_dates, date_col: str = RUN_DATE,
                        schema: T.StructType | None = None, spread: bool = True, count_rows: bool = True,
                        commit: bool = True) -> list[Published]:
        """Publish many run dates from one distributed write, each date separately.

        ``df`` holds all dates in ``date_col``. The date folders and the new version are
        partition columns of the write, so every task writes straight into the folder where its rows stay.
        Dates of ``run_dates`` without rows are published as empty snapshots with the schema.

        Rows are first rebalanced by date: adaptive execution splits a large date over many
        writers and joins small ones, by their measured size. With ``spread=False`` the rows are written by
        the tasks that hold them, with no shuffle: right for projections of a scan whose tasks each
        hold few run dates. ``count_rows`` adds a per-date row count read from the written files
        (``rows`` is None without it). With ``commit=False`` the versions stay invisible until
        :meth:`commit`. Only one such write may run on a table at a time.
        """
        dates = sorted({as_date(d) for d in run_dates})
        out_schema = schema or T.StructType([f for f in df.schema.fields if f.name != date_col])
        root, version, day = self.table_root(layer, table), _stamp(), F.col(date_col)
        folders = {"year": F.format_string("%04d", F.year(day)), "month": F.format_string("%02d", F.month(day)),
                   "day": F.format_string("%02d", F.dayofmonth(day)), "version": F.lit(version)}
        rows = df.filter(day.isin(dates))
        if spread:
            rows = rows.hint("rebalance", day)
        (rows.withColumns(folders).drop(date_col).write.mode("append").option("compression", "snappy")
             .partitionBy(*folders).parquet(root))
        paths = {d: f"{self.leaf(layer, table, d)}/version={version}" for d in dates}
        filled = {d: path for d, path in paths.items() if self._fs(path).exists(self._path(path))}
        counts = {}
        if count_rows and filled:
            written = self.spark.read.option("basePath", root).parquet(*filled.values())
            counts = dict(map(tuple, written.groupBy(F.make_date("year", "month", "day")).count().collect()))
        published = []
        for d in dates:
            if d in filled:
                published.append(Published(layer, table, d, filled[d], counts.get(d)))
            else:
                published.append(self.publish(self.spark.createDataFrame([], out_schema), layer, table, d, commit=False))
        if commit:
            self.commit(published)
        return published

    # -- reading ------------------------------------------------------------
    def committed_versions(self, layer: str, table: str, run_date) -> list[str]:
        markers = self._glob(f"{self.leaf(layer, table, run_date)}/version=*/{COMMITTED}")
        return sorted(m[: -len(COMMITTED) - 1] for m in markers)

    def latest(self, layer: str, table: str, run_date) -> str:
        versions = self.committed_versions(layer, table, run_date)
        if not versions:
            raise SnapshotMissing(f"{layer}.{table} has no snapshot for run date {as_date(run_date).isoformat()}")
        return versions[-1]

    def exists(self, layer: str, table: str, run_date) -> bool:
        return bool(self.committed_versions(layer, table, run_date))

    def read(self, layer: str, table: str, run_date) -> DataFrame:
        """The current snapshot of one run date; a date never published is an error."""
        return self.spark.read.parquet(self.latest(layer, table, run_date))

    def current_versions(self, layer: str, table: str) -> dict[dt.date, str]:
        """Newest committed version folder of every run date of a table."""
        pattern = f"{self.table_root(layer, table)}/year=*/month=*/day=*/version=*/{COMMITTED}"
        latest: dict[dt.date, str] = {}
        for marker in sorted(self._glob(pattern)):
            folder = marker[: -len(COMMITTED) - 1]
            parts = dict(p.split("=", 1) for p in folder.split("/") if "=" in p)
            d = dt.date(int(parts["year"]), int(parts["month"]), int(parts["day"]))
            latest[d] = folder
        return latest

    def run_dates(self, layer: str, table: str) -> list[dt.date]:
        return sorted(self.current_versions(layer, table))

    def superseded_versions(self, layer: str, table: str) -> list[str]:
        """Committed version folders that readers no longer see (a newer version of their date exists).

        The lake never deletes them itself; this listing is what a retention
        job may remove once no reader still uses them.
        """
        pattern = f"{self.table_root(layer, table)}/year=*/month=*/day=*/version=*/{COMMITTED}"
        committed = sorted(m[: -len(COMMITTED) - 1] for m in self._glob(pattern))
        current = set(self.current_versions(layer, table).values())
        return [v for v in committed if v not in current]

    def history(self, layer: str, table: str, start=None, end=None) -> DataFrame:
        """Current snapshots of all run dates in ``[start, end]``, labelled by ``run_date``.

        Only the folders of dates in range are opened: the date range is
        resolved against folder names before any file is read. A column that only
        some dates have is NULL on the others.
        """
        lo = as_date(start) if start is not None else dt.date.min
        hi = as_date(end) if end is not None else dt.date.max
        paths = [p for d, p in sorted(self.current_versions(layer, table).items()) if lo <= d <= hi]
        if not paths:
            raise SnapshotMissing(f"{layer}.{table} has no snapshot between {lo} and {hi}")
        df = (self.spark.read.option("basePath", self.table_root(layer, table)).option("mergeSchema", "true")
              .parquet(*paths))
        return (df.withColumn(RUN_DATE, F.make_date("year", "month", "day"))
                  .drop("year", "month", "day", "version"))


class LakeLayer:
    """One layer of a :class:`Lake`, with the read methods of :class:`strata.sources.snapshots.RawSnapshots`."""

    def __init__(self, lake: Lake, layer: str):
        self.lake = lake
        self.layer = layer

    def read(self, table: str, run_date, check: bool = True) -> DataFrame:
        # Resolving the newest committed version already fails for a missing date.
        return self.lake.read(self.layer, table, run_date)

    def exists(self, table: str, run_date) -> bool:
        return self.lake.exists(self.layer, table, run_date)

    def run_dates(self, table: str) -> list[dt.date]:
        return self.lake.run_dates(self.layer, table)

    def history(self, table: str, start=None, end=None) -> DataFrame:
        return self.lake.history(self.layer, table, start, end)
