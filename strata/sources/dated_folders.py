"""Tables in plain date folders, as other tools write and read them.

Layout: ``{root}/{table}/year=YYYY/month=MM/day=DD/``, holding data files and nothing else. There are no
versions and no markers: whatever lies in a date folder is that date's snapshot, so a tool that reads
the whole folder is always right.

To keep it so, a date folder is written once and never again. Rows are first written under a name that starts with
``_``, which readers skip, and the finished folder is then renamed into place, one
rename per date. A job that dies before leaves nothing that a reader sees, and a
rerun adds the missing dates only. Should two jobs write the same date at once, the later folder ends up inside the first one under its hidden name.

Renaming a folder is one step on HDFS and local file systems. On plain object stores it copies file by file; there,
write to a :class:`strata.sources.lake.Lake` instead.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.sources.snapshots import RUN_DATE, SnapshotMissing, as_date

JOBS = 8  # dates written at the same time


def _folder(day: dt.date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


class DatedFolders:
    """Snapshot tables in plain date folders; reads like :class:`strata.sources.lake.LakeLayer`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _path(self, path: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self.spark._jsc.hadoopConfiguration())

    def leaf(self, table: str, run_date) -> str:
        return f"{self.root}/{table}/{_folder(as_date(run_date))}"

    def run_dates(self, table: str) -> list[dt.date]:
        """Dates that have a folder, by folder names alone."""
        pattern = f"{self.root}/{table}/year=*/month=*/day=*"
        found = self._fs(pattern).globStatus(self._path(pattern)) or []
        names = [status.getPath().toString().split("/")[-3:] for status in found if status.isDirectory()]
        return sorted(dt.date(*(int(part.split("=", 1)[1]) for part in name)) for name in names)

    def exists(self, table: str, run_date) -> bool:
        folder = self.leaf(table, run_date)
        return self._fs(folder).exists(self._path(folder))

    def read(self, table: str, run_date, check: bool = True) -> DataFrame:
        if check and not self.exists(table, run_date):
            raise SnapshotMissing(f"{table} has no folder for run date {as_date(run_date).isoformat()}")
        return self.spark.read.parquet(self.leaf(table, run_date))

    def history(self, table: str, start=None, end=None) -> DataFrame:
        """All rows of the dates in ``[start, end]``, labelled by run date; other folders are not opened."""
        lo, hi = as_date(start or dt.date.min), as_date(end or dt.date.max)
        dates = [d for d in self.run_dates(table) if lo <= d <= hi]
        if not dates:
            raise SnapshotMissing(f"{table} has no folder between {lo} and {hi}")
        rows = (self.spark.read.option("basePath", f"{self.root}/{table}").option("mergeSchema", "true")
                .parquet(*(self.leaf(table, d) for d in dates)))
        return rows.withColumn(RUN_DATE, F.make_date("year", "month", "day")).drop("year", "month", "day")

    def add_dates(self, df: DataFrame, table: str, run_dates: Iterable[dt.date]) -> list[dt.date]:
        """Write the given run dates of ``df`` (labelled by run date), except those that have a folder already.

        Every date is computed and written by a job of its own, several side by side. A task then holds no rows of other
        dates, and rows need not be sorted by date. Dates without rows get a folder with an empty file that holds the schema.
        """
        missing = sorted(set(run_dates) - set(self.run_dates(table)))
        if not missing:
            return []
        hidden = f"{self.root}/{table}/_writing-{uuid.uuid4().hex}"

        def write(date: dt.date) -> None:
            rows = df.filter(F.col(RUN_DATE) == F.lit(date)).drop(RUN_DATE)
            rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{hidden}/{_folder(date)}")

        with ThreadPoolExecutor(JOBS) as pool:
            list(pool.map(write, missing))
        fs = self._fs(hidden)
        for date in missing:
            written, folder = f"{hidden}/{_folder(date)}", self.leaf(table, date)
            fs.mkdirs(self._path(folder).getParent())
            # A unique hidden name first: if another job has made the folder by now, ours moves inside it unseen.
            ready = f"{self.root}/{table}/_ready-{uuid.uuid4().hex}"
            if not (fs.rename(self._path(written), self._path(ready)) and fs.rename(self._path(ready), self._path(folder))):
                raise OSError(f"could not move {written} to {folder}")
        fs.delete(self._path(hidden), True)  # written above and emptied by now
        return missing
