"""Raw snapshot tables: one row per source row per landed run date.

The raw zone keeps every landed copy of a source table in one table with a
``run_date`` column (``user_snapshots``, ``order_snapshots``), or in the lake's
``year=/month=/day=`` folders (see :mod:`strata.sources.lake`). Reading one run
date is a filter on ``run_date`` that Spark pushes into the Parquet scan (row
groups of other dates are skipped; with a partitioned layout whole folders are).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN_DATE = "run_date"


class SnapshotMissing(LookupError):
    """A run date has no landed snapshot of a table."""


def as_date(value: dt.date | str) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


class SourceTables:
    """Parquet tables stored as ``{folder}/{name}.parquet``: one file, or a folder of files.

    A snapshot table stored partitioned by ``run_date`` (``run_date=YYYY-MM-DD``
    sub-folders) is read the same way, and a run-date filter then prunes whole
    folders instead of row groups.

    Only paths and the session are held; every method returns a lazy DataFrame
    except the existence and run-date listings, which return a few driver-side
    values (at most one per run date).
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Path pattern that streams a table stored as one file or as a folder; a missing table is an error."""
        _ = self.table(name).schema
        return f"{self.path(name)}*"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str, run_date) -> bool:
        """True when the snapshot of ``run_date`` holds at least one row."""
        d = as_date(run_date)
        return bool(self.table(name).select(RUN_DATE).filter(F.col(RUN_DATE) == F.lit(d)).limit(1).count())

    def snapshot(self, name: str, run_date, keep_run_date: bool = False, check: bool = True) -> DataFrame:
        """Rows of one run date; a run date that was never landed is an error."""
        d = as_date(run_date)
        if check and not self.exists(name, d):
            raise SnapshotMissing(f"{name} has no snapshot for run date {d.isoformat()}")
        df = self.table(name).filter(F.col(RUN_DATE) == F.lit(d))
        return df if keep_run_date else df.drop(RUN_DATE)

    def _partition_dates(self, name: str) -> list[dt.date] | None:
        """Run dates from ``run_date=`` folder names when the table is stored that way, else None."""
        jvm = self.spark._jvm
        pattern = jvm.org.apache.hadoop.fs.Path(f"{self.path(name)}/{RUN_DATE}=*")
        statuses = pattern.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(pattern)
        if not statuses:
            return None
        names = [st.getPath().getName().split("=", 1)[1] for st in statuses if st.isDirectory()]
        return sorted({dt.date.fromisoformat(n) for n in names if n != "__HIVE_DEFAULT_PARTITION__"})

    def run_dates(self, name: str) -> list[dt.date]:
        """Landed run dates of a table, in order.

        For a table partitioned by run date this is a listing of folder names;
        otherwise one small aggregate over the ``run_date`` column.
        """
        listed = self._partition_dates(name)
        if listed is not None:
            return listed
        rows = self.table(name).select(RUN_DATE).distinct().collect()
        return sorted(r[0] for r in rows if r[0] is not None)

    def history(self, name: str, start=None, end=None) -> DataFrame:
        """All rows with ``start <= run_date <= end`` (either bound optional), labelled by run date."""
        df = self.table(name)
        if start is not None:
            df = df.filter(F.col(RUN_DATE) >= F.lit(as_date(start)))
        if end is not None:
            df = df.filter(F.col(RUN_DATE) <= F.lit(as_date(end)))
        return df


# Raw tables of the source system and the snapshot tables that hold their landed copies.
RAW_SNAPSHOT_TABLES = {"users": "user_snapshots", "orders": "order_snapshots"}


class RawSnapshots:
    """The raw zone as snapshot tables with a ``run_date`` column.

    Same methods as :class:`strata.sources.lake.LakeLayer`, so the silver and
    gold builds read either form.
    """

    def __init__(self, tables: SourceTables, names: dict[str, str] | None = None):
        self.tables = tables
        self.names = dict(names or RAW_SNAPSHOT_TABLES)

    def read(self, table: str, run_date, check: bool = True) -> DataFrame:
        return self.tables.snapshot(self.names[table], run_date, check=check)

    def exists(self, table: str, run_date) -> bool:
        return self.tables.exists(self.names[table], run_date)

    def run_dates(self, table: str) -> list[dt.date]:
        return self.tables.run_dates(self.names[table])

    def history(self, table: str, start=None, end=None) -> DataFrame:
        return self.tables.history(self.names[table], start, end)
