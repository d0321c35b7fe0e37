"""The landing log: one row per attempt to land a raw snapshot file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.snapshots import as_date

SUCCESS = "success"
FAILED = "failed"


def landed_tables(landings: DataFrame, run_date) -> set[str]:
    """Tables with at least one successful landing for ``run_date`` (a handful of names)."""
    rows = (landings.filter((F.col("run_date") == F.lit(as_date(run_date))) & (F.col("status") == SUCCESS))
            .select("table_name").distinct().collect())
    return {r[0] for r in rows}
