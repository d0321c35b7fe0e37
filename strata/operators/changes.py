"""Apply change records to a snapshot: upserts, deletes and "latest change wins".

A change log can arrive in any order and more than once; the winner per key is
the change with the latest change time, ties by the largest delivery id, so
re-applying or re-ordering changes never alters the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.dedup import deduplicate


def latest_change(changes: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
    """One change per non-NULL ``key``: the first by ``order_by`` (e.g. latest time, then largest id)."""
    return deduplicate(changes, [key], order_by, keep_null_keys=False)


def upsert(previous: DataFrame, delta: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Previous rows whose key is NULL or absent from ``delta``, plus every ``delta`` row.

    The anti join keeps previous rows with a NULL key, since NULL matches nothing;
    adaptive execution broadcasts the changed keys when they are few.
    """
    cols = list(columns)
    delta_keys = delta.filter(F.col(key).isNotNull()).select(key).distinct()
    kept = previous.select(*cols).join(delta_keys, key, "left_anti")
    return kept.unionByName(delta.select(*cols))


def apply_changes(base: DataFrame, winners: DataFrame, key: str, columns: Sequence[str], op_col: str = "op",
                  delete_op: str = "delete") -> DataFrame:
    """Base rows without a change, plus one row per winning non-delete change.

    ``winners`` must hold at most one change per key (see :func:`latest_change`).
    """
    cols = list(columns)
    kept = base.select(*cols).join(winners.select(key), key, "left_anti")
    live = winners.filter(F.col(op_col) != F.lit(delete_op)).select(*cols)
    return kept.unionByName(live)
