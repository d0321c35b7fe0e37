"""Readers and writers: source snapshots, the layered lake and JDBC tables."""

from strata.sources.jdbc import read_jdbc_table, validate_table_name
from strata.sources.lake import Lake, LakeLayer, Published
from strata.sources.snapshots import RAW_SNAPSHOT_TABLES, RawSnapshots, SnapshotMissing, SourceTables

__all__ = [
    "RAW_SNAPSHOT_TABLES",
    "Lake",
    "LakeLayer",
    "Published",
    "RawSnapshots",
    "SnapshotMissing",
    "SourceTables",
    "read_jdbc_table",
    "validate_table_name",
]
