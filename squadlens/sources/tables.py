"""Scans of the roster tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROSTER_SNAPSHOTS = "roster_snapshots"
SNAPSHOT_LINES = "snapshot_lines"
ROSTER_HISTORY = "roster_history"
BATCH_LOG = "batch_log"
POSITION_GROUPS = "position_groups"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ROSTER_SNAPSHOTS)


def position_groups(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, POSITION_GROUPS)
