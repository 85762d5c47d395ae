"""Deterministic ranking of aggregated groups: metric descending, key ascending."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_order(metric: str, key: str | Sequence[str], ascending: bool = False) -> list[Column]:
    """Sort order with the metric first, then the key; nulls last in both."""
    keys = [key] if isinstance(key, str) else list(key)
    m = F.col(metric).asc_nulls_last() if ascending else F.col(metric).desc_nulls_last()
    return [m] + [F.col(k).asc_nulls_last() for k in keys]


def rank_within(
    df: DataFrame,
    partition: Sequence[str],
    metric: str,
    key: str | Sequence[str],
    name: str = "rank",
    ascending: bool = False,
) -> DataFrame:
    """Number groups 1..n inside each partition, no gaps and no shared ranks.

    Meant for aggregated rows (one per group), so each window partition holds
    groups, not players.
    """
    w = Window.partitionBy(*partition).orderBy(*rank_order(metric, key, ascending))
    return df.withColumn(name, F.row_number().over(w).cast("int"))
