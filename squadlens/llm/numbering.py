"""Gapless numbers within groups, without one task per group."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def salt(rows: int, *columns: str | Column) -> Column:
    """A part number that spreads `rows` rows over about as many runs as each run then has rows."""
    return F.pmod(F.xxhash64(*columns), F.lit(math.isqrt(rows) + 1))


def number_rows(df: DataFrame, group: str, runs: list[str], order: list[str], to: str) -> DataFrame:
    """Add column `to`: 0, 1, 2, ... within each `group`, by `runs` and then `order`.

    A group is cut into runs. Each run's first number is the total size of the runs
    before it, so only the rows of one run are ever sorted together, and a group that
    holds most of the table is numbered by many tasks.
    """
    keys = [group, *runs]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy(*runs).rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(*[F.col(k).alias(f"_{k}") for k in keys], F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    same = [df[k].eqNullSafe(firsts[f"_{k}"]) for k in keys]
    joined = df.join(firsts, same)
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return joined.withColumn(to, (F.col("_first") + place).cast("long")).drop("_first", *[f"_{k}" for k in keys])
