"""A player's row for a day, and per-group aggregates put back on rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from squadlens.session import cut_lineage


def player_day_rows(
    df: DataFrame, key: str = "rownum", day: str = "snapshot_date", columns: Sequence[str] | None = None
) -> DataFrame:
    """One row per (key, day): the latest received_at, then the largest wage text.

    Rows still tied are ordered by their other columns in table order, so the pick is
    the same for every job. With `columns`, only those (besides key, day, arrival and
    wage) are kept. They are all that is shuffled, except for players whose tied rows
    differ in them: these are picked from whole rows.

    Rows with a null key are ignored. The window is partitioned by player and day,
    groups of a handful of rows, so no partition grows with a hot club or nation.
    """
    keyed = df.where(F.col(key).isNotNull())
    of_day = Window.partitionBy(key, day)

    def first(rows: DataFrame) -> DataFrame:
        place = F.row_number().over(of_day.orderBy(*pick_order(rows.columns, [key, day])))
        return rows.withColumn("_pick", place).where(F.col("_pick") == 1).drop("_pick")

    if columns is None:
        return first(keyed)
    names = [c for c in df.columns if c in {key, day, "received_at", "wage", *columns}]
    place = F.rank().over(of_day.orderBy(*pick_order(["received_at", "wage"], [])))
    best = keyed.select(*names).withColumn("_place", place).where(F.col("_place") == 1).drop("_place").dropDuplicates()
    counted = cut_lineage(best.withColumn("_rows", F.count(F.lit(1)).over(of_day)))
    clear, tied = counted.where(F.col("_rows") == 1).drop("_rows"), counted.where(F.col("_rows") > 1).select(key, day).distinct()
    if tied.isEmpty():
        return clear
    return clear.unionByName(first(keyed.join(tied, [key, day], "left_semi")).select(*names))


def pick_order(columns: Sequence[str], partition: Sequence[str]) -> list[Column]:
    """Latest arrival, then largest wage text (null smallest), then the other columns."""
    first = ["received_at", "wage"]
    rest = [c for c in columns if c not in first and c not in partition]
    return [F.col(c).desc_nulls_last() for c in first if c in columns] + [F.col(c).asc_nulls_first() for c in rest]


def pick_order_sql(columns: Sequence[str], partition: Sequence[str]) -> str:
    """The same order as `pick_order`, as a DuckDB ORDER BY list."""
    first = ["received_at", "wage"]
    rest = [c for c in columns if c not in first and c not in partition]
    return ", ".join([f"{c} DESC NULLS LAST" for c in first] + [f"{c} ASC NULLS FIRST" for c in rest])


def on_latest_day(df: DataFrame, day: str = "snapshot_date") -> DataFrame:
    """The rows of the table's latest day, as a literal filter that reaches the scan.

    Only the day column is read to find the latest day (one value comes back);
    the filter then lets Parquet skip row groups of other days.
    """
    last = df.agg(F.max(day)).first()[0]
    return df.where(F.col(day) == F.lit(last)) if last is not None else df.limit(0)


def split_latest_day(df: DataFrame, day: str = "snapshot_date") -> tuple[DataFrame, DataFrame]:
    """The rows before the table's latest day, and those of that day."""
    last = F.lit(df.agg(F.max(day)).first()[0])
    return df.where(F.col(day) < last), df.where(F.col(day) == last)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join where null keys match null keys (a null group is a group)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond: Column | None = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def aggregate_on_rows(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column]) -> DataFrame:
    """Attach group aggregates to every row of the group.

    Aggregates first (map-side partial aggregation), then joins the small
    per-group result back. Unlike an unordered window, a hot group does not
    become one task: adaptive execution splits skewed join partitions.
    """
    grouped = df.groupBy(*keys).agg(*aggs)
    return null_safe_join(df, grouped, keys, "inner")
