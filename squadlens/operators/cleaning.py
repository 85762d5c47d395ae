"""Null defaults, exact-repeat removal and quarantine of unplaceable rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlens import schema


def fill_defaults(
    df: DataFrame,
    numeric: list[str] = schema.NUMERIC_DEFAULTS,
    text: list[str] = schema.TEXT_DEFAULTS,
    money_text: list[str] = schema.MONEY_TEXT_DEFAULTS,
    unknown: str = schema.UNKNOWN,
) -> DataFrame:
    """Fill the feed's null defaults in one projection, keeping column order.

    Numbers become 0, descriptive text `Unknown` and money text the string
    `"0"`. Empty or blank text is not null and is kept.
    """
    fills = {c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in numeric}
    fills.update({c: F.coalesce(F.col(c), F.lit(unknown)) for c in text})
    fills.update({c: F.coalesce(F.col(c), F.lit("0")) for c in money_text})
    return df.select(*[fills[c].alias(c) if c in fills else F.col(c) for c in df.columns])


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row over all columns, nulls equal to nulls."""
    return df.distinct()


def split_null_keys(df: DataFrame, key: str = "rownum") -> tuple[DataFrame, DataFrame]:
    """(rows a key-based job can place, rows set aside because the key is null)."""
    return df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())


def count_conflicts(df: DataFrame, keys: tuple[str, ...] = ("snapshot_date", "rownum")) -> DataFrame:
    """Distinct rows with a key, and as `conflict_rows` how many of them share their key pair.

    Rows are dealt by key pair once; repeats are dropped and counted where they are then.
    """
    dealt = df.where(F.col(keys[-1]).isNotNull()).repartition(*keys)
    return drop_exact_repeats(dealt).withColumn("conflict_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)).cast("int"))


def conflicting_rows(df: DataFrame, keys: tuple[str, ...] = ("snapshot_date", "rownum")) -> DataFrame:
    """Distinct rows whose key pair still has two or more distinct rows.

    Exact repeats count once; `conflict_rows` is the number of distinct rows of the pair.
    """
    return count_conflicts(df, keys).where("conflict_rows >= 2")
