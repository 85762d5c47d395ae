"""As-of join: each row with what was last known about its key at the time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, facts: DataFrame, key: str, time: str, fact_time: str) -> DataFrame:
    """Add to each row the other columns of the last fact of its key at or before its time, or nulls.

    Of facts at the same time, the one with the greatest columns counts, in their order.
    Facts without a key or time are ignored; rows without one have no fact.

    Keys are cut into days. Only a day's last fact is carried on to the next, so a key with
    any number of rows is sorted day by day, by as many tasks.
    """
    names = [c for c in facts.columns if c not in (key, fact_time)]
    known = facts.where(F.col(key).isNotNull() & F.col(fact_time).isNotNull()).select(
        F.col(key).alias("_key"), F.to_date(fact_time).alias("_day"), F.struct(F.col(fact_time).alias("_time"), *names).alias("_fact"))
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    asked = rows.where(placed).select(F.col(key).alias("_key"), F.to_date(time).alias("_day"), F.col(time).alias("_time"), F.struct(*rows.columns).alias("_row"))

    none = F.lit(None).cast(known.schema["_fact"].dataType)
    days = known.groupBy("_key", "_day").agg(F.max("_fact").alias("_fact")).unionByName(asked.select("_key", "_day", none.alias("_fact")).distinct())
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.groupBy("_key", "_day").agg(F.max("_fact").alias("_fact")).withColumn("_fact", F.last("_fact", True).over(before))

    no_row = F.lit(None).cast(asked.schema["_row"].dataType).alias("_row")
    events = carried.where(F.col("_fact").isNotNull()).select("_key", "_day", F.col("_fact._time").alias("_time"), "_fact", no_row).unionByName(
        known.select("_key", "_day", F.col("_fact._time").alias("_time"), "_fact", no_row)).unionByName(
        asked.select("_key", "_day", "_time", none.alias("_fact"), "_row"))
    so_far = Window.partitionBy("_key", "_day").orderBy("_time", F.col("_row").isNotNull(), "_fact").rowsBetween(Window.unboundedPreceding, 0)
    met = events.withColumn("_fact", F.last("_fact", True).over(so_far)).where(F.col("_row").isNotNull())
    unplaced = rows.where(~placed).select(F.struct(*rows.columns).alias("_row"), none.alias("_fact"))
    return met.select("_row", "_fact").unionByName(unplaced).select("_row.*", F.col("_fact._time").alias(fact_time), *[F.col("_fact")[c].alias(c) for c in names])
