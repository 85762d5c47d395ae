"""Sets of small numbers as one row with a bitmap, for tests by built-in functions.

The bitmap's size is fixed beforehand, so it can go to every task whatever it was made from.
Read it in a plan with `DataFrame.scalar()`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap(cells: DataFrame, bits: int) -> DataFrame:
    """One row with the numbers in column `cell`, from 0 to 2 ** bits - 1: an array `bits`, 64 numbers in each item."""
    words = cells.groupBy(F.shiftright("cell", 6).alias("place")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell & 63 as int))")).alias("word"))
    every = cells.sparkSession.range(1 << (bits - 6)).withColumnRenamed("id", "place")
    filled = every.join(words, "place", "left").select(F.struct("place", F.coalesce("word", F.lit(0)).alias("word")).alias("entry"))
    return filled.agg(F.transform(F.array_sort(F.collect_list("entry")), lambda entry: entry["word"]).alias("bits"))


def holds(bits: Column, cell: Column) -> Column:
    """Whether the number is in the bitmap."""
    return F.getbit(F.get(bits, F.shiftright(cell, 6).cast("int")), cell.bitwiseAND(63).cast("int")) == 1
