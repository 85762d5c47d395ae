"""Figures over all delivered rows: distinct players per nation, wage quantiles
per position, and the nations that dominate the feed.

Each aggregates before the shuffle, so that carries small summaries or distinct
pairs instead of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlens.functions.money import parse_money


def approx_players_by_nation(roster: DataFrame) -> DataFrame:
    """Distinct non-null rownums per nationality (null its own group), counted exactly.

    Players are far fewer than rows, so distinct pairs cost little more than sketches.
    """
    pairs = roster.select("nationality", "rownum").distinct()
    return pairs.groupBy("nationality").agg(F.count("rownum").alias("players_estimate"))


APPROX_PLAYERS_BY_NATION_EXACT_SQL = """
SELECT nationality, count(DISTINCT rownum) AS players FROM roster_snapshots GROUP BY 1
"""

# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_wage_quantiles(roster: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of parsed wages per position (null its own group)."""
    wages = roster.select("position", parse_money("wage").alias("_w")).where(F.col("_w").isNotNull())
    q = F.percentile_approx("_w", [0.5, 0.9, 0.99], accuracy)
    agg = wages.groupBy("position").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select(
        "position", "rows",
        F.col("_q")[0].alias("wage_p50"), F.col("_q")[1].alias("wage_p90"), F.col("_q")[2].alias("wage_p99"),
    )


def approx_frequent_nations(roster: DataFrame, share: float = 0.05) -> DataFrame:
    """Nationalities holding at least `share` of all delivered rows, with their row counts.

    Map-side partial aggregation already reduces each task to one counter per
    nation, so the counts are exact at the cost of a sketch; the total comes
    from the same per-nation counters.
    """
    counts = roster.groupBy("nationality").agg(F.count(F.lit(1)).alias("rows_estimate"))
    total = F.sum("rows_estimate").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .where(F.col("rows_estimate") >= F.lit(share) * F.col("_n"))
        .select("nationality", "rows_estimate")
    )
