"""Row-level jobs: cleaning, parsing, stamping and group figures put on each row.

Each returns one output row per roster row (repeats included) unless it says
otherwise, so they are pure projections or an aggregate joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.functions.dates import batch_stamp as stamp_expr
from squadlens.functions.dates import parse_joined
from squadlens.functions.money import parse_money
from squadlens.operators.cleaning import fill_defaults
from squadlens.operators.players import aggregate_on_rows
from squadlens.plans.sql_money import joined, money

DAY = "snapshot_date"


def clean_roster(roster: DataFrame) -> DataFrame:
    """Fill the feed's null defaults; every row and every other value is kept."""
    return fill_defaults(roster)


CLEAN_ROSTER_SQL = """
SELECT * REPLACE (
  coalesce(id, 0) AS id, coalesce(name, 'Unknown') AS name, coalesce(age, 0) AS age,
  coalesce(nationality, 'Unknown') AS nationality, coalesce(overall, 0) AS overall,
  coalesce(potential, 0) AS potential, coalesce(club, 'Unknown') AS club,
  coalesce(value, '0') AS value, coalesce(wage, '0') AS wage,
  coalesce(preferred_foot, 'Unknown') AS preferred_foot, coalesce(position, 'Unknown') AS position,
  coalesce(crossing, 0) AS crossing, coalesce(gk_diving, 0) AS gk_diving,
  coalesce(gk_handling, 0) AS gk_handling, coalesce(gk_kicking, 0) AS gk_kicking,
  coalesce(gk_positioning, 0) AS gk_positioning, coalesce(gk_reflexes, 0) AS gk_reflexes)
FROM roster_snapshots
"""


def normalize_wage(roster: DataFrame) -> DataFrame:
    """Wage text of every row beside its exact amount in euros."""
    return roster.select(DAY, "rownum", "wage", parse_money("wage").alias("wage_amount"))


NORMALIZE_WAGE_SQL = f"SELECT snapshot_date, rownum, wage, {money('wage')} AS wage_amount FROM roster_snapshots"


def normalize_value(roster: DataFrame) -> DataFrame:
    """Market value text of every row beside its exact amount in euros."""
    return roster.select(DAY, "rownum", "value", parse_money("value").alias("value_amount"))


NORMALIZE_VALUE_SQL = f"SELECT snapshot_date, rownum, value, {money('value')} AS value_amount FROM roster_snapshots"


def parse_joined_date(roster: DataFrame) -> DataFrame:
    """Joined text of every row beside its date (ISO or `Mar 31, 2014`)."""
    return roster.select(DAY, "rownum", "joined", parse_joined("joined").alias("joined_date"))


PARSE_JOINED_DATE_SQL = f"SELECT snapshot_date, rownum, joined, {joined('joined')} AS joined_date FROM roster_snapshots"


def batch_stamp(roster: DataFrame) -> DataFrame:
    """Every row labelled with the yyyyMMddHHmmss stamp of its arrival time."""
    return roster.select("rownum", DAY, "received_at", stamp_expr("received_at").alias("batch_id"))


BATCH_STAMP_SQL = "SELECT rownum, snapshot_date, received_at, strftime(received_at, '%Y%m%d%H%M%S') AS batch_id FROM roster_snapshots"


def club_row_count(roster: DataFrame) -> DataFrame:
    """Each row with the number of its club's keyed rows that day."""
    out = aggregate_on_rows(roster.select(DAY, "rownum", "club"), [DAY, "club"],
                            [F.count("rownum").alias("club_players")])
    return out.select(DAY, "rownum", "club", "club_players")


CLUB_ROW_COUNT_SQL = """
SELECT snapshot_date, rownum, club, count(rownum) OVER (PARTITION BY snapshot_date, club) AS club_players
FROM roster_snapshots
"""


def club_avg_overall_on_rows(roster: DataFrame) -> DataFrame:
    """Each row with its club's mean overall rating that day."""
    out = aggregate_on_rows(roster.select(DAY, "rownum", "club", "overall"), [DAY, "club"],
                            [F.avg("overall").alias("club_avg_overall")])
    return out.select(DAY, "rownum", "club", "overall", "club_avg_overall")


CLUB_AVG_OVERALL_ON_ROWS_SQL = """
SELECT snapshot_date, rownum, club, overall, avg(overall) OVER (PARTITION BY snapshot_date, club) AS club_avg_overall
FROM roster_snapshots
"""


def nation_wage_total_on_rows(roster: DataFrame) -> DataFrame:
    """Each row with its nationality's total parsed wage that day."""
    rows = roster.select(DAY, "rownum", "nationality", parse_money("wage").alias("_w"))
    out = aggregate_on_rows(rows, [DAY, "nationality"], [F.sum("_w").alias("nation_wage")])
    return out.select(DAY, "rownum", "nationality", "nation_wage")


NATION_WAGE_TOTAL_ON_ROWS_SQL = f"""
SELECT snapshot_date, rownum, nationality,
       CAST(sum({money('wage')}) OVER (PARTITION BY snapshot_date, nationality) AS DECIMAL(30,2)) AS nation_wage
FROM roster_snapshots
"""


def preview_rows(roster: DataFrame, n: int = 20) -> DataFrame:
    """The first n rows in key order, a loader's look before landing (a top-n sort)."""
    return (
        roster.select(DAY, "rownum", "name", "club")
        .orderBy(F.col(DAY).asc_nulls_last(), F.col("rownum").asc_nulls_last())
        .limit(n)
    )


def rows_per_file(roster: DataFrame) -> DataFrame:
    """Delivered rows and distinct keys per file and day."""
    return roster.groupBy("source_file", DAY).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("rownum").alias("distinct_keys")
    )


ROWS_PER_FILE_SQL = """
SELECT source_file, snapshot_date, count(*) AS rows, count(DISTINCT rownum) AS distinct_keys
FROM roster_snapshots GROUP BY 1, 2
"""
