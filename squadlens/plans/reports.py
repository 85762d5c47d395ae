"""The feed's per-day reports: clubs, nations and positions ranked by strength,
value and pay, and elite profiles of goalkeepers and strikers.

Every report treats each snapshot_date on its own and counts every delivered
row, repeats included. Groups are aggregated before any ranking, so windows
only ever order groups (clubs, nations, positions, skills), never players.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens import schema
from squadlens.functions.money import parse_money
from squadlens.operators.ranking import rank_within
from squadlens.plans.sql_money import money

DAY = "snapshot_date"


def group_codes(groups: DataFrame, group_name: str) -> DataFrame:
    """The position codes of a named group of the position_groups table."""
    return groups.where(F.col("group_name") == group_name).select("position")


def in_positions(roster: DataFrame, codes: Sequence[str] | DataFrame) -> DataFrame:
    """The rows whose position is one of the codes, given as a list or as a table."""
    if isinstance(codes, DataFrame):
        return roster.join(codes, "position", "left_semi")
    return roster.where(F.col("position").isin(list(codes)))


# ---------------------------------------------------------------- club reports

def left_footed_midfielders(
    roster: DataFrame, codes: Sequence[str] | DataFrame = schema.MIDFIELD, max_age: int = 30, foot: str = "Left"
) -> DataFrame:
    """Left-footed midfielders under 30 per club and day, highest count first.

    A null age counts as 0 and a null club as `Unknown`, as after cleaning.
    """
    cohort = in_positions(roster, codes).where(
        (F.col("preferred_foot") == foot) & (F.coalesce(F.col("age"), F.lit(0)) < max_age)
    )
    return (
        cohort.groupBy(DAY, F.coalesce(F.col("club"), F.lit(schema.UNKNOWN)).alias("club"))
        .agg(F.count(F.lit(1)).alias("player_count"))
        .orderBy(F.col(DAY).asc(), F.col("player_count").desc(), F.col("club").asc())
    )


LEFT_FOOTED_MIDFIELDERS_SQL = """
SELECT snapshot_date, coalesce(club, 'Unknown') AS club, count(*) AS player_count
FROM roster_snapshots
WHERE preferred_foot = 'Left'
  AND position IN (SELECT position FROM position_groups WHERE group_name = 'MIDFIELD')
  AND coalesce(age, 0) < 30
GROUP BY 1, 2
ORDER BY 1, 3 DESC, 2
"""


def formation_strength(roster: DataFrame, codes: Sequence[str] | DataFrame = schema.FORMATION_442) -> DataFrame:
    """Clubs ranked per day by the mean overall rating of players in 4-4-2 positions."""
    agg = (
        in_positions(roster, codes)
        .groupBy(DAY, F.coalesce(F.col("club"), F.lit(schema.UNKNOWN)).alias("club"))
        .agg(F.avg(F.coalesce(F.col("overall"), F.lit(0))).alias("avg_rating"))
    )
    return rank_within(agg, [DAY], "avg_rating", "club")


FORMATION_STRENGTH_SQL = """
WITH g AS (
  SELECT snapshot_date, coalesce(club, 'Unknown') AS club, avg(coalesce(overall, 0)) AS avg_rating
  FROM roster_snapshots
  WHERE position IN (SELECT position FROM position_groups WHERE group_name = 'FORMATION_442')
  GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY avg_rating DESC NULLS LAST, club ASC NULLS LAST) AS INT) AS rank
FROM g
"""


# --------------------------------------------------------------- money boards

def group_money_totals(roster: DataFrame, group: str, money_cols: dict[str, str], count_as: str | None = None) -> DataFrame:
    """Per day and group (null its own group): exact sums of parsed money text."""
    aggs = [F.sum(parse_money(src)).alias(out) for out, src in money_cols.items()]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return roster.groupBy(DAY, group).agg(*aggs)


def squad_leader(roster: DataFrame, money_col: str, metric: str) -> DataFrame:
    """Per day, the rank-1 nationality by a money total."""
    totals = group_money_totals(roster, "nationality", {metric: money_col})
    return rank_within(totals, [DAY], metric, "nationality").where(F.col("rank") == 1)


def most_valuable_squad(roster: DataFrame) -> DataFrame:
    """Per day, the nationality whose players have the highest total market value."""
    return squad_leader(roster, "value", "squad_value")


def highest_paid_squad(roster: DataFrame) -> DataFrame:
    """Per day, the nationality whose players have the highest total wage."""
    return squad_leader(roster, "wage", "squad_wage")


def _nation_board_sql(src: str, metric: str) -> str:
    return f"""
WITH g AS (
  SELECT snapshot_date, nationality, CAST(sum({money(src)}) AS DECIMAL(30,2)) AS {metric}
  FROM roster_snapshots GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY {metric} DESC NULLS LAST, nationality ASC NULLS LAST) AS INT) AS rank
FROM g"""


NATION_VALUE_BOARD_SQL = _nation_board_sql("value", "squad_value")
NATION_WAGE_BOARD_SQL = _nation_board_sql("wage", "squad_wage")
MOST_VALUABLE_SQUAD_SQL = f"SELECT * FROM ({NATION_VALUE_BOARD_SQL}) WHERE rank = 1"
HIGHEST_PAID_SQUAD_SQL = f"SELECT * FROM ({NATION_WAGE_BOARD_SQL}) WHERE rank = 1"


def value_wage_same_leader(roster: DataFrame) -> DataFrame:
    """Per day, whether the value leader is also the wage leader (null never matches)."""
    both = group_money_totals(roster, "nationality", {"squad_value": "value", "squad_wage": "wage"})
    v = rank_within(both, [DAY], "squad_value", "nationality", "value_rank")
    r = rank_within(v, [DAY], "squad_wage", "nationality", "wage_rank")
    leaders = r.groupBy(DAY).agg(
        F.max(F.when(F.col("value_rank") == 1, F.col("nationality"))).alias("value_leader"),
        F.max(F.when(F.col("wage_rank") == 1, F.col("nationality"))).alias("wage_leader"),
    )
    same = F.coalesce(F.col("value_leader") == F.col("wage_leader"), F.lit(False))
    return leaders.select(DAY, same.alias("same_leader"))


VALUE_WAGE_SAME_LEADER_SQL = f"""
SELECT v.snapshot_date, coalesce(v.nationality = w.nationality, false) AS same_leader
FROM ({MOST_VALUABLE_SQUAD_SQL}) v JOIN ({HIGHEST_PAID_SQUAD_SQL}) w USING (snapshot_date)
"""


def nation_value_top_k(roster: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the k nationalities with the highest total market value."""
    totals = group_money_totals(roster, "nationality", {"squad_value": "value"})
    return rank_within(totals, [DAY], "squad_value", "nationality").where(F.col("rank") <= k)


NATION_VALUE_TOP_K_SQL = f"SELECT * FROM ({NATION_VALUE_BOARD_SQL}) WHERE rank <= 10"


def club_value_leaderboard(roster: DataFrame) -> DataFrame:
    """Clubs ranked per day by the total market value of their players."""
    totals = group_money_totals(roster, "club", {"club_value": "value"}, count_as="players")
    return rank_within(totals, [DAY], "club_value", "club")


CLUB_VALUE_LEADERBOARD_SQL = f"""
WITH g AS (
  SELECT snapshot_date, club, count(*) AS players, CAST(sum({money('value')}) AS DECIMAL(30,2)) AS club_value
  FROM roster_snapshots GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY club_value DESC NULLS LAST, club ASC NULLS LAST) AS INT) AS rank
FROM g
"""


def club_wage_bill(roster: DataFrame) -> DataFrame:
    """Clubs ranked per day by total wage, with their total release clauses beside it."""
    totals = group_money_totals(roster, "club", {"wage_bill": "wage", "release_total": "release_clause"})
    return rank_within(totals, [DAY], "wage_bill", "club")


CLUB_WAGE_BILL_SQL = f"""
WITH g AS (
  SELECT snapshot_date, club, CAST(sum({money('wage')}) AS DECIMAL(30,2)) AS wage_bill,
         CAST(sum({money('release_clause')}) AS DECIMAL(30,2)) AS release_total
  FROM roster_snapshots GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY wage_bill DESC NULLS LAST, club ASC NULLS LAST) AS INT) AS rank
FROM g
"""


def value_wage_rank_join(roster: DataFrame) -> DataFrame:
    """Each nationality's value rank beside its wage rank, per day.

    Both boards come from one aggregation; the null nationality takes part in
    ranking and is dropped afterwards.
    """
    both = group_money_totals(roster, "nationality", {"squad_value": "value", "squad_wage": "wage"})
    v = rank_within(both, [DAY], "squad_value", "nationality", "value_rank")
    r = rank_within(v, [DAY], "squad_wage", "nationality", "wage_rank")
    return r.where(F.col("nationality").isNotNull()).select(
        DAY, "nationality", "squad_value", "value_rank", "squad_wage", "wage_rank"
    )


VALUE_WAGE_RANK_JOIN_SQL = f"""
SELECT v.snapshot_date, v.nationality, v.squad_value, v.rank AS value_rank, w.squad_wage, w.rank AS wage_rank
FROM ({NATION_VALUE_BOARD_SQL}) v JOIN ({NATION_WAGE_BOARD_SQL}) w
  ON v.snapshot_date = w.snapshot_date AND v.nationality = w.nationality
"""


def wage_by_position(roster: DataFrame) -> DataFrame:
    """All positions ranked per day by mean parsed wage.

    The mean is the exact decimal sum divided by the count, as a double,
    rather than a decimal average rounded to six places.
    """
    wage = parse_money("wage")
    agg = roster.groupBy(DAY, "position").agg(F.sum(wage).alias("_s"), F.count(wage).alias("_n"))
    avg = F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n"))
    return rank_within(agg.select(DAY, "position", avg.alias("avg_wage")), [DAY], "avg_wage", "position")


WAGE_BY_POSITION_SQL = f"""
WITH g AS (
  SELECT snapshot_date, position, CAST(sum({money('wage')}) AS DOUBLE) / nullif(count({money('wage')}), 0) AS avg_wage
  FROM roster_snapshots GROUP BY 1, 2)
SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY avg_wage DESC NULLS LAST, position ASC NULLS LAST) AS INT) AS rank
FROM g
"""


# ----------------------------------------------------------------- profiles

def _skill_mean(skill: str) -> F.Column:
    value = F.coalesce(F.col(skill), F.lit(0)) if skill in schema.ZERO_FILLED_SKILLS else F.col(skill)
    return F.avg(value).alias(f"avg_{skill}")


def elite_means(roster: DataFrame, position: str, skills: Sequence[str], min_overall: int = 80) -> DataFrame:
    """Per day, the mean of each skill over players of a position rated above a bar.

    The filter reaches the scan. Days without such players have no row.
    """
    cohort = roster.where((F.col("position") == position) & (F.col("overall") > min_overall))
    return cohort.groupBy(DAY).agg(*[_skill_mean(s) for s in skills])


def elite_profile(roster: DataFrame, position: str, skills: Sequence[str], min_overall: int = 80) -> DataFrame:
    """`elite_means` with a row for every day of the table; a day without such players has null means."""
    return roster.select(DAY).distinct().join(elite_means(roster, position, skills, min_overall), DAY, "left")


STRIKER_SKILLS = [s for s in schema.SKILLS if s != "sliding_tackle"]


def goalkeeper_profile(roster: DataFrame, position: str = "GK", min_overall: int = 80) -> DataFrame:
    """Means of the 34 skills of elite goalkeepers, per day."""
    return elite_profile(roster, position, schema.SKILLS, min_overall)


def striker_profile(roster: DataFrame, position: str = "ST", min_overall: int = 80) -> DataFrame:
    """Means of 33 skills (all but sliding_tackle) of elite strikers, per day."""
    return elite_profile(roster, position, STRIKER_SKILLS, min_overall)


def top_skills(profile: DataFrame, k: int) -> DataFrame:
    """The k skills with the highest non-null means, per day."""
    means = [c for c in profile.columns if c.startswith("avg_")]
    long = profile.unpivot([DAY], means, "skill", "mean").where(F.col("mean").isNotNull())
    long = long.withColumn("skill", F.substring(F.col("skill"), 5, 1000))
    return rank_within(long, [DAY], "mean", "skill").where(F.col("rank") <= k)


def goalkeeper_top_skills(roster: DataFrame, k: int = 4) -> DataFrame:
    return top_skills(elite_means(roster, "GK", schema.SKILLS), k)


def striker_top_skills(roster: DataFrame, k: int = 5) -> DataFrame:
    return top_skills(elite_means(roster, "ST", STRIKER_SKILLS), k)


def _profile_sql(position: str, skills: Sequence[str]) -> str:
    cols = []
    for s in skills:
        v = f"coalesce({s}, 0)" if s in schema.ZERO_FILLED_SKILLS else s
        cols.append(f"avg(CASE WHEN position = '{position}' AND overall > 80 THEN {v} END) AS avg_{s}")
    return f"SELECT snapshot_date, {', '.join(cols)} FROM roster_snapshots GROUP BY 1"


GOALKEEPER_PROFILE_SQL = _profile_sql("GK", schema.SKILLS)
STRIKER_PROFILE_SQL = _profile_sql("ST", STRIKER_SKILLS)


def _top_skills_sql(profile_sql: str, k: int) -> str:
    return f"""
WITH p AS ({profile_sql}),
l AS (UNPIVOT p ON COLUMNS('avg_.*') INTO NAME skill VALUE mean),
m AS (SELECT snapshot_date, substr(skill, 5) AS skill, mean FROM l WHERE mean IS NOT NULL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY mean DESC, skill ASC) AS INT) AS rank FROM m)
SELECT * FROM r WHERE rank <= {k}"""


GOALKEEPER_TOP_SKILLS_SQL = _top_skills_sql(GOALKEEPER_PROFILE_SQL, 4)
STRIKER_TOP_SKILLS_SQL = _top_skills_sql(STRIKER_PROFILE_SQL, 5)


def position_group_profile(roster: DataFrame, groups: DataFrame) -> DataFrame:
    """Per day and named position group: head count and the 34 skill means.

    A row whose code is in several groups counts in each.
    """
    joined = roster.join(groups.select("group_name", "position").distinct(), "position")
    aggs = [F.count(F.lit(1)).alias("players")] + [_skill_mean(s) for s in schema.SKILLS]
    return joined.groupBy(DAY, "group_name").agg(*aggs)


POSITION_GROUP_PROFILE_SQL = "SELECT snapshot_date, group_name, count(*) AS players, " + ", ".join(
    f"avg({'coalesce(' + s + ', 0)' if s in schema.ZERO_FILLED_SKILLS else s}) AS avg_{s}" for s in schema.SKILLS
) + """
FROM roster_snapshots r JOIN (SELECT DISTINCT group_name, position FROM position_groups) g USING (position)
GROUP BY 1, 2"""
