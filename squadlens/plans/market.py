"""The transfer market: clubs' pull, the best squad for a budget, value by nation and position, and misspelled names."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlens.functions.money import parse_money
from squadlens.operators.influence import influence
from squadlens.operators.near_text import near_pairs
from squadlens.plans.players import DAY, KEY, club_transfers, day_rows_sql, name_key
from squadlens.plans.sql_money import money
from squadlens.plans.squads import LINES_442

INFLUENCE_COLUMNS = ["club"]
BUDGET_COLUMNS = ["nationality", "position", "overall", "value"]
CUBE_COLUMNS = ["nationality", "position", "value"]


def transfer_influence(day_rows: DataFrame) -> DataFrame:
    """(club, influence, moves_in, moves_out): a club's pull, higher if players come from clubs with much pull.

    A move is a player's change from one club to another between two days on which it appears.
    """
    clubs = day_rows.where(F.col("club").isNotNull()).select(F.col("club").alias("node")).distinct()
    moves = club_transfers(day_rows).dropna(subset=["from_club", "to_club"]).groupBy(F.col("from_club").alias("src"), F.col("to_club").alias("dst")).agg(
        F.count(F.lit(1)).alias("weight"))
    counts = moves.select(F.explode(F.array(F.struct(F.col("dst").alias("node"), F.col("weight").alias("came"), F.lit(0).alias("went")),
                                            F.struct(F.col("src").alias("node"), F.lit(0).alias("came"), F.col("weight").alias("went")))).alias("m"))
    counts = counts.groupBy("m.node").agg(F.sum("m.came").alias("came"), F.sum("m.went").alias("went"))
    return influence(clubs, moves).join(counts, "node", "left").select(
        F.col("node").alias("club"), "influence", F.coalesce("came", F.lit(0)).alias("moves_in"), F.coalesce("went", F.lit(0)).alias("moves_out"))


def value_cube(day_rows: DataFrame) -> DataFrame:
    """Players, value and wages per day by nationality and position, with all subtotals.

    The flags tell a subtotal's null from the group of players without a nationality or position.
    """
    amounts = day_rows.select(DAY, "nationality", "position", parse_money("value").alias("_value"), parse_money("wage").alias("_wage"))
    sets = [["nationality", "position"], ["nationality"], ["position"], []]
    totals = [F.count(F.lit(1)).alias("players"), F.sum("_value").cast("decimal(30,2)").alias("total_value"), F.sum("_wage").cast("decimal(30,2)").alias("total_wage")]
    cube = amounts.groupingSets([[F.col(DAY), *map(F.col, s)] for s in sets], DAY, "nationality", "position").agg(
        (F.grouping("nationality") == 1).alias("all_nationalities"), (F.grouping("position") == 1).alias("all_positions"), *totals)
    return cube.select(DAY, "nationality", "position", "all_nationalities", "all_positions", "players", "total_value", "total_wage")


VALUE_CUBE_SQL = f"""
SELECT snapshot_date, nationality, position, grouping(nationality) = 1 AS all_nationalities, grouping(position) = 1 AS all_positions, count(*) AS players,
       CAST(sum({money('value')}) AS DECIMAL(30,2)) AS total_value, CAST(sum({money('wage')}) AS DECIMAL(30,2)) AS total_wage
FROM ({day_rows_sql(CUBE_COLUMNS)})
GROUP BY GROUPING SETS ((snapshot_date, nationality, position), (snapshot_date, nationality), (snapshot_date, position), (snapshot_date))
"""


def name_typo_pairs(roster: DataFrame) -> DataFrame:
    """(name_a, name_b, distance, players_a, players_b): names one or two characters apart, for review.

    Case, accents and extra blanks make no difference. `players_a` counts the players that any
    row gives the first name.
    """
    given = roster.where(F.col("name").isNotNull()).select("name", KEY).distinct()
    keys = given.select("name").distinct().withColumn("name_key", name_key("name")).where("name_key <> ''")
    players = given.join(keys, "name").groupBy("name_key").agg(F.count_distinct(KEY).alias("players"))
    pairs = near_pairs(keys.select(F.col("name_key").alias("text")))
    for side in ("a", "b"):
        pairs = pairs.join(players.select(F.col("name_key").alias(f"text_{side}"), F.col("players").alias(f"players_{side}")), f"text_{side}")
    return pairs.select(F.col("text_a").alias("name_a"), F.col("text_b").alias("name_b"), "distance", "players_a", "players_b")


def best_eleven_on_budget(day_rows: DataFrame, budget: Decimal = Decimal("5000000.00")) -> DataFrame:
    """(nationality, team_overall, team_value, players): each nation's strongest 4-4-2 that costs no more than the budget.

    The best eleven has the highest total rating, then the lowest total value. A line with k
    places needs only the k cheapest players of each rating, and of those only the ones for
    whom fewer than k better or equal players are as cheap. So few are left of any nation,
    and the best choice among them is found exactly.
    """
    line = F.coalesce(*[F.when(F.col("position").isin(codes), F.lit(name)) for name, (_, codes) in LINES_442.items()])
    places = F.create_map(*[F.lit(x) for name, (n, _) in LINES_442.items() for x in (name, n)])
    able = day_rows.select("nationality", line.alias("line"), "overall", parse_money("value").alias("value"), KEY).dropna().where(F.col("value") <= F.lit(budget))
    able = able.withColumn("cents", (F.col("value") * 100).cast("long")).drop("value")
    alike, cheapest = ["nationality", "line", "overall"], [F.col("cents"), F.col(KEY)]
    # Parts first, so that no task sorts all players of a nation who are alike.
    for group in ([*alike, F.pmod(F.xxhash64(KEY), F.lit(64))], alike):
        able = able.withColumn("_place", F.row_number().over(Window.partitionBy(*group).orderBy(*cheapest))).where(F.col("_place") <= places[F.col("line")])
    limit = int(budget * 100)
    teams = able.drop("_place").groupBy("nationality").applyInPandas(
        lambda players: _best_eleven(players, limit), f"nationality string, team_overall int, cents long, players array<{dict(day_rows.dtypes)[KEY]}>")
    return teams.select("nationality", "team_overall", (F.col("cents").cast("decimal(28,0)") / 100).cast("decimal(30,2)").alias("team_value"), "players")


def _undominated(players: pd.DataFrame, places: int) -> Iterator[tuple[int, int, int]]:
    """(overall, cents, key) of players who can be in a best line, given as the cheapest of each rating."""
    better: list[int] = []
    for overall, cents, key in sorted(zip(players["overall"], players["cents"], players[KEY]), key=lambda p: (-p[0], p[1], p[2])):
        if sum(c <= cents for c in better) < places:
            better = sorted([*better, cents])[:places]
            yield int(overall), int(cents), int(key)


def _best_line(players: pd.DataFrame, places: int) -> dict[int, tuple[int, tuple[int, ...]]]:
    """By total rating: the least total value of so many players, and who they are."""
    best: list[dict[int, tuple[int, tuple[int, ...]]]] = [{0: (0, ())}, *({} for _ in range(places))]
    for overall, cents, key in _undominated(players, places):
        for chosen in range(places, 0, -1):
            for total, (cost, who) in best[chosen - 1].items():
                if total + overall not in best[chosen] or cost + cents < best[chosen][total + overall][0]:
                    best[chosen][total + overall] = (cost + cents, (*who, key))
    return best[places]


def _best_eleven(players: pd.DataFrame, limit: int) -> pd.DataFrame:
    teams: dict[int, tuple[int, tuple[int, ...]]] = {0: (0, ())}
    for name, (places, _) in LINES_442.items():
        # A line that costs more than a better-rated one is never needed.
        line, least = [], np.inf
        for total, (cost, who) in sorted(_best_line(players[players["line"] == name], places).items(), reverse=True):
            if cost < least:
                least = cost
                line.append((total, cost, who))
        grown: dict[int, tuple[int, tuple[int, ...]]] = {}
        for total, (cost, who) in teams.items():
            for more, price, others in line:
                if cost + price <= limit and (total + more not in grown or cost + price < grown[total + more][0]):
                    grown[total + more] = (cost + price, who + others)
        teams = grown
    if not teams:
        return pd.DataFrame({"nationality": [], "team_overall": [], "cents": [], "players": []}, dtype=object)
    best = max(teams)
    return pd.DataFrame({"nationality": players["nationality"].iloc[:1], "team_overall": best, "cents": teams[best][0], "players": [sorted(teams[best][1])]})
