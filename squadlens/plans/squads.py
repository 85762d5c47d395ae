"""Questions about whole squads: the best eleven, what changed a club's value, and whom to buy."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlens import schema
from squadlens.functions.dates import contract_end_year
from squadlens.functions.money import parse_money
from squadlens.operators.ranking import rank_within
from squadlens.plans.players import DAY, KEY, day_rows_sql
from squadlens.plans.sql_money import money

#: The lines of a 4-4-2: places and position codes.
LINES_442 = {
    "goalkeeper": (1, ["GK"]),
    "defence": (4, ["RB", "CB", "RCB", "LCB", "LB"]),
    "midfield": (4, ["RM", "RWM", "LCM", "CM", "RCM", "LM", "LWM"]),
    "attack": (2, ["RF", "CF", "LF", "ST"]),
}
ELEVEN_COLUMNS = ["club", "position", "overall"]
BRIDGE_COLUMNS = ["club", "value"]
SHORTLIST_COLUMNS = ["club", "position", "overall", "value", "contract_valid_until"]


def club_best_eleven_442(day_rows: DataFrame) -> DataFrame:
    """Each club's eleven best-rated players for a 4-4-2 per day, and the clubs' rank by their mean.

    Clubs short of players in a line have no eleven.
    """
    line = reduce(lambda when, item: when.when(F.col("position").isin(item[1][1]), item[0]), LINES_442.items(), F)
    places = F.create_map(*[F.lit(x) for name, (n, _) in LINES_442.items() for x in (name, n)])
    able = day_rows.select(
        DAY, F.coalesce("club", F.lit(schema.UNKNOWN)).alias("club"), KEY, line.alias("line"), F.coalesce("overall", F.lit(0)).alias("overall"))
    place = F.row_number().over(Window.partitionBy(DAY, "club", "line").orderBy(F.col("overall").desc(), KEY))
    picked = able.where(F.col("line").isNotNull()).withColumn("_place", place).where(
        (F.col("_place") <= 4) & (F.col("_place") <= places[F.col("line")])).drop("_place")
    teams = picked.groupBy(DAY, "club").agg(F.count(F.lit(1)).alias("_n"), F.avg("overall").alias("team_rating")).where(F.col("_n") == 11)
    ranked = rank_within(teams.drop("_n"), [DAY], "team_rating", "club", "club_rank")
    return picked.join(ranked, [DAY, "club"]).select(DAY, "club", KEY, "line", "overall", "team_rating", "club_rank")


_LINE_SQL = "CASE " + " ".join(f"WHEN position IN ({', '.join(map(repr, codes))}) THEN '{name}'" for name, (_, codes) in LINES_442.items()) + " END"
CLUB_BEST_ELEVEN_442_SQL = f"""
WITH d AS (SELECT snapshot_date, coalesce(club, 'Unknown') AS club, rownum, {_LINE_SQL} AS line, coalesce(overall, 0) AS overall
           FROM ({day_rows_sql(ELEVEN_COLUMNS)})),
p AS (SELECT *, row_number() OVER (PARTITION BY snapshot_date, club, line ORDER BY overall DESC, rownum) AS place FROM d WHERE line IS NOT NULL),
e AS (SELECT * FROM p WHERE place <= CASE line WHEN 'goalkeeper' THEN 1 WHEN 'attack' THEN 2 ELSE 4 END),
t AS (SELECT snapshot_date, club, avg(overall) AS team_rating FROM e GROUP BY 1, 2 HAVING count(*) = 11),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY snapshot_date ORDER BY team_rating DESC, club) AS INT) AS club_rank FROM t)
SELECT snapshot_date, club, rownum, line, overall, team_rating, club_rank FROM e JOIN r USING (snapshot_date, club)
"""


FLOWS = ["opening_value", "transfers_in", "transfers_out", "arrivals", "departures", "revaluation", "closing_value"]


def club_value_bridge(day_rows: DataFrame, days: DataFrame) -> DataFrame:
    """Each club's change in value since the previous day, split into its causes.

    `days` has the table's snapshot dates. A player's row counts on its own day and, as
    what was before, on the next one; the two meet in one aggregation.
    """
    order = Window.orderBy(DAY)
    dates = days.select(DAY).distinct().select(DAY, F.lead(DAY).over(order).alias("_next"), F.lag(DAY).over(order).alias("_previous"))
    amount = F.coalesce(parse_money("value"), F.lit(0).cast("decimal(20,2)"))
    rows = day_rows.join(dates, DAY).select(DAY, "_next", "_previous", KEY, F.struct("club", amount.alias("value")).alias("_row"))
    none = F.lit(None).cast(rows.schema["_row"].dataType)
    now = rows.where(F.col("_previous").isNotNull()).select(DAY, KEY, F.col("_row").alias("now"), none.alias("before"))
    before = rows.where(F.col("_next").isNotNull()).select(F.col("_next").alias(DAY), KEY, none.alias("now"), F.col("_row").alias("before"))
    met = now.unionByName(before).groupBy(DAY, KEY).agg(F.first("now", True).alias("now"), F.first("before", True).alias("before"))

    new, old, zero = F.col("now.value"), F.col("before.value"), F.lit(0).cast("decimal(20,2)")
    stayed = F.col("now").isNotNull() & F.col("before").isNotNull() & F.col("now.club").eqNullSafe(F.col("before.club"))

    def entry(club, **flows):
        return F.struct(F.col(club).alias("club"), *[flows.get(name, zero).cast("decimal(22,2)").alias(name) for name in FLOWS])

    came = entry("now.club", closing_value=new, transfers_in=F.when(F.col("before").isNotNull(), new).otherwise(zero),
                 arrivals=F.when(F.col("before").isNull(), new).otherwise(zero))
    went = entry("before.club", opening_value=old, transfers_out=F.when(F.col("now").isNotNull(), old).otherwise(zero),
                 departures=F.when(F.col("now").isNull(), old).otherwise(zero))
    entries = F.when(stayed, F.array(entry("now.club", opening_value=old, closing_value=new, revaluation=new - old))).otherwise(
        F.filter(F.array(F.when(F.col("now").isNotNull(), came), F.when(F.col("before").isNotNull(), went)), lambda e: e.isNotNull()))
    flows = met.select(DAY, F.explode(entries).alias("e")).select(DAY, "e.*")
    return flows.groupBy(DAY, "club").agg(*[F.sum(name).cast("decimal(30,2)").alias(name) for name in FLOWS])


CLUB_VALUE_BRIDGE_SQL = f"""
WITH d AS (SELECT snapshot_date, rownum, club, coalesce({money('value')}, 0) AS v FROM ({day_rows_sql(BRIDGE_COLUMNS)})),
t AS (SELECT snapshot_date AS before, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS day FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots)),
n AS (SELECT day, rownum, club, v FROM d JOIN t ON snapshot_date = day),
b AS (SELECT day, rownum, club, v FROM d JOIN t ON snapshot_date = before WHERE day IS NOT NULL),
m AS (SELECT coalesce(n.day, b.day) AS day, n.rownum AS nr, b.rownum AS br, n.club AS nc, b.club AS bc, n.v AS nv, b.v AS bv
      FROM n FULL JOIN b ON n.day = b.day AND n.rownum = b.rownum),
f AS (SELECT day, nc AS club, 0 AS o, CASE WHEN br IS NOT NULL AND nc IS DISTINCT FROM bc THEN nv ELSE 0 END AS ti, 0 AS tout,
             CASE WHEN br IS NULL THEN nv ELSE 0 END AS a, 0 AS dep, CASE WHEN br IS NOT NULL AND nc IS NOT DISTINCT FROM bc THEN nv - bv ELSE 0 END AS r, nv AS c
      FROM m WHERE nr IS NOT NULL
      UNION ALL
      SELECT day, bc, bv, 0, CASE WHEN nr IS NOT NULL AND nc IS DISTINCT FROM bc THEN bv ELSE 0 END, 0, CASE WHEN nr IS NULL THEN bv ELSE 0 END, 0, 0
      FROM m WHERE br IS NOT NULL)
SELECT day AS snapshot_date, club, {', '.join(f'CAST(sum({c}) AS DECIMAL(30,2)) AS {name}' for c, name in zip(['o', 'ti', 'tout', 'a', 'dep', 'r', 'c'], FLOWS))}
FROM f GROUP BY 1, 2
"""


def replacement_shortlist(day_rows: DataFrame, k: int = 3) -> DataFrame:
    """For each player whose contract ends in the day's year, the k best affordable players of other clubs.

    Of players alike in position and rating, only the cheapest can make a list: k of each
    club, and of those the first 2 k, as at most k belong to the leaving player's own club.
    So few candidates are left for each position, however many players there are.
    """
    players = day_rows.select(
        KEY, "club", "position", "overall", parse_money("value").alias("value_amount"),
        (contract_end_year("contract_valid_until") == F.year(DAY)).alias("_leaves")).dropna(subset=["club", "position", "overall", "value_amount"])
    by_price = [F.col("value_amount"), F.col(KEY)]
    alike = ["position", "overall"]
    cheapest = players.withColumn("_n", F.row_number().over(Window.partitionBy(*alike, "club").orderBy(*by_price))).where(F.col("_n") <= k)
    cheapest = cheapest.withColumn("_n", F.row_number().over(Window.partitionBy(*alike).orderBy(*by_price))).where(F.col("_n") <= 2 * k)
    candidates = cheapest.select("position", F.col(KEY).alias("replacement"), F.col("club").alias("_club"), F.col("overall").alias("_overall"), F.col("value_amount").alias("_value"))
    fits = (F.col("_club") != F.col("club")) & (F.col("_overall") >= F.col("overall")) & (F.col("_value") <= F.col("value_amount"))
    pairs = players.where("_leaves").join(candidates, "position").where(fits)
    best = F.row_number().over(Window.partitionBy(KEY).orderBy(F.col("_overall").desc(), "_value", "replacement"))
    return pairs.withColumn("rank", best.cast("int")).where(F.col("rank") <= k).select(
        KEY, "rank", "replacement", F.col("_overall").alias("overall"), F.col("_value").alias("value_amount"))


REPLACEMENT_SHORTLIST_SQL = f"""
WITH d AS (SELECT *, {money('value')} AS v FROM ({day_rows_sql(SHORTLIST_COLUMNS)}) WHERE snapshot_date = (SELECT max(snapshot_date) FROM roster_snapshots)),
p AS (SELECT * FROM d WHERE club IS NOT NULL AND position IS NOT NULL AND overall IS NOT NULL AND v IS NOT NULL),
r AS (SELECT l.rownum, c.rownum AS replacement, c.overall, c.v AS value_amount,
             CAST(row_number() OVER (PARTITION BY l.rownum ORDER BY c.overall DESC, c.v, c.rownum) AS INT) AS rank
      FROM p l JOIN p c ON l.position = c.position AND l.club <> c.club AND c.overall >= l.overall AND c.v <= l.v
      WHERE right(trim(l.contract_valid_until), 4) = CAST(year(l.snapshot_date) AS VARCHAR))
SELECT rownum, rank, replacement, overall, value_amount FROM r WHERE rank <= 3
"""
