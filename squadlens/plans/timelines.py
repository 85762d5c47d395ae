"""How things stood over time: landed values as of a row's arrival, squad sizes, breaks in value, and changes from day to day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlens import schema
from squadlens.functions.money import parse_money
from squadlens.operators.as_of import as_of_join
from squadlens.operators.players import pick_order_sql, player_day_rows
from squadlens.plans.players import DAY, KEY, PLAYER_DAY_ROWS_SQL, day_rows_sql
from squadlens.plans.sql_money import money

#: What a player's row says besides its key.
ATTRIBUTES = [c for c in schema.FEED_COLUMNS if c != KEY]
VALUE_COLUMNS = ["club", "value"]
SQUAD_COLUMNS = ["club"]


def batch_values_as_of(roster: DataFrame, history: DataFrame) -> DataFrame:
    """Each delivered row's market value beside the one last landed for its player when the row arrived.

    Rows without a key are left out, repeats stay. A player landed twice in one batch counts
    with the greater amount.
    """
    arrived = roster.where(F.col(KEY).isNotNull()).select(KEY, DAY, "received_at", parse_money("value").alias("value_amount"))
    landed = history.select(
        F.trim(KEY).try_cast("bigint").alias(KEY), F.to_timestamp_ntz("batch_id", F.lit("yyyyMMddHHmmss")).alias("landed_at"),
        parse_money("value").alias("landed_amount"), "batch_id")
    return as_of_join(arrived, landed, KEY, "received_at", "landed_at").select(KEY, DAY, "received_at", "value_amount", "batch_id", "landed_amount")


BATCH_VALUES_AS_OF_SQL = f"""
WITH h AS (SELECT TRY_CAST(trim(rownum) AS BIGINT) AS rownum, strptime(batch_id, '%Y%m%d%H%M%S') AS landed_at, batch_id,
                  max({money('value')}) AS landed_amount FROM roster_history GROUP BY 1, 2, 3)
SELECT r.rownum, snapshot_date, received_at, {money('r.value')} AS value_amount, batch_id, landed_amount
FROM (SELECT * FROM roster_snapshots WHERE rownum IS NOT NULL) r ASOF LEFT JOIN h ON r.rownum = h.rownum AND r.received_at >= h.landed_at
"""


def squad_size_timeline(day_rows: DataFrame, days: DataFrame) -> DataFrame:
    """(club, valid_from, valid_to, players): how many players each club had, with a row for each change.

    `days` has the table's snapshot dates. A spell is a player's stay at a club on days in a
    row. Its opening counts 1 and its closing -1, and their running sum is the size of the
    squad, so the work after the first step follows changes, not days. `valid_to` is the last
    day before the next change; times without players have no row.
    """
    order = Window.orderBy(DAY)
    dates = days.select(DAY).distinct().select(DAY, F.lag(DAY).over(order).alias("_previous"), F.lead(DAY).over(order).alias("_next"))
    of_player = Window.partitionBy(KEY).orderBy(DAY)
    rows = day_rows.select(KEY, DAY, "club").join(F.broadcast(dates), DAY)

    def stays(move, day: str):
        return F.coalesce((move(DAY).over(of_player) == F.col(day)) & (move("club").over(of_player) == F.col("club")), F.lit(False))

    spells = rows.withColumn("_opens", ~stays(F.lag, "_previous")).withColumn("_closes", ~stays(F.lead, "_next")).where(F.col("club").isNotNull())
    ends = F.filter(F.array(F.when(F.col("_opens"), F.struct(F.col(DAY).alias("day"), F.lit(1).alias("change"))),
                            F.when(F.col("_closes"), F.struct(F.col("_next").alias("day"), F.lit(-1).alias("change")))), lambda end: end.isNotNull())
    changes = spells.where("_opens or _closes").select("club", F.explode(ends).alias("end")).groupBy("club", F.col("end.day").alias("day")).agg(F.sum("end.change").alias("change"))
    # Spells that last to the table's end close on no day.
    of_club = Window.partitionBy("club").orderBy("day")
    sizes = changes.where("day is not null and change <> 0").select(
        "club", F.col("day").alias("valid_from"), F.lead("day").over(of_club).alias("_until"), F.sum("change").over(of_club).alias("players"))
    known = dates.select(F.col(DAY).alias("_until"), F.col("_previous").alias("valid_to"))
    final = dates.agg(F.max(DAY).alias("_final"))
    return sizes.where("players > 0").join(known, "_until", "left").withColumn("_final", final.scalar()).select(
        "club", "valid_from", F.coalesce("valid_to", "_final").alias("valid_to"), "players")


SQUAD_SIZE_TIMELINE_SQL = f"""
WITH t AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS day FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots)),
n AS (SELECT club, day, snapshot_date, count(*) AS players FROM ({day_rows_sql(SQUAD_COLUMNS)}) JOIN t USING (snapshot_date) WHERE club IS NOT NULL GROUP BY 1, 2, 3),
c AS (SELECT *, coalesce(lag(day) OVER w <> day - 1 OR lag(players) OVER w <> players, true) AS new FROM n WINDOW w AS (PARTITION BY club ORDER BY day)),
r AS (SELECT *, count_if(new) OVER (PARTITION BY club ORDER BY day) AS run FROM c)
SELECT club, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to, players FROM r GROUP BY club, run, players
"""


def value_break_days(day_rows: DataFrame) -> DataFrame:
    """(club, break_day, mean_before, mean_after): the day that best splits a club's value into two levels.

    The best split has the least squared error around the means of its parts; of equally good
    ones (to a billionth) the earliest counts. Errors come from exact sums: times the sizes of
    both parts, they are whole numbers of squared cents.
    """
    cents = F.coalesce(parse_money("value"), F.lit(0).cast("decimal(20,2)")) * 100
    series = day_rows.where(F.col("club").isNotNull()).groupBy("club", DAY).agg(F.sum(cents).cast("decimal(18,0)").alias("v"))
    of_club = Window.partitionBy("club")
    before = of_club.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)

    def whole(column):
        return column.cast("decimal(38,0)")

    sums = series.select(
        "club", DAY, F.count("v").over(before).alias("n1"), F.sum("v").over(before).cast("decimal(19,0)").alias("s1"), F.count("v").over(of_club).alias("n"),
        F.sum("v").over(of_club).cast("decimal(19,0)").alias("s"), whole(F.sum(whole(F.col("v") * F.col("v"))).over(of_club)).alias("squares"),
        (F.min("v").over(of_club) < F.max("v").over(of_club)).alias("_moves"))
    parts = sums.where("_moves and n1 > 0").withColumn("n2", F.col("n") - F.col("n1")).withColumn("s2", (F.col("s") - F.col("s1")).cast("decimal(19,0)"))
    scaled = whole(F.col("n1") * F.col("n2")) * F.col("squares") - whole(F.col("s1") * F.col("s1")) * F.col("n2") - whole(F.col("s2") * F.col("s2")) * F.col("n1")
    errors = parts.withColumn("error", scaled.cast("double") / (F.col("n1") * F.col("n2")))
    best = errors.withColumn("_least", F.min("error").over(of_club)).where("error <= _least * (1 + 1e-9)")
    mean = [(F.col(s).cast("double") / F.col(n) / 100) for s, n in (("s1", "n1"), ("s2", "n2"))]
    first = best.groupBy("club").agg(F.min(F.struct(F.col(DAY).alias("break_day"), mean[0].alias("mean_before"), mean[1].alias("mean_after"))).alias("split"))
    return first.select("club", "split.*")


VALUE_BREAK_DAYS_SQL = f"""
WITH s AS (SELECT club, snapshot_date AS day, CAST(sum(coalesce({money('value')}, 0)) AS DOUBLE) AS v
           FROM ({day_rows_sql(VALUE_COLUMNS)}) WHERE club IS NOT NULL GROUP BY 1, 2),
m AS (SELECT b.club, b.day, avg(CASE WHEN a.day < b.day THEN a.v END) AS m1, avg(CASE WHEN a.day >= b.day THEN a.v END) AS m2
      FROM s b JOIN s a ON a.club = b.club GROUP BY 1, 2 HAVING min(a.day) < b.day AND min(a.v) < max(a.v)),
e AS (SELECT m.club, m.day, m1, m2, sum((a.v - CASE WHEN a.day < m.day THEN m1 ELSE m2 END) ** 2) AS error FROM m JOIN s a ON a.club = m.club GROUP BY 1, 2, 3, 4),
b AS (SELECT *, min(error) OVER (PARTITION BY club) AS least FROM e)
SELECT club, min(day) AS break_day, arg_min(m1, day) AS mean_before, arg_min(m2, day) AS mean_after FROM b WHERE error <= least * (1 + 1e-9) GROUP BY club
"""


def roster_change_feed(day_rows: DataFrame, days: DataFrame) -> DataFrame:
    """Each day's inserts, updates and deletes, so that a copy of the player table never needs a full reload.

    `days` has the table's snapshot dates. A player's row is compared with that of the day
    before, and is deleted on the next day if the player has none there. Deletes show the
    values of the day before. Applying all changes in date order gives each day's players.
    """
    order = Window.orderBy(DAY)
    dates = days.select(DAY).distinct().select(DAY, F.lag(DAY).over(order).alias("_previous"), F.lead(DAY).over(order).alias("_next"))
    of_player = Window.partitionBy(KEY).orderBy(DAY)
    rows = day_rows.join(F.broadcast(dates), DAY).select(DAY, "_previous", "_next", KEY, F.struct(*ATTRIBUTES).alias("_row"))
    beside = rows.withColumns({"_before": F.lag("_row").over(of_player), "_came": F.lag(DAY).over(of_player), "_goes": F.lead(DAY).over(of_player)})
    stayed = F.coalesce(F.col("_came") == F.col("_previous"), F.lit(False))
    here = F.when(~stayed, "insert").when(~F.col("_row").eqNullSafe(F.col("_before")), "update")
    gone = F.when(F.col("_next").isNotNull() & ~F.col("_next").eqNullSafe(F.col("_goes")), "delete")
    changes = F.filter(F.array(F.struct(F.col(DAY).alias("day"), here.alias("change")), F.struct(F.col("_next").alias("day"), gone.alias("change"))),
                       lambda c: c["change"].isNotNull())
    return beside.select(KEY, "_row", F.explode(changes).alias("_change")).select(F.col("_change.day").alias(DAY), KEY, "_change.change", "_row.*")


_CHANGED = " OR ".join(f"n.{c} IS DISTINCT FROM b.{c}" for c in ATTRIBUTES)
ROSTER_CHANGE_FEED_SQL = f"""
WITH d AS ({PLAYER_DAY_ROWS_SQL}),
t AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS following FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots)),
b AS (SELECT following, d.* FROM d JOIN t USING (snapshot_date) WHERE following IS NOT NULL)
SELECT coalesce(n.snapshot_date, b.following) AS snapshot_date, coalesce(n.rownum, b.rownum) AS rownum,
       CASE WHEN b.rownum IS NULL THEN 'insert' WHEN n.rownum IS NULL THEN 'delete' ELSE 'update' END AS change,
       {", ".join(f"CASE WHEN n.rownum IS NULL THEN b.{c} ELSE n.{c} END AS {c}" for c in ATTRIBUTES)}
FROM d n FULL JOIN b ON n.snapshot_date = b.following AND n.rownum = b.rownum
WHERE n.rownum IS NULL OR b.rownum IS NULL OR {_CHANGED}
"""


def nation_value_restatements(roster: DataFrame) -> DataFrame:
    """(snapshot_date, nationality, known_value, final_value, restatement): what late rows changed in each nation's value.

    For each day, the final roster holds every player's last row up to that day, the known
    roster only what had arrived by the end of the day. A row replaces a player's earlier one
    from the first day on which it counts, so each replacement moves value between nations
    once, and running sums give the days in between. The work follows changes until the
    result is laid out by day.
    """
    days = roster.select(DAY).where(F.col(DAY).isNotNull()).distinct()
    arrived = F.to_date("received_at")
    dated = roster.where(F.col(DAY).isNotNull()).withColumn("_arrival", F.struct(F.col(DAY).alias("day"), arrived.alias("arrived")))
    rows = player_day_rows(dated, day="_arrival", columns=[DAY, "nationality", "value"])
    amount = F.coalesce(parse_money("value"), F.lit(0).cast("decimal(20,2)")).alias("amount")
    row = F.struct(DAY, "received_at", "nationality", amount).alias("row")
    # Without a time of arrival, a row is in the final roster only.
    known = rows.where(arrived.isNotNull()).select(KEY, F.lit(True).alias("known"), F.greatest(F.col(DAY), arrived).alias("since"), row)
    counted = known.unionByName(rows.select(KEY, F.lit(False).alias("known"), F.col(DAY).alias("since"), row)).groupBy(KEY, "known", "since").agg(F.max("row").alias("row"))
    of_player = Window.partitionBy(KEY, "known").orderBy("since")
    held = counted.select("known", "since", F.lead("since").over(of_player).alias("until"), F.max("row").over(of_player).alias("row"))
    ends = F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    moves = held.select("known", "row.nationality", "row.amount", F.inline(ends)).where("day is not null")

    def moved(side):
        return F.sum(F.when(side, F.col("amount") * F.col("sign")).otherwise(0)).cast("decimal(30,2)")

    changes = moves.groupBy("nationality", "day").agg(F.sum("sign").alias("players"), moved(F.col("known")).alias("known"), moved(~F.col("known")).alias("final"))
    of_nation = Window.partitionBy("nationality").orderBy("day")
    totals = changes.select("nationality", "day", F.lead("day").over(of_nation).alias("until"),
                            *[F.sum(c).over(of_nation).alias(c) for c in ("players", "known", "final")]).where("players > 0")
    # Rows that arrive after the last day change nothing any more.
    last = days.agg(F.max(DAY)).scalar()
    lasting = totals.withColumn("_last", F.least(F.date_sub("until", 1), last)).where("day <= _last")
    laid_out = lasting.select("nationality", "known", "final", F.explode(F.sequence("day", "_last")).alias(DAY)).join(F.broadcast(days), DAY)
    return laid_out.select(DAY, "nationality", F.col("known").cast("decimal(30,2)").alias("known_value"), F.col("final").cast("decimal(30,2)").alias("final_value"),
                           (F.col("final") - F.col("known")).cast("decimal(30,2)").alias("restatement"))


NATION_VALUE_RESTATEMENTS_SQL = f"""
WITH t AS (SELECT DISTINCT snapshot_date AS day FROM roster_snapshots),
r AS (SELECT day, known, nationality, coalesce({money('value')}, 0) AS amount,
             row_number() OVER (PARTITION BY day, known, rownum ORDER BY snapshot_date DESC, {pick_order_sql(schema.ROSTER_COLUMNS, [KEY, DAY])}) AS place
      FROM t JOIN roster_snapshots ON snapshot_date <= day CROSS JOIN (VALUES (true), (false)) k(known)
      WHERE rownum IS NOT NULL AND (NOT known OR received_at < day + INTERVAL 1 DAY)),
v AS (SELECT day, nationality, CAST(sum(CASE WHEN known THEN amount ELSE 0 END) AS DECIMAL(30,2)) AS known_value,
             CAST(sum(CASE WHEN known THEN 0 ELSE amount END) AS DECIMAL(30,2)) AS final_value FROM r WHERE place = 1 GROUP BY 1, 2)
SELECT day AS snapshot_date, nationality, known_value, final_value, final_value - known_value AS restatement FROM v
"""
