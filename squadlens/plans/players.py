"""Player-level jobs over the daily feed: current state, versioned history,
transfers, churn, rating and wage movement, and per-day player reports.

All start from a player's row for a day (latest arrival, then the largest wage
text). Windows partition by player (a few dozen rows each) or order only
aggregated groups, so no window task grows with a hot club or nation.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlens.functions.dates import contract_end_year
from squadlens.functions.money import parse_money
from squadlens import schema
from squadlens.operators.graph import connected_components
from squadlens.operators.neighbours import k_nearest
from squadlens.operators.players import pick_order, pick_order_sql, player_day_rows
from squadlens.plans.sql_money import money

DAY = "snapshot_date"
KEY = "rownum"


def day_rows_sql(columns: list[str] | None = None) -> str:
    """DuckDB form of a player's row for a day, narrowed to `columns` as `day_rows_of` does."""
    if columns is None:
        cols = list(schema.ROSTER_COLUMNS)
    else:
        wanted = {KEY, DAY, "received_at", "wage", *columns}
        cols = [c for c in schema.ROSTER_COLUMNS if c in wanted]
    return f"""
SELECT * EXCLUDE (_pick) FROM (
  SELECT {", ".join(cols)}, row_number() OVER (PARTITION BY rownum, snapshot_date
                               ORDER BY {pick_order_sql(schema.ROSTER_COLUMNS, [KEY, DAY])}) AS _pick
  FROM roster_snapshots WHERE rownum IS NOT NULL) WHERE _pick = 1
"""


PLAYER_DAY_ROWS_SQL = day_rows_sql()

# Day-row columns each job reads (besides rownum, snapshot_date, received_at and wage).
VERSION_COLUMNS = ["club", "overall"]
TRANSFER_COLUMNS = ["club"]
DRIFT_COLUMNS: list[str] = []
PROGRESS_COLUMNS = ["overall", "potential"]
TREND_COLUMNS = ["club", "overall"]
GAP_COLUMNS = ["name", "age", "overall", "potential"]
LOAN_COLUMNS = ["loaned_from", "club"]
CONTRACT_COLUMNS = ["club", "contract_valid_until", "loaned_from"]
AGE_BAND_COLUMNS = ["age", "overall", "potential"]
JERSEY_COLUMNS = ["club", "jersey_number"]
FOOT_COLUMNS = ["nationality", "preferred_foot"]
SKILL_COLUMNS = list(schema.SKILLS)


# ------------------------------------------------------------- current state

def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per rownum: its row for its latest day.

    A single window per player ordered by day, arrival and wage text picks the
    same row as first taking each day's row and then the latest day.
    """
    w = Window.partitionBy(KEY).orderBy(F.col(DAY).desc_nulls_last(), *pick_order(rows.columns, [KEY, DAY]))
    return (
        rows.where(F.col(KEY).isNotNull())
        .withColumn("_pick", F.row_number().over(w))
        .where(F.col("_pick") == 1)
        .drop("_pick")
    )


def upsert_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Merge incoming roster rows into a current-state table keyed by rownum.

    The newer day wins, so applying days in any order of arrival gives the same
    table; players missing from the incoming rows keep their row.
    """
    merged = incoming if current is None else current.unionByName(incoming)
    return latest_rows(merged)


def write_current_state(state: DataFrame, folder: str) -> str:
    """Write a version of the current-state table; readers switch to the new path."""
    state.write.mode("errorifexists").parquet(folder)
    return folder


LATEST_ROSTER_UPSERT_SQL = f"""
SELECT * EXCLUDE (_last) FROM (
  SELECT *, row_number() OVER (PARTITION BY rownum ORDER BY snapshot_date DESC) AS _last FROM ({PLAYER_DAY_ROWS_SQL}))
WHERE _last = 1
"""


# ------------------------------------------------------------ versioned history

VERSIONED = ["club", "wage", "overall"]


def versions(day_rows: DataFrame, attributes: list[str] = VERSIONED) -> DataFrame:
    """One row per unchanged run of days of each player (slowly changing history).

    A run ends when any attribute differs from the player's previous day with a
    row (nulls equal); absent days neither end nor start a run.
    """
    w = Window.partitionBy(KEY).orderBy(DAY)
    changed = F.lit(False)
    for a in attributes:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    flagged = day_rows.select(KEY, DAY, *attributes).withColumn(
        "_new", F.when(F.row_number().over(w) == 1, F.lit(1)).when(changed, F.lit(1)).otherwise(F.lit(0))
    )
    numbered = flagged.withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    runs = numbered.groupBy(KEY, "_version").agg(
        F.min(DAY).alias("valid_from"), F.max(DAY).alias("valid_to"),
        *[F.first(a, ignorenulls=False).alias(a) for a in attributes],
    )
    last = Window.partitionBy(KEY)
    return runs.select(
        KEY, "valid_from", "valid_to", *attributes,
        (F.col("_version") == F.max("_version").over(last)).alias("is_current"),
    )


def merge_versions(
    existing: DataFrame,
    new_day_rows: DataFrame,
    attributes: list[str] = VERSIONED,
    known_day_rows: DataFrame | None = None,
) -> DataFrame:
    """Merge new days into a versioned table.

    Each existing run is re-expressed by its two end days; those and the new
    day rows are re-walked for the affected players only, and other players'
    runs are kept as they are. That is exact when a player's new days come
    after the player's known days, which is how a daily load arrives.

    A run does not record the days inside it on which the player was seen, so
    a late day at or before a player's last known day cannot be placed from the
    runs alone. Pass `known_day_rows` (the day rows `existing` was built from)
    and such players are rebuilt from their own day rows, a new row replacing
    a known row of the same day. Without it, late days are merged by run ends.
    """
    new = new_day_rows.select(KEY, DAY, *attributes)
    touched = new.groupBy(KEY).agg(F.min(DAY).alias("_first_new"))
    old = existing.join(touched, KEY)
    parts = [existing.join(touched, KEY, "left_anti")]
    in_order = touched.select(KEY)
    if known_day_rows is not None:
        late = old.where(F.col("valid_to") >= F.col("_first_new")).select(KEY).distinct()
        in_order = in_order.join(late, KEY, "left_anti")
        replaced = known_day_rows.select(KEY, DAY, *attributes).join(late, KEY, "left_semi").join(
            new.select(KEY, DAY), [KEY, DAY], "left_anti"
        )
        parts.append(versions(replaced.unionByName(new.join(late, KEY, "left_semi")), attributes))
    old = old.join(in_order, KEY, "left_semi")
    ends = old.select(KEY, F.col("valid_from").alias(DAY), *attributes).unionByName(
        old.select(KEY, F.col("valid_to").alias(DAY), *attributes)
    ).distinct()
    parts.append(versions(ends.unionByName(new.join(in_order, KEY, "left_semi")), attributes))
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return merged


PLAYER_HISTORY_SCD2_SQL = f"""
WITH d AS (SELECT rownum, snapshot_date, club, wage, overall FROM ({day_rows_sql(VERSION_COLUMNS)})),
f AS (SELECT *, CASE WHEN row_number() OVER w = 1 THEN 1
                     WHEN club IS DISTINCT FROM lag(club) OVER w OR wage IS DISTINCT FROM lag(wage) OVER w
                       OR overall IS DISTINCT FROM lag(overall) OVER w THEN 1 ELSE 0 END AS n
      FROM d WINDOW w AS (PARTITION BY rownum ORDER BY snapshot_date)),
v AS (SELECT *, sum(n) OVER (PARTITION BY rownum ORDER BY snapshot_date ROWS UNBOUNDED PRECEDING) AS ver FROM f),
r AS (SELECT rownum, ver, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
             first(club) AS club, first(wage) AS wage, first(overall) AS overall FROM v GROUP BY 1, 2)
SELECT rownum, valid_from, valid_to, club, wage, overall, ver = max(ver) OVER (PARTITION BY rownum) AS is_current FROM r
"""


# ------------------------------------------------------------------ movement

def club_transfers(day_rows: DataFrame) -> DataFrame:
    """Every change of club between consecutive days on which a player appears."""
    w = Window.partitionBy(KEY).orderBy(DAY)
    x = day_rows.select(KEY, DAY, "club").withColumn("from_club", F.lag("club").over(w)).withColumn(
        "_n", F.row_number().over(w)
    )
    return x.where((F.col("_n") > 1) & ~F.col("club").eqNullSafe(F.col("from_club"))).select(
        KEY, DAY, "from_club", F.col("club").alias("to_club")
    )


CLUB_TRANSFERS_SQL = f"""
WITH d AS (SELECT rownum, snapshot_date, club, lag(club) OVER w AS from_club, row_number() OVER w AS n
           FROM ({day_rows_sql(TRANSFER_COLUMNS)}) WINDOW w AS (PARTITION BY rownum ORDER BY snapshot_date))
SELECT rownum, snapshot_date, from_club, club AS to_club FROM d WHERE n > 1 AND club IS DISTINCT FROM from_club
"""


def roster_churn(roster: DataFrame) -> DataFrame:
    """Per delivered day: players, and how many joined or left since the previous day.

    Each player's previous and next appearance come from a window over that
    player's days; they are compared with the table's previous and next day.
    """
    present = roster.where(F.col(KEY).isNotNull()).select(DAY, KEY).distinct()
    days = roster.select(DAY).distinct()
    dw = Window.orderBy(DAY)
    days = days.withColumn("_prev_day", F.lag(DAY).over(dw)).withColumn("_next_day", F.lead(DAY).over(dw))
    pw = Window.partitionBy(KEY).orderBy(DAY)
    p = present.withColumn("_prev_seen", F.lag(DAY).over(pw)).withColumn("_next_seen", F.lead(DAY).over(pw))
    p = p.join(days, DAY, "inner")
    joined_counts = p.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("players"),
        F.count_if(F.col("_prev_day").isNull() | ~F.col("_prev_seen").eqNullSafe(F.col("_prev_day"))).alias("joined"),
    )
    left_counts = (
        p.where(F.col("_next_day").isNotNull() & ~F.col("_next_seen").eqNullSafe(F.col("_next_day")))
        .groupBy(F.col("_next_day").alias(DAY)).agg(F.count(F.lit(1)).alias("left"))
    )
    out = days.select(DAY).join(joined_counts, DAY, "left").join(left_counts, DAY, "left")
    return out.select(
        DAY,
        F.coalesce(F.col("players"), F.lit(0).cast("bigint")).alias("players"),
        F.coalesce(F.col("joined"), F.lit(0).cast("bigint")).alias("joined"),
        F.coalesce(F.col("left"), F.lit(0).cast("bigint")).alias("left"),
    )


ROSTER_CHURN_SQL = """
WITH p AS (SELECT DISTINCT snapshot_date, rownum FROM roster_snapshots WHERE rownum IS NOT NULL),
d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM roster_snapshots))
SELECT d.snapshot_date,
  (SELECT count(*) FROM p WHERE p.snapshot_date = d.snapshot_date) AS players,
  (SELECT count(*) FROM p WHERE p.snapshot_date = d.snapshot_date
     AND NOT EXISTS (SELECT 1 FROM p q WHERE q.snapshot_date = d.prev AND q.rownum = p.rownum)) AS joined,
  (SELECT count(*) FROM p q WHERE q.snapshot_date = d.prev
     AND NOT EXISTS (SELECT 1 FROM p WHERE p.snapshot_date = d.snapshot_date AND p.rownum = q.rownum)) AS "left"
FROM d
"""


def wage_drift(day_rows: DataFrame) -> DataFrame:
    """Per player: parsed wage on its first and last day, and the change."""
    rows = day_rows.select(KEY, DAY, parse_money("wage").alias("_w"))
    out = rows.groupBy(KEY).agg(
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"),
        F.count(F.lit(1)).cast("int").alias("days_present"),
        F.min_by("_w", DAY).alias("first_wage"), F.max_by("_w", DAY).alias("last_wage"),
    )
    return out.withColumn("wage_change", F.col("last_wage") - F.col("first_wage"))


def player_rating_progress(day_rows: DataFrame) -> DataFrame:
    """Per player: overall and potential on its first and last day, and the gain."""
    out = day_rows.groupBy(KEY).agg(
        F.min(DAY).alias("first_day"), F.max(DAY).alias("last_day"),
        F.min_by("overall", DAY).alias("first_overall"), F.max_by("overall", DAY).alias("last_overall"),
        F.min_by("potential", DAY).alias("first_potential"), F.max_by("potential", DAY).alias("last_potential"),
    )
    return out.withColumn("overall_gain", F.col("last_overall") - F.col("first_overall"))


def _first_last_sql(cols: str, day_cols: list[str]) -> str:
    return f"""
WITH d AS ({day_rows_sql(day_cols)}),
b AS (SELECT rownum, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day, count(*) AS days_present FROM d GROUP BY 1)
SELECT b.*, {cols}
FROM b JOIN d f ON f.rownum = b.rownum AND f.snapshot_date = b.first_day
       JOIN d l ON l.rownum = b.rownum AND l.snapshot_date = b.last_day"""


WAGE_DRIFT_SQL = (
    "SELECT rownum, first_day, last_day, CAST(days_present AS INT) AS days_present, first_wage, last_wage, "
    "last_wage - first_wage AS wage_change FROM ("
    + _first_last_sql(f"{money('f.wage')} AS first_wage, {money('l.wage')} AS last_wage", DRIFT_COLUMNS)
    + ")"
)
PLAYER_RATING_PROGRESS_SQL = (
    "SELECT rownum, first_day, last_day, first_overall, last_overall, first_potential, "
    "last_potential, last_overall - first_overall AS overall_gain FROM ("
    + _first_last_sql(
        "f.overall AS first_overall, l.overall AS last_overall, f.potential AS first_potential, l.potential AS last_potential",
        PROGRESS_COLUMNS,
    )
    + ")"
)


def late_arrivals(roster: DataFrame, allowed_delay_days: int = 2) -> DataFrame:
    """Per delivered day: rows, rows that arrived late, and the largest delay in hours.

    A row is late from the day's end (next midnight, UTC) plus the allowed delay.
    """
    due = F.col(DAY).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    delay_us = F.timestamp_diff("MICROSECOND", due, F.col("received_at"))
    agg = roster.groupBy(DAY).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(delay_us >= F.lit(allowed_delay_days * 86_400_000_000)).alias("late_rows"),
        F.max(delay_us).alias("_max_us"),
    )
    return agg.select(DAY, "rows", "late_rows", F.floor(F.col("_max_us") / F.lit(3_600_000_000)).cast("bigint").alias("max_delay_hours"))


LATE_ARRIVALS_SQL = """
SELECT snapshot_date, count(*) AS rows,
       count(CASE WHEN received_at >= CAST(snapshot_date AS TIMESTAMP) + INTERVAL 3 DAY THEN 1 END) AS late_rows,
       CAST(floor(max(epoch_us(received_at) - epoch_us(CAST(snapshot_date AS TIMESTAMP) + INTERVAL 1 DAY)) / 3600000000.0) AS BIGINT) AS max_delay_hours
FROM roster_snapshots GROUP BY 1
"""


# --------------------------------------------------------------- club trends

def club_rating_trend(day_rows: DataFrame) -> DataFrame:
    """Per day and club: players, mean overall, and the change since the club's previous day."""
    agg = day_rows.groupBy(DAY, "club").agg(F.count(KEY).alias("players"), F.avg("overall").alias("avg_overall"))
    w = Window.partitionBy("club").orderBy(DAY)
    return agg.withColumn("prev_avg_overall", F.lag("avg_overall").over(w)).withColumn(
        "change", F.col("avg_overall") - F.col("prev_avg_overall")
    )


CLUB_RATING_TREND_SQL = f"""
WITH g AS (SELECT snapshot_date, club, count(rownum) AS players, avg(overall) AS avg_overall FROM ({day_rows_sql(TREND_COLUMNS)}) GROUP BY 1, 2)
SELECT *, lag(avg_overall) OVER w AS prev_avg_overall, avg_overall - lag(avg_overall) OVER w AS change
FROM g WINDOW w AS (PARTITION BY club ORDER BY snapshot_date)
"""


def potential_gap_leaders(day_rows: DataFrame, max_age: int = 23, k: int = 10) -> DataFrame:
    """Per day, young players with the largest potential-minus-overall gap, ties included.

    Ranks come from counts per (day, gap), a small table, so no task ever sorts
    a whole day's players: rank = 1 + players of the day with a larger gap.
    """
    cands = day_rows.where(
        (F.col("age") <= max_age) & F.col("overall").isNotNull() & F.col("potential").isNotNull()
    ).withColumn("gap", F.col("potential") - F.col("overall"))
    per_gap = cands.groupBy(DAY, "gap").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(DAY).orderBy(F.col("gap").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_gap.withColumn("rank", (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).where(
        F.col("rank") <= k
    )
    return cands.join(ranks.select(DAY, "gap", "rank"), [DAY, "gap"], "inner").select(
        DAY, KEY, "name", "age", "overall", "potential", "gap", "rank"
    )


POTENTIAL_GAP_LEADERS_SQL = f"""
WITH c AS (SELECT snapshot_date, rownum, name, age, overall, potential, potential - overall AS gap
           FROM ({day_rows_sql(GAP_COLUMNS)}) WHERE age <= 23 AND overall IS NOT NULL AND potential IS NOT NULL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY snapshot_date ORDER BY gap DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 10
"""


# ----------------------------------------------------------- per-day counts

def loan_report(day_rows: DataFrame) -> DataFrame:
    """Per day and lending club: players out on loan and the clubs holding them."""
    lender = F.trim(F.col("loaned_from"))
    return (
        day_rows.where(lender.isNotNull() & (lender != ""))
        .groupBy(DAY, lender.alias("loaned_from"))
        .agg(F.count(KEY).alias("players"), F.count_distinct("club").alias("borrowing_clubs"))
    )


LOAN_REPORT_SQL = f"""
SELECT snapshot_date, trim(loaned_from) AS loaned_from, count(rownum) AS players, count(DISTINCT club) AS borrowing_clubs
FROM ({day_rows_sql(LOAN_COLUMNS)}) WHERE loaned_from IS NOT NULL AND trim(loaned_from) <> '' GROUP BY 1, 2
"""


def contract_expiry(day_rows: DataFrame) -> DataFrame:
    """Per day, club and contract end year: players, and how many are on loan."""
    return day_rows.groupBy(DAY, "club", contract_end_year("contract_valid_until").alias("end_year")).agg(
        F.count(KEY).alias("players"), F.count("loaned_from").alias("on_loan")
    )


CONTRACT_EXPIRY_SQL = f"""
SELECT snapshot_date, club,
       CASE WHEN regexp_matches(trim(contract_valid_until), '(^|[^0-9])[0-9]{{4}}$')
            THEN CAST(right(trim(contract_valid_until), 4) AS INT) END AS end_year,
       count(rownum) AS players, count(loaned_from) AS on_loan
FROM ({day_rows_sql(CONTRACT_COLUMNS)}) GROUP BY 1, 2, 3
"""


def age_band_profile(day_rows: DataFrame, band: int = 5) -> DataFrame:
    """Per day and five-year age band: players and mean overall and potential."""
    start = (F.floor(F.col("age") / band) * band).cast("int")
    return day_rows.groupBy(DAY, start.alias("band_start")).agg(
        F.count(KEY).alias("players"), F.avg("overall").alias("avg_overall"), F.avg("potential").alias("avg_potential")
    )


AGE_BAND_PROFILE_SQL = f"""
SELECT snapshot_date, CAST(floor(age / 5) * 5 AS INT) AS band_start, count(rownum) AS players,
       avg(overall) AS avg_overall, avg(potential) AS avg_potential
FROM ({day_rows_sql(AGE_BAND_COLUMNS)}) GROUP BY 1, 2
"""


def jersey_clashes(day_rows: DataFrame) -> DataFrame:
    """Per day, clubs where two or more players wear the same number."""
    return (
        day_rows.where(F.col("club").isNotNull() & F.col("jersey_number").isNotNull())
        .groupBy(DAY, "club", "jersey_number")
        .agg(F.count(KEY).alias("players"), F.sort_array(F.collect_list(KEY)).alias("rownums"))
        .where(F.col("players") >= 2)
    )


JERSEY_CLASHES_SQL = f"""
SELECT snapshot_date, club, jersey_number, count(rownum) AS players, list_sort(list(rownum)) AS rownums
FROM ({day_rows_sql(JERSEY_COLUMNS)}) WHERE club IS NOT NULL AND jersey_number IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(rownum) >= 2
"""


def shared_player_ids(roster: DataFrame) -> DataFrame:
    """Per day, player ids carried by more than one row key."""
    pairs = roster.where(F.col(KEY).isNotNull() & F.col("id").isNotNull()).select(DAY, "id", KEY).distinct()
    return (
        pairs.groupBy(DAY, "id")
        .agg(F.count(F.lit(1)).alias("rownum_count"), F.sort_array(F.collect_list(KEY)).alias("rownums"))
        .where(F.col("rownum_count") >= 2)
    )


SHARED_PLAYER_IDS_SQL = """
SELECT snapshot_date, id, count(*) AS rownum_count, list_sort(list(rownum)) AS rownums
FROM (SELECT DISTINCT snapshot_date, id, rownum FROM roster_snapshots WHERE rownum IS NOT NULL AND id IS NOT NULL)
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def foot_by_nation(day_rows: DataFrame) -> DataFrame:
    """Per day and nationality: players by preferred foot and the left-footed share."""
    foot = F.lower(F.trim(F.col("preferred_foot")))
    agg = day_rows.groupBy(DAY, "nationality").agg(
        F.count_if(foot == "left").alias("left_footed"),
        F.count_if(foot == "right").alias("right_footed"),
        F.count_if(foot.isNull() | ~foot.isin("left", "right")).alias("other_foot"),
    )
    total = F.col("left_footed") + F.col("right_footed") + F.col("other_foot")
    return agg.withColumn("left_share", F.col("left_footed").cast("double") / total)


FOOT_BY_NATION_SQL = f"""
SELECT snapshot_date, nationality,
       count(CASE WHEN lower(trim(preferred_foot)) = 'left' THEN 1 END) AS left_footed,
       count(CASE WHEN lower(trim(preferred_foot)) = 'right' THEN 1 END) AS right_footed,
       count(CASE WHEN preferred_foot IS NULL OR lower(trim(preferred_foot)) NOT IN ('left', 'right') THEN 1 END) AS other_foot,
       count(CASE WHEN lower(trim(preferred_foot)) = 'left' THEN 1 END) / count(*) AS left_share
FROM ({day_rows_sql(FOOT_COLUMNS)}) GROUP BY 1, 2
"""


# ------------------------------------------------------------- name variants

def name_key_text(name: str) -> str:
    """NFKD, combining marks removed, full case folding, blanks collapsed and trimmed."""
    decomposed = unicodedata.normalize("NFKD", name)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else name_key_text(s))


def name_variants(roster: DataFrame) -> DataFrame:
    """Names that differ only in accents, case or blanks, grouped by their folded key.

    The folding runs once per distinct name (far fewer than rows), in Arrow
    batches; counting happens in Spark aggregations.
    """
    pairs = roster.where(F.col("name").isNotNull()).select("name", KEY).distinct()
    keys = pairs.select("name").distinct().withColumn("name_key", name_key("name"))
    return (
        pairs.join(keys, "name", "inner")
        .groupBy("name_key")
        .agg(F.count_distinct("name").alias("variants"), F.count_distinct(KEY).alias("rownums"))
        .where(F.col("variants") >= 2)
    )


def day_rows_of(roster: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """A player's row for each day (the shared first step of these jobs), narrowed to `columns`."""
    return player_day_rows(roster, columns=columns)


# ----------------------------------------------------------- networks, peers

def transfer_network_components(day_rows: DataFrame) -> DataFrame:
    """Clubs grouped into networks linked by players who moved between them."""
    nodes = day_rows.where(F.col("club").isNotNull()).select(F.col("club").alias("node")).distinct()
    moves = club_transfers(day_rows).where(F.col("from_club").isNotNull() & F.col("to_club").isNotNull())
    edges = moves.select(F.col("from_club").alias("src"), F.col("to_club").alias("dst"))
    comps = connected_components(nodes, edges)
    return comps.select(F.col("node").alias("club"), "component", "component_size")


def similar_players(day_rows: DataFrame, k: int = 5) -> DataFrame:
    """For each player of one day, the k players with the closest skill ratings."""
    return k_nearest(day_rows.dropna(subset=list(schema.SKILLS)).select(KEY, *schema.SKILLS), KEY, schema.SKILLS, k)


def _latest_complete_sql(columns: list[str]) -> str:
    complete = " AND ".join(f"{c} IS NOT NULL" for c in schema.SKILLS)
    return f"""
SELECT * FROM ({day_rows_sql(columns)}) WHERE snapshot_date = (SELECT max(snapshot_date) FROM ({day_rows_sql(columns)}))
  AND {complete}"""


# Brute force over all pairs of the latest day's players; a statement of the result, not of the method.
SIMILAR_PLAYERS_SQL = f"""
WITH d AS ({_latest_complete_sql(SKILL_COLUMNS)}),
p AS (SELECT a.rownum, b.rownum AS neighbour,
             {" + ".join(f"CAST(a.{c} - b.{c} AS BIGINT) * CAST(a.{c} - b.{c} AS BIGINT)" for c in schema.SKILLS)} AS d2
      FROM d a JOIN d b ON a.rownum <> b.rownum),
r AS (SELECT *, row_number() OVER (PARTITION BY rownum ORDER BY d2, neighbour) AS rank FROM p)
SELECT rownum, neighbour, sqrt(d2) AS distance, CAST(rank AS INT) AS rank FROM r WHERE rank <= 5
"""

TRANSFER_NETWORK_COMPONENTS_SQL = f"""
WITH RECURSIVE d AS ({day_rows_sql(TRANSFER_COLUMNS)}),
t AS (SELECT club AS to_club, lag(club) OVER (PARTITION BY rownum ORDER BY snapshot_date) AS from_club FROM d),
e AS (SELECT from_club AS src, to_club AS dst FROM t WHERE from_club IS NOT NULL AND to_club IS NOT NULL AND from_club <> to_club
      UNION SELECT to_club, from_club FROM t WHERE from_club IS NOT NULL AND to_club IS NOT NULL AND from_club <> to_club),
n AS (SELECT DISTINCT club FROM d WHERE club IS NOT NULL),
reach(club, other) AS (SELECT club, club FROM n UNION SELECT r.club, e.dst FROM reach r JOIN e ON r.other = e.src)
SELECT club, min(other) AS component, count(DISTINCT other) AS component_size FROM reach GROUP BY club
"""
