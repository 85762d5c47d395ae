"""Incremental ingest of daily roster deliveries into the landed history.

Insert-only on rownum: a delivered row lands when its key was never landed
before. Repeated incoming rows and repeated incoming keys all land; a known key
with changed values lands nothing; rows without a key never land and are
quarantined instead.

The delta is checkpointed to the shared checkpoint folder before it is landed.
That cuts its lineage: once the batch is part of the history, re-evaluating the
lazy delta would find nothing new, and a lost executor would otherwise force
that re-evaluation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from squadlens import schema
from squadlens.functions.dates import batch_stamp, parse_joined, stamp_for_day
from squadlens.functions.money import parse_money
from squadlens.plans.sql_money import joined, money
from squadlens.session import cut_lineage
from squadlens.sources.csv_lines import FILE, INTEGER_TEXT, parse_lines, read_lines, typed_lines, write_malformed
from squadlens.sources.history import BATCH, history_keys, landed_keys, write_batches

DAY = "snapshot_date"
KEY = "rownum"
#: So many landing players are sent to all tasks, so that the delivered rows stay where they are read.
SENT_PLAYERS = 1_000_000


def new_rows(incoming: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Incoming keyed rows whose rownum is not a known key (a left anti-join on the key only)."""
    return incoming.where(F.col(KEY).isNotNull()).join(known_keys, KEY, "left_anti")


def _landed_form(df: DataFrame, batch_id) -> DataFrame:
    stamp = batch_id if not isinstance(batch_id, str) else F.lit(batch_id)
    return df.select(stamp.alias(BATCH), *schema.FEED_COLUMNS)


def write_quarantine(incoming: DataFrame, folder: str) -> str:
    """Set aside incoming rows whose key is null, as Parquet under `folder`."""
    incoming.where(F.col(KEY).isNull()).write.mode("append").parquet(folder)
    return folder


def ingest_day(
    incoming: DataFrame,
    history: DataFrame,
    root: str,
    quarantine: str,
    day: dt.date | None = None,
    batch_id: str | None = None,
    known_keys: DataFrame | None = None,
) -> DataFrame:
    """Land one delivered day's new rows as batch `batch_id` under `root`.

    `history` is the landed history as text (batch_id plus the feed columns).
    `known_keys` (one `rownum` column), when given, replaces the keys derived
    from `history`. Keys of complete batches under `root` are always known.
    The day defaults to the latest delivered day and the stamp to that day at
    00:00:00. An empty delta writes no batch; an existing batch folder is never
    overwritten. Returns the landed rows: batch_id, then the typed feed columns.
    """
    if day is None:
        day = incoming.agg(F.max(DAY)).first()[0]
    stamp = batch_id or stamp_for_day(day)
    todays = incoming.where(F.col(DAY) == F.lit(day))
    write_quarantine(todays, quarantine)
    keys = (known_keys if known_keys is not None else history_keys(history)).unionByName(landed_keys(incoming.sparkSession, root))
    delta = cut_lineage(_landed_form(new_rows(todays, keys), stamp))
    if not delta.isEmpty():
        write_batches(delta, root)
    return delta


def first_landing_rows(incoming: DataFrame, known_keys: DataFrame) -> DataFrame:
    """Rows that a day-by-day replay would land, computed in one pass.

    Replaying days in date order, each landing adds its keys to the history,
    so a key lands exactly on its first delivered day (all of that day's rows
    with it) unless it was known beforehand. The first day per key is a grouped
    minimum (combined map-side). Known keys are left out of these days before whole
    rows are matched with them, so only rows that land are moved.
    """
    keyed = incoming.where(F.col(KEY).isNotNull())
    first_days = cut_lineage(new_rows(keyed.groupBy(KEY).agg(F.min(DAY).alias(DAY)), known_keys))
    few = first_days.count() <= SENT_PLAYERS
    return keyed.join(F.broadcast(first_days) if few else first_days, [KEY, DAY], "left_semi")


def backfill(incoming: DataFrame, history: DataFrame, root: str, quarantine: str) -> DataFrame:
    """Replay every delivered day in date order on top of the landed history.

    Day D lands as batch `D 00:00:00`; days with nothing new write no batch.
    Equal to running `ingest_day` for each day in order, in a single job, and a
    rerun on the same root lands nothing.
    """
    write_quarantine(incoming, quarantine)
    stamp = batch_stamp(F.col(DAY).cast("timestamp_ntz"))
    known = history_keys(history).unionByName(landed_keys(incoming.sparkSession, root))
    landed = cut_lineage(_landed_form(first_landing_rows(incoming, known), stamp))
    write_batches(landed, root)
    return landed


def completed_history(history: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Hide the rows of stopped batches: batches logged incomplete, or not logged at all."""
    done = batch_log.where(F.col("complete")).select(BATCH).distinct()
    return history.join(done, BATCH, "left_semi")


def resume_after_stop(
    incoming: DataFrame, history: DataFrame, batch_log: DataFrame, root: str, quarantine: str
) -> DataFrame:
    """Restart the backfill after a stopped run, discarding that run's partial batch."""
    return backfill(incoming, completed_history(history, batch_log), root, quarantine)


def ingest_files(spark: SparkSession, files: str, history: DataFrame, root: str, quarantine: str) -> DataFrame:
    """Land the CSV files of a folder in order of name, each as a batch named after it.

    A row lands if its key wasn't known before its file. Malformed lines and rows without
    a key are set aside under `quarantine`. Returns every well-formed row with its
    source_file and whether it landed; a second run on the same root lands nothing.
    """
    good, bad = parse_lines(read_lines(spark, files))
    write_malformed(bad, f"{quarantine}/malformed")
    write_quarantine(good, f"{quarantine}/no_key")
    known = history_keys(history).unionByName(landed_keys(spark, root)).distinct().withColumn("_known", F.lit(True))
    first = good.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min(FILE).alias("_first"))
    new = F.coalesce((F.col(FILE) == F.col("_first")) & F.col("_known").isNull(), F.lit(False))
    rows = cut_lineage(good.join(first, KEY, "left").join(known, KEY, "left").select(FILE, *schema.FEED_COLUMNS, new.alias("landed")))
    write_batches(rows.where("landed").withColumn(BATCH, F.col(FILE)), root)
    return rows


# DuckDB statements of what the ingest jobs land, over the given tables.
HISTORY_KEYS_SQL = "SELECT DISTINCT TRY_CAST(trim(rownum) AS BIGINT) AS rownum FROM {h} WHERE TRY_CAST(trim(rownum) AS BIGINT) IS NOT NULL"
_FEED = ", ".join(schema.FEED_COLUMNS)

INCREMENTAL_INGEST_SQL = f"""
SELECT strftime(snapshot_date, '%Y%m%d') || '000000' AS batch_id, {_FEED}
FROM roster_snapshots
WHERE snapshot_date = (SELECT max(snapshot_date) FROM roster_snapshots) AND rownum IS NOT NULL
  AND rownum NOT IN ({HISTORY_KEYS_SQL.format(h='roster_history')})
"""

INGEST_BACKFILL_ALL_DAYS_SQL = f"""
WITH k AS (SELECT *, min(snapshot_date) OVER (PARTITION BY rownum) AS first_day FROM roster_snapshots WHERE rownum IS NOT NULL)
SELECT strftime(snapshot_date, '%Y%m%d') || '000000' AS batch_id, {_FEED}
FROM k WHERE snapshot_date = first_day AND rownum NOT IN ({HISTORY_KEYS_SQL.format(h='roster_history')})
"""

INGEST_RESUME_AFTER_STOP_SQL = f"""
WITH k AS (SELECT *, min(snapshot_date) OVER (PARTITION BY rownum) AS first_day FROM roster_snapshots WHERE rownum IS NOT NULL),
h AS (SELECT * FROM roster_history WHERE batch_id IN (SELECT batch_id FROM batch_log WHERE complete))
SELECT strftime(snapshot_date, '%Y%m%d') || '000000' AS batch_id, {_FEED}
FROM k WHERE snapshot_date = first_day AND rownum NOT IN ({HISTORY_KEYS_SQL.format(h='h')})
"""


# ----------------------------------------------------------- history reports

def last_landed(history: DataFrame) -> DataFrame:
    """The landed row that counts for each player, with its key as number `_key`.

    It is that of the last batch; of several there, the first by the other columns.
    """
    key = F.trim(F.col(KEY)).try_cast("bigint")
    last = Window.partitionBy("_key").orderBy(F.col(BATCH).desc(), *[F.col(c).asc_nulls_first() for c in schema.FEED_COLUMNS])
    return history.withColumn("_key", key).where(F.col("_key").isNotNull()).withColumn("_n", F.row_number().over(last)).where(F.col("_n") == 1).drop("_n")


def refresh_landed(history: DataFrame, current: DataFrame, folder: str) -> DataFrame:
    """Every value by which a player's last landed row differs from its current row.

    Landing only adds players, so landed values grow old. Values are compared as text
    without edge blanks, empty text as null. The current rows of players with a difference
    are written to `folder`; landed batches stay as they are. Returns rownum, column_name,
    landed_value and current_value.
    """
    columns = [c for c in schema.FEED_COLUMNS if c != KEY]
    landed = last_landed(history)

    def text(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.select(F.col(key).alias(KEY), F.array(*[F.nullif(F.trim(F.col(c).cast("string")), F.lit("")) for c in columns]).alias(name))

    pairs = text(landed, "_key", "_landed").join(text(current, KEY, "_current"), KEY)
    values = F.arrays_zip(F.array(*map(F.lit, columns)).alias("column_name"), F.col("_landed").alias("landed_value"), F.col("_current").alias("current_value"))
    changed = F.filter(values, lambda v: ~v["landed_value"].eqNullSafe(v["current_value"]))
    found = cut_lineage(pairs.select(KEY, F.explode(changed).alias("v")).select(KEY, "v.*"))
    current.join(found.select(KEY).distinct(), KEY, "left_semi").write.mode("errorifexists").parquet(folder)
    return found


#: Columns that land as text and hold amounts.
MONEY_COLUMNS = ["value", "wage", "release_clause"]


def type_landed(history: DataFrame, folder: str) -> DataFrame:
    """One typed row for each landed player: batch_id, then the feed's columns.

    Integers may have blanks around them, amounts and dates follow the rules of the roster.
    Text that can't be read leaves its column null and is written to `folder` as rownum,
    column_name and landed_text; the player stays.
    """
    def typed(c: str) -> Column:
        if c == KEY:
            return F.col("_key")
        if c in MONEY_COLUMNS:
            return parse_money(c)
        if c == "joined":
            return parse_joined(c)
        if c in schema.INTEGER_FEED_COLUMNS:
            text = F.trim(c)
            return F.when(text.rlike(INTEGER_TEXT), text.try_cast(schema.FEED_TYPES[c]))
        return F.col(c)

    landed = last_landed(history)
    read = cut_lineage(landed.select(BATCH, *[typed(c).alias(c) for c in schema.FEED_COLUMNS], F.struct(*schema.FEED_COLUMNS).alias("_text")))
    parsed = [c for c in schema.FEED_COLUMNS if c in {*MONEY_COLUMNS, "joined", *schema.INTEGER_FEED_COLUMNS} - {KEY}]
    unread = F.filter(F.array(*[F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.col("_text")[c].alias("landed_text"))) for c in parsed]),
                      lambda v: v["landed_text"].isNotNull())
    read.select(KEY, F.inline(unread)).write.mode("errorifexists").parquet(folder)
    return read.drop("_text")


def _typed_sql(c: str) -> str:
    if c in MONEY_COLUMNS:
        return money(c)
    if c in ("joined", KEY):
        return joined(c) if c == "joined" else "key"
    kind = {"bigint": "BIGINT", "int": "INTEGER"}.get(schema.FEED_TYPES[c].simpleString())
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS {kind}) END" if kind else c


LANDED_ROSTER_TYPED_SQL = f"""
WITH k AS (SELECT *, TRY_CAST(trim(rownum) AS BIGINT) AS key FROM roster_history),
l AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY batch_id DESC, {", ".join(f"{c} ASC NULLS FIRST" for c in schema.FEED_COLUMNS)}) AS n FROM k WHERE key IS NOT NULL)
SELECT batch_id, {", ".join(f"{_typed_sql(c)} AS {c}" for c in schema.FEED_COLUMNS)} FROM l WHERE n = 1
"""


def reconcile_delivery(lines: DataFrame, roster: DataFrame) -> DataFrame:
    """Records that a delivered file and the loaded table hold a different number of times.

    Malformed lines count as missing from the file, and empty text as null. Only files with
    lines are compared; one that was loaded completely gives no rows. Both sides are counted
    in one aggregation.
    """
    well_formed = typed_lines(lines).where("_well_formed")
    # The files' names go to the rows, so rows of other files are left out where they are read.
    loaded = roster.join(F.broadcast(lines.select(FILE).distinct()), FILE, "left_semi")
    record = [F.when(F.col(c) != "", F.col(c)).alias(c) if c not in schema.INTEGER_FEED_COLUMNS else F.col(c) for c in schema.FEED_COLUMNS]
    one, none = F.lit(1), F.lit(0)
    both = well_formed.select(FILE, *record, one.alias("_file"), none.alias("_table")).unionByName(
        loaded.select(FILE, *record, none.alias("_file"), one.alias("_table")))
    copies = both.groupBy(FILE, *schema.FEED_COLUMNS).agg(F.sum("_file").alias("file_copies"), F.sum("_table").alias("table_copies"))
    return copies.where(F.col("file_copies") != F.col("table_copies"))


def history_consolidate(history: DataFrame) -> DataFrame:
    """One row per landed rownum: first batch holding it, batches and rows with it."""
    k = F.trim(F.col(KEY)).try_cast("bigint")
    return (
        history.select(k.alias(KEY), BATCH)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.min(BATCH).alias("first_batch_id"),
            F.count_distinct(BATCH).cast("int").alias("batch_count"),
            F.count(F.lit(1)).alias("row_count"),
        )
    )


HISTORY_CONSOLIDATE_SQL = """
SELECT TRY_CAST(trim(rownum) AS BIGINT) AS rownum, min(batch_id) AS first_batch_id,
       CAST(count(DISTINCT batch_id) AS INT) AS batch_count, count(*) AS row_count
FROM roster_history WHERE TRY_CAST(trim(rownum) AS BIGINT) IS NOT NULL GROUP BY 1
"""


def batch_audit(history: DataFrame, batch_log: DataFrame) -> DataFrame:
    """Per ingest run: rows landed, distinct keys, keys another batch also holds,
    completion and duration. Batches seen in only one of the two sources appear too.
    """
    key = F.trim(F.col(KEY))
    keyed = history.select(BATCH, key.alias("_k")).where(F.col("_k").isNotNull() & (F.col("_k") != ""))
    pairs = keyed.distinct()
    spread = pairs.groupBy("_k").agg(F.count(F.lit(1)).alias("_batches"))
    keys = pairs.join(spread, "_k", "inner").groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("_batches") >= 2).alias("relanded_keys"),
    )
    landed = history.groupBy(BATCH).agg(F.count(F.lit(1)).alias("rows_landed"))
    log = batch_log.select(
        BATCH, "complete",
        F.floor(F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("finished_at")) / F.lit(1_000_000))
        .cast("bigint").alias("duration_seconds"),
    )
    ids = log.select(BATCH).unionByName(landed.select(BATCH)).distinct()
    out = ids.join(log, BATCH, "left").join(landed, BATCH, "left").join(keys, BATCH, "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        BATCH, "complete",
        F.coalesce(F.col("rows_landed"), zero).alias("rows_landed"),
        F.coalesce(F.col("distinct_keys"), zero).alias("distinct_keys"),
        F.coalesce(F.col("relanded_keys"), zero).alias("relanded_keys"),
        "duration_seconds",
    )


BATCH_AUDIT_SQL = """
WITH p AS (SELECT DISTINCT batch_id, trim(rownum) AS k FROM roster_history WHERE rownum IS NOT NULL AND trim(rownum) <> ''),
s AS (SELECT k, count(*) AS nb FROM p GROUP BY 1),
kk AS (SELECT batch_id, count(*) AS distinct_keys, count(CASE WHEN nb >= 2 THEN 1 END) AS relanded_keys FROM p JOIN s USING (k) GROUP BY 1),
l AS (SELECT batch_id, count(*) AS rows_landed FROM roster_history GROUP BY 1),
ids AS (SELECT batch_id FROM batch_log UNION SELECT batch_id FROM l)
SELECT ids.batch_id, b.complete, coalesce(l.rows_landed, 0) AS rows_landed, coalesce(kk.distinct_keys, 0) AS distinct_keys,
       coalesce(kk.relanded_keys, 0) AS relanded_keys,
       CAST(floor((epoch_us(b.finished_at) - epoch_us(b.started_at)) / 1000000.0) AS BIGINT) AS duration_seconds
FROM ids LEFT JOIN batch_log b USING (batch_id) LEFT JOIN l USING (batch_id) LEFT JOIN kk USING (batch_id)
"""


HISTORY_SCAN_SQL = "SELECT batch_id, " + _FEED + " FROM roster_history"
