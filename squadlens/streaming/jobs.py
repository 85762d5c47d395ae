"""Streaming jobs. Each takes a source folder of arriving Parquet files and a
work folder (checkpoint, state and outputs), runs until it has caught up with
the source, and returns its current result as a DataFrame.

Rerunning a job with the same work folder resumes from its checkpoint: files
already processed are not read again, and a micro-batch that was interrupted
is replayed into the same output folder.

A micro-batch takes `files_per_trigger` files, in order of their times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlens import schema
from squadlens.functions.dates import batch_stamp
from squadlens.functions.money import parse_money
from squadlens.sources import csv_lines
from squadlens.sources.history import history_keys
from squadlens.streaming.io import (
    LINES_SCHEMA,
    lines_stream,
    read_batches,
    roster_stream,
    run_until_caught_up,
    write_for_batch,
)

DAY = "snapshot_date"
KEY = "rownum"


def _changelog(root: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        write_for_batch(batch, f"{root}/updates", batch_id)

    return handle


# --------------------------------------------------------------- new players

NEW_PLAYERS_SCHEMA = "rownum bigint, first_received_at timestamp_ntz, first_snapshot_date date"


def new_players(spark: SparkSession, source: str, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Each player the first time the feed shows it, with its earliest arrival and day.

    A streaming aggregation keyed by rownum keeps the minima in the state
    store; each micro-batch appends the players it added or improved, so the
    first update of a rownum is its first sighting.
    """
    firsts = (
        roster_stream(spark, source, files_per_trigger).where(F.col(KEY).isNotNull())
        .groupBy(KEY).agg(F.min("received_at").alias("first_received_at"), F.min(DAY).alias("first_snapshot_date"))
    )
    run_until_caught_up(firsts, f"{work}/checkpoint", _changelog(work))
    return first_sightings(spark, work)


def first_sightings(spark: SparkSession, work: str) -> DataFrame:
    """Current result of `new_players`: the minima over all emitted updates."""
    return read_batches(spark, f"{work}/updates", NEW_PLAYERS_SCHEMA).groupBy(KEY).agg(
        F.min("first_received_at").alias("first_received_at"), F.min("first_snapshot_date").alias("first_snapshot_date")
    )


# ---------------------------------------------------------- club head counts

def club_counts(spark: SparkSession, source: str, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Running rows and distinct players per (day, club); late rows update their own day.

    State is one running count per (day, club, rownum); the head counts are
    an aggregate over the latest counts, so a repeated row never counts a
    player twice.
    """
    counts = roster_stream(spark, source, files_per_trigger).groupBy(DAY, "club", KEY).agg(F.count(F.lit(1)).alias("rows"))
    run_until_caught_up(counts, f"{work}/checkpoint", _changelog(work))
    return club_counts_now(spark, work)


def club_counts_now(spark: SparkSession, work: str) -> DataFrame:
    latest = read_batches(spark, f"{work}/updates", "snapshot_date date, club string, rownum bigint, rows bigint")
    per_key = latest.groupBy(DAY, "club", KEY).agg(F.max("rows").alias("rows"))
    return per_key.groupBy(DAY, "club").agg(F.sum("rows").alias("rows"), F.count(KEY).alias("players"))


# ------------------------------------------------- daily counts, late dropped

def daily_counts_with_watermark(spark: SparkSession, source: str, work: str, lateness: str = "2 days", files_per_trigger: int = 1) -> DataFrame:
    """Rows per delivered day, dropping rows for a day once the feed has moved past it.

    The event time is the day a row describes; the watermark trails the latest
    day seen by `lateness`, and rows for days behind it are dropped rather
    than reopening a finished count. State for finished days is evicted.
    """
    rows = roster_stream(spark, source, files_per_trigger).withColumn("_day_ts", F.col(DAY).cast("timestamp"))
    counts = rows.withWatermark("_day_ts", lateness).groupBy("_day_ts").agg(F.count(F.lit(1)).alias("rows"))
    run_until_caught_up(counts, f"{work}/checkpoint", _changelog(work))
    return daily_counts_now(spark, work)


def daily_counts_now(spark: SparkSession, work: str) -> DataFrame:
    latest = read_batches(spark, f"{work}/updates", "_day_ts timestamp, rows bigint")
    return latest.groupBy(F.col("_day_ts").cast("date").alias(DAY)).agg(F.max("rows").alias("rows"))


# --------------------------------------------------------- streamed CSV lines

def parse_line_stream(spark: SparkSession, source: str, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Parse raw CSV lines as they stream in; a file's header may come in an earlier batch.

    A micro-batch writes all it has in one go, in a folder for each kind: headers, parsed
    lines, malformed lines, and lines that wait as their file's header has not arrived.
    """
    root = f"{work}/lines"

    def handle(batch: DataFrame, b: int) -> None:
        header_lines = read_batches(spark, root, LINES_SCHEMA, before=b, part="kind=header")
        # Each batch hands on all lines that still wait, so only the last set is read.
        waiting = read_batches(spark, root, LINES_SCHEMA, before=b, since=b - 1, part="kind=waiting")
        typed = csv_lines.typed_lines(header_lines.unionByName(batch).unionByName(waiting), "left")
        kind = F.when(F.col("_well_formed"), "parsed").when(~F.col("_well_formed"), "malformed").otherwise("waiting")
        headers = batch.where(F.col("line_no") == 1).withColumn("kind", F.lit("header"))
        write_for_batch(typed.withColumn("kind", kind).drop("_well_formed").unionByName(headers, allowMissingColumns=True), root, b, "kind")

    run_until_caught_up(lines_stream(spark, source, files_per_trigger), f"{work}/checkpoint", handle, "append")
    return read_batches(spark, root, csv_parse_schema(), part="kind=parsed")


def csv_parse_schema() -> T.StructType:
    return T.StructType([T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
                        + list(schema.feed_schema().fields))


# ------------------------------------------------------------ ingest delta

def landed_schema() -> T.StructType:
    return T.StructType([T.StructField("batch_id", T.StringType())] + list(schema.feed_schema().fields))


def ingest_delta(spark: SparkSession, source: str, history: DataFrame, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Land streamed rows whose player is neither in the history nor landed earlier by the stream.

    Within a micro-batch each new player lands its earliest row (arrival,
    then day, then largest wage text). Keys landed by earlier batches are read
    from the stream's own landed folders, so a replayed batch lands the same
    rows again into its own folder and no rownum lands twice.
    """
    landed_root, quarantine_root = f"{work}/landed", f"{work}/quarantine"
    known_history = history_keys(history)

    def handle(batch: DataFrame, b: int) -> None:
        write_for_batch(batch.where(F.col(KEY).isNull()), quarantine_root, b)
        order = Window.partitionBy(KEY).orderBy(
            F.col("received_at").asc(), F.col(DAY).asc(), F.col("wage").desc_nulls_last(),
            *[F.col(c).asc_nulls_first() for c in schema.FEED_COLUMNS if c not in (KEY, "wage")]
        )
        best = (
            batch.where(F.col(KEY).isNotNull()).withColumn("_pick", F.row_number().over(order))
            .where(F.col("_pick") == 1)
        )
        earlier = read_batches(spark, landed_root, landed_schema(), before=b).select(KEY)
        new = best.join(known_history, KEY, "left_anti").join(earlier, KEY, "left_anti")
        write_for_batch(new.select(batch_stamp("received_at").alias("batch_id"), *schema.FEED_COLUMNS), landed_root, b)

    run_until_caught_up(roster_stream(spark, source, files_per_trigger), f"{work}/checkpoint", handle, "append")
    return read_batches(spark, landed_root, landed_schema())


# --------------------------------------------------------------- wage bills

def wage_bill(spark: SparkSession, source: str, work: str, files_per_trigger: int = 1) -> DataFrame:
    """Each club's current wage bill as players' rows stream in and players move.

    The state store keeps, per rownum, the largest (day, arrival, wage text,
    club) seen: its current row. Bills are summed over current rows, so a
    player who moves leaves its old club's bill.
    """
    current = (
        roster_stream(spark, source, files_per_trigger).where(F.col(KEY).isNotNull())
        .groupBy(KEY).agg(F.max(F.struct(DAY, "received_at", "wage", "club")).alias("cur"))
    )
    run_until_caught_up(current, f"{work}/checkpoint", _changelog(work))
    return wage_bill_now(spark, work)


def wage_bill_now(spark: SparkSession, work: str) -> DataFrame:
    updates = read_batches(
        spark, f"{work}/updates",
        "rownum bigint, cur struct<snapshot_date: date, received_at: timestamp_ntz, wage: string, club: string>",
    )
    latest = updates.groupBy(KEY).agg(F.max("cur").alias("cur"))
    return latest.groupBy(F.col("cur.club").alias("club")).agg(
        F.count(F.lit(1)).alias("players"), F.sum(parse_money(F.col("cur.wage"))).alias("wage_bill")
    )


# ------------------------------------------------------------ missing players

DAYS_SEEN_SCHEMA = "rownum bigint, days array<date>"


def missing_players(spark: SparkSession, source: str, work: str, absent_days: int = 3, files_per_trigger: int = 1) -> DataFrame:
    """Players absent from the feed for several days, reported once for each absence.

    The state store keeps the days on which each player was seen, so a late row corrects
    what was reported, however late it comes. Rows without a key only tell how far the feed
    has come.
    """
    seen = roster_stream(spark, source, files_per_trigger).groupBy(KEY).agg(F.collect_set(DAY).alias("days"))
    run_until_caught_up(seen, f"{work}/checkpoint", _changelog(work))
    return missing_players_now(spark, work, absent_days)


def missing_players_now(spark: SparkSession, work: str, absent_days: int = 3) -> DataFrame:
    """(rownum, last_seen, alert_date, returned_on) as far as the stream has come.

    A player's days only grow, so the longest list is the latest.
    """
    latest = read_batches(spark, f"{work}/updates", DAYS_SEEN_SCHEMA).groupBy(KEY).agg(F.max_by("days", F.size("days")).alias("days"))
    now = latest.agg(F.max(F.array_max("days")).alias("now"))
    stays = latest.where(F.col(KEY).isNotNull()).withColumn("days", F.array_sort("days")).select(KEY, "days", F.posexplode("days").alias("_place", "last_seen"))
    gaps = stays.select(KEY, "last_seen", F.date_add("last_seen", absent_days).alias("alert_date"), F.get("days", F.col("_place") + 1).alias("returned_on"))
    return gaps.withColumn("_now", now.scalar()).where(
        (F.col("alert_date") <= F.col("_now")) & (F.col("returned_on").isNull() | (F.col("returned_on") > F.col("alert_date")))).drop("_now")
