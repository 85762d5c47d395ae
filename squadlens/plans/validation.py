"""Checks a loader runs on delivered rows: repeats, missing keys, conflicts and
unreadable text, with quarantined rows written apart from the accepted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens.functions.dates import parse_joined
from squadlens.functions.money import is_bad_money
from squadlens.operators.cleaning import conflicting_rows, count_conflicts, drop_exact_repeats, split_null_keys
from squadlens.plans.sql_money import joined, money

DAY = "snapshot_date"


def snapshot_dedup(roster: DataFrame) -> DataFrame:
    """One row per distinct roster row over all columns."""
    return drop_exact_repeats(roster)


SNAPSHOT_DEDUP_SQL = "SELECT DISTINCT * FROM roster_snapshots"


def null_key_rows(roster: DataFrame) -> DataFrame:
    """Rows no key-based job can place, because their rownum is null."""
    return split_null_keys(roster)[1]


NULL_KEY_QUARANTINE_SQL = "SELECT * FROM roster_snapshots WHERE rownum IS NULL"


def write_null_key_split(roster: DataFrame, folder: str) -> tuple[str, str]:
    """Write keyed rows to `<folder>/accepted` and null-key rows to `<folder>/quarantine`."""
    accepted, quarantined = split_null_keys(roster)
    accepted.write.mode("errorifexists").parquet(f"{folder}/accepted")
    quarantined.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    return f"{folder}/accepted", f"{folder}/quarantine"


def conflicts(roster: DataFrame) -> DataFrame:
    """Distinct rows that claim the same player on the same day with other content."""
    return conflicting_rows(roster)


CONFLICTING_ROWS_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM roster_snapshots WHERE rownum IS NOT NULL),
c AS (SELECT snapshot_date, rownum, CAST(count(*) AS INT) AS conflict_rows FROM d GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT d.*, c.conflict_rows FROM d JOIN c USING (snapshot_date, rownum)
"""


def write_conflict_split(roster: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write conflicting rows to `<folder>/part=conflicts` and the rest to `<folder>/part=accepted`, and read both.

    Accepted rows are the distinct keyed rows whose (day, rownum) is not in
    conflict. Both parts are written in one pass, which moves the rows once.
    """
    counted = count_conflicts(roster)
    parts = counted.withColumn("part", F.when(F.col("conflict_rows") >= 2, "conflicts").otherwise("accepted"))
    parts.write.mode("errorifexists").partitionBy("part").parquet(folder)
    written = roster.sparkSession.read.schema(parts.schema).parquet(folder)
    return written.where("part = 'accepted'").select(*roster.columns), written.where("part = 'conflicts'").drop("part")


def snapshot_validation(roster: DataFrame) -> DataFrame:
    """One validation row per delivered file.

    Full rows are shuffled once, to count their repeats. What remains is a row's
    file, key, flags and count, which is summed up by file and key, then by file.
    """
    repeats = roster.groupBy(*roster.columns).agg(F.count(F.lit(1)).alias("_times"))
    flags = {
        "bad_wage": is_bad_money("wage"), "bad_value": is_bad_money("value"), "bad_release_clause": is_bad_money("release_clause"),
        "bad_joined": F.col("joined").isNotNull() & parse_joined("joined").isNull(),
    }
    by_key = repeats.groupBy("source_file", "rownum").agg(
        F.min(DAY).alias(DAY), F.sum("_times").alias("_rows"), F.count(F.lit(1)).alias("_distinct"),
        F.min("received_at").alias("_first"), F.max("received_at").alias("_last"),
        *[F.sum(F.when(bad, F.col("_times")).otherwise(0)).alias(name) for name, bad in flags.items()],
    )
    keyed = F.col("rownum").isNotNull()
    return by_key.groupBy("source_file").agg(
        F.min(DAY).alias(DAY), F.sum("_rows").alias("rows"),
        F.sum(F.col("_rows") - F.col("_distinct")).alias("exact_repeats"),
        F.sum(F.when(keyed, 0).otherwise(F.col("_rows"))).alias("null_keys"),
        F.count_if(keyed & (F.col("_distinct") >= 2)).alias("conflicting_keys"),
        *[F.sum(name).alias(name) for name in flags],
        F.min("_first").alias("min_received_at"), F.max("_last").alias("max_received_at"),
    )


def _bad_money_sql(c: str) -> str:
    return f"count(CASE WHEN {c} IS NOT NULL AND {money(c)} IS NULL THEN 1 END)"


SNAPSHOT_VALIDATION_SQL = f"""
WITH r AS (
  SELECT source_file, min(snapshot_date) AS snapshot_date, count(*) AS rows,
         count(CASE WHEN rownum IS NULL THEN 1 END) AS null_keys,
         {_bad_money_sql('wage')} AS bad_wage, {_bad_money_sql('value')} AS bad_value,
         {_bad_money_sql('release_clause')} AS bad_release_clause,
         count(CASE WHEN joined IS NOT NULL AND {joined('joined')} IS NULL THEN 1 END) AS bad_joined,
         min(received_at) AS min_received_at, max(received_at) AS max_received_at
  FROM roster_snapshots GROUP BY 1),
d AS (SELECT DISTINCT * FROM roster_snapshots),
dc AS (SELECT source_file, count(*) AS n FROM d GROUP BY 1),
ck AS (SELECT source_file, count(*) AS conflicting_keys FROM
        (SELECT source_file, rownum FROM d WHERE rownum IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2) GROUP BY 1)
SELECT r.source_file, r.snapshot_date, r.rows, r.rows - dc.n AS exact_repeats, r.null_keys,
       coalesce(ck.conflicting_keys, 0) AS conflicting_keys, r.bad_wage, r.bad_value, r.bad_release_clause,
       r.bad_joined, r.min_received_at, r.max_received_at
FROM r JOIN dc USING (source_file) LEFT JOIN ck USING (source_file)
"""


def publish_validation(report: DataFrame, folder: str) -> str:
    """Write the per-file validation report as Parquet; fails if it exists."""
    path = f"{folder}/validation"
    report.write.mode("errorifexists").parquet(path)
    return path

