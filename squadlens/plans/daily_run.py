"""One delivered day end to end: validate, ingest, report, profile and export.

The day's rows are read once and checkpointed to the shared folder; every
report then starts from that copy instead of rescanning the feed. Outputs are
written as Parquet folders under one run folder, one per report, and the run
returns a summary row per output.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from squadlens import schema
from squadlens.plans import export, ingest, reports, rows, validation
from squadlens.session import cut_lineage


def run_day(
    roster: DataFrame,
    history: DataFrame,
    groups: DataFrame,
    run_folder: str,
    history_root: str,
    day: dt.date | None = None,
    jdbc: dict | None = None,
) -> DataFrame:
    """Run the day's whole pipeline; returns (output, path, rows) per written output.

    `history` is the landed history as text; new rows land under
    `history_root`. With `jdbc` (url, table and optional user, password,
    driver, mode) the export table is also written to the database.
    """
    spark = roster.sparkSession
    if day is None:
        day = roster.agg(F.max("snapshot_date")).first()[0]
    todays = cut_lineage(roster.where(F.col("snapshot_date") == F.lit(day)))

    landed = ingest.ingest_day(todays, history, history_root, f"{run_folder}/quarantine", day=day)
    clean = rows.clean_roster(todays)
    midfield = reports.group_codes(groups, schema.GROUP_MIDFIELD)
    formation = reports.group_codes(groups, schema.GROUP_FORMATION_442)
    outputs: dict[str, DataFrame] = {
        "landed": landed,
        "validation": validation.snapshot_validation(todays),
        "left_footed_midfielders": reports.left_footed_midfielders(todays, midfield),
        "formation_strength": reports.formation_strength(todays, formation),
        "most_valuable_squad": reports.most_valuable_squad(todays),
        "highest_paid_squad": reports.highest_paid_squad(todays),
        "value_wage_same_leader": reports.value_wage_same_leader(todays),
        "wage_by_position": reports.wage_by_position(todays),
        "goalkeeper_profile": reports.goalkeeper_profile(todays),
        "striker_profile": reports.striker_profile(todays),
        "goalkeeper_top_skills": reports.goalkeeper_top_skills(todays),
        "striker_top_skills": reports.striker_top_skills(todays),
        "export": export.roster_export(clean),
    }
    summary = []
    for name, df in outputs.items():
        path = f"{run_folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        summary.append((name, path, spark.read.parquet(path).count()))
    if jdbc:
        export.write_jdbc(spark.read.parquet(f"{run_folder}/export"), **jdbc)
    return spark.createDataFrame(summary, "output string, path string, rows bigint").withColumn(
        "snapshot_date", F.lit(day)
    )
