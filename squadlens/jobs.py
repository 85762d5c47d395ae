"""Runnable jobs: each takes a SparkSession and the folder holding the roster
tables (`<folder>/<table>.parquet`) and returns the job's result DataFrame.

Jobs that write (quarantines, batches, reports) write under a fresh folder in
the session's shared checkpoint folder (`spark.checkpoint.dir`) and return a
read of what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from squadlens import schema
from squadlens.functions.dates import stamp_for_day
from squadlens.operators.players import on_latest_day, split_latest_day
from squadlens.plans import approx, export, ingest, market, models, players, reports, rows, squads, timelines, validation
from squadlens.plans import daily_run as daily
from squadlens.session import scratch_folder
from squadlens.sources import csv_lines, history
from squadlens.sources.tables import position_groups, read_table, roster


def _codes(spark: SparkSession, folder: str, group: str) -> DataFrame:
    return reports.group_codes(position_groups(spark, folder), group)


# Row-level jobs
def clean_roster(spark: SparkSession, folder: str) -> DataFrame:
    return rows.clean_roster(roster(spark, folder))


def normalize_wage(spark: SparkSession, folder: str) -> DataFrame:
    return rows.normalize_wage(roster(spark, folder))


def normalize_value(spark: SparkSession, folder: str) -> DataFrame:
    return rows.normalize_value(roster(spark, folder))


def parse_joined_date(spark: SparkSession, folder: str) -> DataFrame:
    return rows.parse_joined_date(roster(spark, folder))


def batch_stamp(spark: SparkSession, folder: str) -> DataFrame:
    return rows.batch_stamp(roster(spark, folder))


def club_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return rows.club_row_count(roster(spark, folder))


def club_avg_overall_on_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rows.club_avg_overall_on_rows(roster(spark, folder))


def nation_wage_total_on_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rows.nation_wage_total_on_rows(roster(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return rows.preview_rows(roster(spark, folder))


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    return rows.rows_per_file(roster(spark, folder))


# Validation and quarantine
def snapshot_dedup(spark: SparkSession, folder: str) -> DataFrame:
    return validation.snapshot_dedup(roster(spark, folder))


def null_key_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split keyed and null-key rows into two folders; return the quarantine."""
    out = scratch_folder(spark, "null_key_quarantine")
    _, quarantine = validation.write_null_key_split(roster(spark, folder), out)
    return spark.read.parquet(quarantine)


def conflicting_rows_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Split conflicting rows from accepted ones; return the conflicts."""
    out = scratch_folder(spark, "conflicting_rows")
    _, bad = validation.write_conflict_split(roster(spark, folder), out)
    return bad


def snapshot_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each delivered file and publish the report."""
    out = scratch_folder(spark, "snapshot_validation")
    path = validation.publish_validation(validation.snapshot_validation(roster(spark, folder)), out)
    return spark.read.parquet(path)


# Per-day reports
def left_footed_midfielders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.left_footed_midfielders(roster(spark, folder), _codes(spark, folder, schema.GROUP_MIDFIELD))


def formation_strength(spark: SparkSession, folder: str) -> DataFrame:
    return reports.formation_strength(roster(spark, folder), _codes(spark, folder, schema.GROUP_FORMATION_442))


def most_valuable_squad(spark: SparkSession, folder: str) -> DataFrame:
    return reports.most_valuable_squad(roster(spark, folder))


def highest_paid_squad(spark: SparkSession, folder: str) -> DataFrame:
    return reports.highest_paid_squad(roster(spark, folder))


def value_wage_same_leader(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_wage_same_leader(roster(spark, folder))


def value_wage_rank_join(spark: SparkSession, folder: str) -> DataFrame:
    return reports.value_wage_rank_join(roster(spark, folder))


def nation_value_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return reports.nation_value_top_k(roster(spark, folder))


def club_value_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return reports.club_value_leaderboard(roster(spark, folder))


def club_wage_bill(spark: SparkSession, folder: str) -> DataFrame:
    return reports.club_wage_bill(roster(spark, folder))


def wage_by_position(spark: SparkSession, folder: str) -> DataFrame:
    return reports.wage_by_position(roster(spark, folder))


def goalkeeper_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.goalkeeper_profile(roster(spark, folder))


def striker_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.striker_profile(roster(spark, folder))


def goalkeeper_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    return reports.goalkeeper_top_skills(roster(spark, folder))


def striker_top_skills(spark: SparkSession, folder: str) -> DataFrame:
    return reports.striker_top_skills(roster(spark, folder))


def position_group_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.position_group_profile(roster(spark, folder), position_groups(spark, folder))


# Player-level jobs
def _day_rows(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    return players.day_rows_of(roster(spark, folder), columns)


def _latest_day_rows(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """Players' rows on the table's latest day only (filtered before the pick)."""
    return players.day_rows_of(on_latest_day(roster(spark, folder)), columns)


def latest_roster_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current state of all earlier days, then upsert the latest day into it."""
    out = scratch_folder(spark, "current_state")
    earlier, latest = split_latest_day(roster(spark, folder))
    known = players.write_current_state(players.upsert_latest(None, earlier), f"{out}/earlier")
    path = players.write_current_state(players.upsert_latest(spark.read.parquet(known), latest), f"{out}/latest")
    return spark.read.parquet(path)


def player_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Write the versions of all earlier days, then merge the latest day into them."""
    out = scratch_folder(spark, "player_versions")
    earlier, latest = (players.day_rows_of(rows_, players.VERSION_COLUMNS) for rows_ in split_latest_day(roster(spark, folder)))
    players.versions(earlier).write.parquet(out)
    return players.merge_versions(spark.read.parquet(out), latest)


def club_transfers(spark: SparkSession, folder: str) -> DataFrame:
    return players.club_transfers(_day_rows(spark, folder, players.TRANSFER_COLUMNS))


def roster_churn(spark: SparkSession, folder: str) -> DataFrame:
    return players.roster_churn(roster(spark, folder))


def wage_drift(spark: SparkSession, folder: str) -> DataFrame:
    return players.wage_drift(_day_rows(spark, folder, players.DRIFT_COLUMNS))


def player_rating_progress(spark: SparkSession, folder: str) -> DataFrame:
    return players.player_rating_progress(_day_rows(spark, folder, players.PROGRESS_COLUMNS))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return players.late_arrivals(roster(spark, folder))


def club_rating_trend(spark: SparkSession, folder: str) -> DataFrame:
    return players.club_rating_trend(_day_rows(spark, folder, players.TREND_COLUMNS))


def potential_gap_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return players.potential_gap_leaders(_day_rows(spark, folder, players.GAP_COLUMNS))


def loan_report(spark: SparkSession, folder: str) -> DataFrame:
    return players.loan_report(_day_rows(spark, folder, players.LOAN_COLUMNS))


def contract_expiry(spark: SparkSession, folder: str) -> DataFrame:
    return players.contract_expiry(_day_rows(spark, folder, players.CONTRACT_COLUMNS))


def age_band_profile(spark: SparkSession, folder: str) -> DataFrame:
    return players.age_band_profile(_day_rows(spark, folder, players.AGE_BAND_COLUMNS))


def jersey_clashes(spark: SparkSession, folder: str) -> DataFrame:
    return players.jersey_clashes(_day_rows(spark, folder, players.JERSEY_COLUMNS))


def shared_player_ids(spark: SparkSession, folder: str) -> DataFrame:
    return players.shared_player_ids(roster(spark, folder))


def foot_by_nation(spark: SparkSession, folder: str) -> DataFrame:
    return players.foot_by_nation(_day_rows(spark, folder, players.FOOT_COLUMNS))


def name_variants(spark: SparkSession, folder: str) -> DataFrame:
    return players.name_variants(roster(spark, folder))


# Ingest and landed history
def _history_table(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "roster_history")


def incremental_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Land the latest delivered day's new rows as a batch over the landed history."""
    root = scratch_folder(spark, "history")
    return ingest.ingest_day(roster(spark, folder), _history_table(spark, folder), root, f"{root}_quarantine")


def ingest_backfill_all_days(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every delivered day, in date order, over the landed history."""
    root = scratch_folder(spark, "history")
    return ingest.backfill(roster(spark, folder), _history_table(spark, folder), root, f"{root}_quarantine")


def ingest_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Replay every day after hiding the batch of the run that stopped part-way."""
    root = scratch_folder(spark, "history")
    return ingest.resume_after_stop(
        roster(spark, folder), _history_table(spark, folder), read_table(spark, folder, "batch_log"),
        root, f"{root}_quarantine",
    )


def history_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Land the history table's batches as CSV batch folders, then read them all back."""
    root = scratch_folder(spark, "history")
    history.write_batches(_history_table(spark, folder), root)
    return history.read_history(spark, root)


def landed_history_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Landed values that are out of date; the players' current rows are written beside the history."""
    current = players.upsert_latest(None, roster(spark, folder))
    return ingest.refresh_landed(_history_table(spark, folder), current, scratch_folder(spark, "refreshed"))


def landed_roster_typed(spark: SparkSession, folder: str) -> DataFrame:
    """The landed history as one typed row a player; unreadable text is written beside it."""
    return ingest.type_landed(_history_table(spark, folder), scratch_folder(spark, "unreadable"))


def delivery_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Differences between delivered files and what was loaded of them."""
    return ingest.reconcile_delivery(read_table(spark, folder, "snapshot_lines"), roster(spark, folder))


def history_consolidate(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.history_consolidate(_history_table(spark, folder))


def batch_audit(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.batch_audit(_history_table(spark, folder), read_table(spark, folder, "batch_log"))


def batch_csv_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the latest day's rows as a CSV batch folder and read them back as text."""
    root = scratch_folder(spark, "batches")
    rows_ = roster(spark, folder)
    day = rows_.agg(F.max("snapshot_date")).first()[0]
    stamp = stamp_for_day(day)
    history.write_batch(rows_.where(F.col("snapshot_date") == F.lit(day)), root, stamp)
    return history.read_history(spark, root)


# Raw CSV lines
def snapshot_csv_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each file's lines into typed rows; malformed lines go to a quarantine."""
    good, bad = csv_lines.parse_lines(read_table(spark, folder, "snapshot_lines"))
    csv_lines.write_malformed(bad, scratch_folder(spark, "malformed_lines"))
    return good


def csv_scan_strings(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.scan_strings(read_table(spark, folder, "snapshot_lines"))


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    return csv_lines.infer_types(csv_lines.scan_strings(read_table(spark, folder, "snapshot_lines")))


# Networks, peers and models
def transfer_network_components(spark: SparkSession, folder: str) -> DataFrame:
    return players.transfer_network_components(_day_rows(spark, folder, players.TRANSFER_COLUMNS))


def similar_players(spark: SparkSession, folder: str) -> DataFrame:
    return players.similar_players(_latest_day_rows(spark, folder, players.SKILL_COLUMNS))


def value_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    return models.value_model_fit(_latest_day_rows(spark, folder, models.VALUE_MODEL_COLUMNS))


def undervalued_players(spark: SparkSession, folder: str) -> DataFrame:
    return models.undervalued_players(_latest_day_rows(spark, folder, models.VALUE_MODEL_COLUMNS))


def wage_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return models.wage_outliers(_day_rows(spark, folder, models.OUTLIER_COLUMNS))


def skill_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return models.skill_correlation(_latest_day_rows(spark, folder, players.SKILL_COLUMNS))


def skill_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.skill_clusters(_latest_day_rows(spark, folder, models.PROFILE_COLUMNS))


def position_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return models.position_classifier(_latest_day_rows(spark, folder, models.PROFILE_COLUMNS))


# Squads
def club_best_eleven_442(spark: SparkSession, folder: str) -> DataFrame:
    return squads.club_best_eleven_442(_day_rows(spark, folder, squads.ELEVEN_COLUMNS))


def club_value_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return squads.club_value_bridge(_day_rows(spark, folder, squads.BRIDGE_COLUMNS), roster(spark, folder))


def replacement_shortlist(spark: SparkSession, folder: str) -> DataFrame:
    return squads.replacement_shortlist(_latest_day_rows(spark, folder, squads.SHORTLIST_COLUMNS))


def best_eleven_on_budget(spark: SparkSession, folder: str) -> DataFrame:
    return market.best_eleven_on_budget(_latest_day_rows(spark, folder, market.BUDGET_COLUMNS))


# The market and how things stood over time
def transfer_influence(spark: SparkSession, folder: str) -> DataFrame:
    return market.transfer_influence(_day_rows(spark, folder, market.INFLUENCE_COLUMNS))


def value_cube(spark: SparkSession, folder: str) -> DataFrame:
    return market.value_cube(_day_rows(spark, folder, market.CUBE_COLUMNS))


def name_typo_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return market.name_typo_pairs(roster(spark, folder))


def batch_values_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.batch_values_as_of(roster(spark, folder), read_table(spark, folder, "roster_history"))


def roster_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    # Dealt by player at once, all steps find a player's rows together.
    dealt = roster(spark, folder).where(F.col("rownum").isNotNull()).repartition("rownum")
    return timelines.roster_change_feed(players.day_rows_of(dealt), roster(spark, folder))


def squad_size_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.squad_size_timeline(_day_rows(spark, folder, timelines.SQUAD_COLUMNS), roster(spark, folder))


def nation_value_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.nation_value_restatements(roster(spark, folder))


def value_break_days(spark: SparkSession, folder: str) -> DataFrame:
    return timelines.value_break_days(_day_rows(spark, folder, timelines.VALUE_COLUMNS))


# Estimates
def approx_players_by_nation(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_players_by_nation(roster(spark, folder))


def approx_wage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_wage_quantiles(roster(spark, folder))


def approx_frequent_nations(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_frequent_nations(roster(spark, folder))


# Export and the daily run
def roster_export(spark: SparkSession, folder: str) -> DataFrame:
    """The nine-column export table of every delivered row (cleaned, then typed)."""
    return export.roster_export(rows.clean_roster(roster(spark, folder)))


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the latest delivered day end to end and return the summary of its outputs."""
    run = scratch_folder(spark, "daily_run")
    return daily.run_day(
        roster(spark, folder), _history_table(spark, folder), position_groups(spark, folder),
        run, f"{run}/history",
    )
