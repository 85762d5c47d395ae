import pytest
from pyspark.sql import functions as F

from squadlens import jobs
from squadlens.plans import players
from tests.oracle import assert_same, duck

CASES = [
    (jobs.latest_roster_upsert, players.LATEST_ROSTER_UPSERT_SQL),
    (jobs.player_history_scd2, players.PLAYER_HISTORY_SCD2_SQL),
    (jobs.club_transfers, players.CLUB_TRANSFERS_SQL),
    (jobs.roster_churn, players.ROSTER_CHURN_SQL),
    (jobs.wage_drift, players.WAGE_DRIFT_SQL),
    (jobs.player_rating_progress, players.PLAYER_RATING_PROGRESS_SQL),
    (jobs.late_arrivals, players.LATE_ARRIVALS_SQL),
    (jobs.club_rating_trend, players.CLUB_RATING_TREND_SQL),
    (jobs.potential_gap_leaders, players.POTENTIAL_GAP_LEADERS_SQL),
    (jobs.loan_report, players.LOAN_REPORT_SQL),
    (jobs.contract_expiry, players.CONTRACT_EXPIRY_SQL),
    (jobs.age_band_profile, players.AGE_BAND_PROFILE_SQL),
    (jobs.jersey_clashes, players.JERSEY_CLASHES_SQL),
    (jobs.shared_player_ids, players.SHARED_PLAYER_IDS_SQL),
    (jobs.foot_by_nation, players.FOOT_BY_NATION_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_name_key_folds_case_accents_and_blanks():
    assert players.name_key_text("  Sébastien   MÜLLER ") == "sebastien muller"
    assert players.name_key_text("STRASSE") == players.name_key_text("straße")
    assert players.name_key_text("ﬁ") == "fi"


def test_name_variants_matches_brute_force(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r["name_key"]: (r["variants"], r["rownums"]) for r in jobs.name_variants(spark, folder).collect()}
    pdf = spark.read.parquet(f"{folder}/roster_snapshots.parquet").select("name", "rownum").toPandas()
    pdf = pdf[pdf["name"].notna()]
    pdf["k"] = pdf["name"].map(players.name_key_text)
    want = {}
    for k, g in pdf.groupby("k"):
        v = g["name"].nunique()
        if v >= 2:
            want[k] = (v, g["rownum"].dropna().nunique())
    assert got == want


def test_versions_merge_equals_rebuild(spark, data_root):
    roster = spark.read.parquet(f"{data_root}/sf0.001/roster_snapshots.parquet")
    rows = players.day_rows_of(roster)
    cut = "2019-01-20"
    early = players.versions(rows.where(f"snapshot_date <= '{cut}'"))
    merged = players.merge_versions(early, rows.where(f"snapshot_date > '{cut}'"))
    full = players.versions(rows)
    cols = ["rownum", "valid_from", "valid_to", "club", "wage", "overall", "is_current"]
    assert sorted(merged.select(cols).collect()) == sorted(full.select(cols).collect())


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_versions_merge_of_late_days_equals_rebuild(spark, data_root, folder_name):
    roster = spark.read.parquet(f"{data_root}/{folder_name}/roster_snapshots.parquet")
    rows = players.day_rows_of(roster)
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    # Days delivered late: one inside the known range, plus the first and the last day.
    late_days = sorted({days[len(days) // 2], days[0], days[-1]})
    late = rows.where(F.col("snapshot_date").isin(late_days))
    known = rows.where(~F.col("snapshot_date").isin(late_days))
    merged = players.merge_versions(players.versions(known), late, known_day_rows=known)
    full = players.versions(rows)
    cols = ["rownum", "valid_from", "valid_to", "club", "wage", "overall", "is_current"]

    def order(r):
        return tuple((v is None, "" if v is None else str(v)) for v in r)

    got = sorted(merged.select(cols).collect(), key=order)
    want = sorted(full.select(cols).collect(), key=order)
    assert len(got) == len(want) and got == want


def test_upsert_in_any_order_gives_same_table(spark, data_root):
    roster = spark.read.parquet(f"{data_root}/sf0.001/roster_snapshots.parquet")
    days = sorted(r[0] for r in roster.select("snapshot_date").distinct().collect())
    state = None
    for d in reversed(days[-4:]) :
        state = players.upsert_latest(state, roster.where(roster.snapshot_date == d))
    once = players.upsert_latest(None, roster.where(roster.snapshot_date >= days[-4]))
    cols = ["rownum", "snapshot_date", "received_at", "wage"]
    assert sorted(state.select(cols).collect()) == sorted(once.select(cols).collect())
