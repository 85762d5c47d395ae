import pytest

from squadlens import jobs
from squadlens.plans import reports, rows, validation
from tests.oracle import assert_same, duck

CASES = [
    (jobs.clean_roster, rows.CLEAN_ROSTER_SQL),
    (jobs.normalize_wage, rows.NORMALIZE_WAGE_SQL),
    (jobs.normalize_value, rows.NORMALIZE_VALUE_SQL),
    (jobs.parse_joined_date, rows.PARSE_JOINED_DATE_SQL),
    (jobs.batch_stamp, rows.BATCH_STAMP_SQL),
    (jobs.club_row_count, rows.CLUB_ROW_COUNT_SQL),
    (jobs.club_avg_overall_on_rows, rows.CLUB_AVG_OVERALL_ON_ROWS_SQL),
    (jobs.nation_wage_total_on_rows, rows.NATION_WAGE_TOTAL_ON_ROWS_SQL),
    (jobs.rows_per_file, rows.ROWS_PER_FILE_SQL),
    (jobs.snapshot_dedup, validation.SNAPSHOT_DEDUP_SQL),
    (jobs.null_key_quarantine, validation.NULL_KEY_QUARANTINE_SQL),
    (jobs.conflicting_rows_quarantine, validation.CONFLICTING_ROWS_QUARANTINE_SQL),
    (jobs.snapshot_validation, validation.SNAPSHOT_VALIDATION_SQL),
    (jobs.left_footed_midfielders, reports.LEFT_FOOTED_MIDFIELDERS_SQL),
    (jobs.formation_strength, reports.FORMATION_STRENGTH_SQL),
    (jobs.most_valuable_squad, reports.MOST_VALUABLE_SQUAD_SQL),
    (jobs.highest_paid_squad, reports.HIGHEST_PAID_SQUAD_SQL),
    (jobs.value_wage_same_leader, reports.VALUE_WAGE_SAME_LEADER_SQL),
    (jobs.value_wage_rank_join, reports.VALUE_WAGE_RANK_JOIN_SQL),
    (jobs.nation_value_top_k, reports.NATION_VALUE_TOP_K_SQL),
    (jobs.club_value_leaderboard, reports.CLUB_VALUE_LEADERBOARD_SQL),
    (jobs.club_wage_bill, reports.CLUB_WAGE_BILL_SQL),
    (jobs.wage_by_position, reports.WAGE_BY_POSITION_SQL),
    (jobs.goalkeeper_profile, reports.GOALKEEPER_PROFILE_SQL),
    (jobs.striker_profile, reports.STRIKER_PROFILE_SQL),
    (jobs.goalkeeper_top_skills, reports.GOALKEEPER_TOP_SKILLS_SQL),
    (jobs.striker_top_skills, reports.STRIKER_TOP_SKILLS_SQL),
    (jobs.position_group_profile, reports.POSITION_GROUP_PROFILE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_left_footed_midfielders_order(spark, data_root):
    folder = f"{data_root}/odd"
    assert_same(jobs.left_footed_midfielders(spark, folder), duck(folder), reports.LEFT_FOOTED_MIDFIELDERS_SQL, ordered=True)


def test_preview_rows_are_the_first_twenty_in_key_order(spark, data_root):
    folder = f"{data_root}/odd"
    got = [(r["snapshot_date"], r["rownum"]) for r in jobs.preview_rows(spark, folder).collect()]
    want = duck(folder).execute(
        "SELECT snapshot_date, rownum FROM roster_snapshots ORDER BY snapshot_date, rownum NULLS LAST LIMIT 20"
    ).fetchall()
    assert got == [tuple(w) for w in want]
