import datetime as dt
from decimal import Decimal

import pytest

from squadlens import jobs, schema
from squadlens.functions.dates import batch_stamp, contract_end_year, parse_joined
from squadlens.functions.money import parse_money
from squadlens.operators.cleaning import conflicting_rows
from squadlens.operators.graph import connected_components
from squadlens.plans import ingest, models, reports, validation
from squadlens.session import scratch_folder
from squadlens.sources import history

DAY = dt.date(2019, 1, 1)


def roster_rows(spark, rows):
    """Small roster built from dicts; unspecified columns are null."""
    cols = schema.ROSTER_COLUMNS
    base = {"snapshot_date": DAY, "received_at": dt.datetime(2019, 1, 2, 1, 0), "source_file": "f.csv"}
    data = [tuple({**base, **r}.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(data, schema.roster_schema())


@pytest.mark.parametrize("text,amount", [
    ("€565K", "565000.00"), ("€110.5M", "110500000.00"), ("€8.1M", "8100000.00"), ("€1.5K", "1500.00"),
    ("€0.123454999K", "123.45"), ("€5.0049999999", "5.00"), ("€0.0000001M", "0.10"), ("€1.005", "1.01"),
    ("€500", "500.00"), ("€0", "0.00"), ("0", "0.00"), ("€100000K", "100000000.00"),
    ("n/a", None), ("", None), (None, None), (" €5K", None), ("€5k", None), ("€5K\n", None), ("€1.2.3K", None),
])
def test_money_rule(spark, text, amount):
    got = spark.createDataFrame([(text,)], "t string").select(parse_money("t").alias("a")).first()["a"]
    assert got == (Decimal(amount) if amount is not None else None)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_money_rule_same_with_ansi_on_and_off(spark, ansi):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        got = [r[0] for r in spark.createDataFrame([("€100000K",), ("€99999999999999999999M",), ("x",)], "t string")
               .select(parse_money("t")).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
    assert got == [Decimal("100000000.00"), None, None]


@pytest.mark.parametrize("text,date", [
    ("2004-07-01", dt.date(2004, 7, 1)), ("Jul 1, 2004", dt.date(2004, 7, 1)), ("Jul 01, 2004", dt.date(2004, 7, 1)),
    ("Feb 30, 2019", None), ("2019-02-30", None), ("JUL 1, 2004", None), ("1 Jul 2004", None), (None, None),
])
def test_joined_rule(spark, text, date):
    assert spark.createDataFrame([(text,)], "t string").select(parse_joined("t")).first()[0] == date


@pytest.mark.parametrize("text,year", [("2021", 2021), ("Jun 30, 2019", 2019), (" 2020 ", 2020), ("soon", None), (None, None)])
def test_contract_end_year(spark, text, year):
    assert spark.createDataFrame([(text,)], "t string").select(contract_end_year("t")).first()[0] == year


def test_midfielder_age_rule_and_unknown_club(spark):
    rows = roster_rows(spark, [
        {"rownum": 1, "preferred_foot": "Left", "position": "CM", "age": 29, "club": "A"},
        {"rownum": 2, "preferred_foot": "Left", "position": "CM", "age": 30, "club": "A"},
        {"rownum": 3, "preferred_foot": "Left", "position": "CM", "age": None, "club": None},
        {"rownum": 4, "preferred_foot": "left", "position": "CM", "age": 20, "club": "A"},
        {"rownum": 5, "preferred_foot": "Left", "position": "CM ", "age": 20, "club": "A"},
    ])
    got = [tuple(r) for r in reports.left_footed_midfielders(rows).collect()]
    assert got == [(DAY, "A", 1), (DAY, "Unknown", 1)]


def test_goalkeeper_cohort_bar_and_zero_filled_skills(spark):
    rows = roster_rows(spark, [
        {"rownum": 1, "position": "GK", "overall": 81, "crossing": 80, "finishing": 80},
        {"rownum": 2, "position": "GK", "overall": 81, "crossing": None, "finishing": None},
        {"rownum": 3, "position": "GK", "overall": 80, "crossing": 10, "finishing": 10},
        {"rownum": 4, "position": "GK", "overall": None, "crossing": 10, "finishing": 10},
    ])
    prof = reports.goalkeeper_profile(rows).first()
    assert prof["avg_crossing"] == 40.0 and prof["avg_finishing"] == 80.0
    assert prof["avg_volleys"] is None


def test_empty_cohort_gives_null_profile_and_no_top_skills(spark):
    rows = roster_rows(spark, [{"rownum": 1, "position": "ST", "overall": 50, "crossing": 70}])
    prof = reports.goalkeeper_profile(rows).collect()
    assert len(prof) == 1 and all(v is None for k, v in prof[0].asDict().items() if k.startswith("avg_"))
    assert reports.goalkeeper_top_skills(rows).count() == 0


def test_ties_rank_smaller_key_first_and_null_key_last(spark):
    rows = roster_rows(spark, [
        {"rownum": 1, "nationality": "B", "value": "€1M"},
        {"rownum": 2, "nationality": "A", "value": "€1M"},
        {"rownum": 3, "nationality": None, "value": "€1M"},
    ])
    board = reports.nation_value_top_k(rows, 3).orderBy("rank").collect()
    assert [r["nationality"] for r in board] == ["A", "B", None]


def test_null_nation_leading_both_boards_is_not_the_same_leader(spark):
    rows = roster_rows(spark, [
        {"rownum": 1, "nationality": None, "value": "€9M", "wage": "€9K"},
        {"rownum": 2, "nationality": "A", "value": "€1M", "wage": "€1K"},
    ])
    assert reports.value_wage_same_leader(rows).first()["same_leader"] is False
    assert reports.most_valuable_squad(rows).first()["nationality"] is None


@pytest.mark.parametrize("history_keys,incoming,landed", [
    ([], [0, 1, 2], [0, 1, 2]),
    ([0, 1, 2], [0, 1, 2], []),
    ([0, 1, 2], [0, 1, 2, 3], [3]),
    ([0, 1], [1, 1, 5], [5]),
    ([0], [1, 1], [1, 1]),
    ([0], [None, 2], [2]),
])
def test_ingest_cases(spark, history_keys, incoming, landed):
    rows = roster_rows(spark, [{"rownum": k, "wage": "€1K"} for k in incoming])
    hist = spark.createDataFrame([("20181201000000", str(k)) for k in history_keys] or [], "batch_id string, rownum string")
    root = scratch_folder(spark, "edge_history")
    out = ingest.ingest_day(rows, hist, root, f"{root}_q")
    assert sorted(r["rownum"] for r in out.collect()) == sorted(landed)
    assert history.landed_batch_ids(spark, root) == (["20190101000000"] if landed else [])
    quarantined = spark.read.parquet(f"{root}_q").count()
    assert quarantined == sum(1 for k in incoming if k is None)


def test_money_is_exact_and_stamps_ignore_clock_changes(spark):
    texts = {"€1.23456789M": "1234567.89", "€1234567890123": "1234567890123.00", "€1.5K": "1500.00", "€1.5k": None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_money("t").alias("m")).collect()
    assert {r["t"]: None if r["m"] is None else str(r["m"]) for r in rows} == texts
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        stamp = spark.sql("SELECT TIMESTAMP_NTZ'2019-03-10 02:30:00.5' AS t").select(batch_stamp("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert stamp == "20190310023000"


def test_components_of_a_long_chain(spark):
    edges = spark.range(600).selectExpr("id AS src", "id + 1 AS dst")
    out = connected_components(spark.range(602).withColumnRenamed("id", "node"), edges)
    assert {tuple(r) for r in out.select("component", "component_size").distinct().collect()} == {(0, 601), (601, 1)}


def test_models_of_no_players_have_no_rows(spark):
    assert models.skill_clusters(roster_rows(spark, [])).count() == models.position_classifier(roster_rows(spark, [])).count() == 0


def test_conflicts_and_changes_move_whole_rows_once(spark, tmp_path):
    rows = roster_rows(spark, [{"rownum": 1, "club": "A"}, {"rownum": 1, "club": "B"}, {"rownum": 2, "snapshot_date": dt.date(2019, 1, 2)}])
    rows.write.parquet(f"{tmp_path}/roster_snapshots.parquet")
    changes = jobs.roster_change_feed(spark, str(tmp_path))
    assert sorted((r["snapshot_date"].day, r["rownum"], r["change"], r["club"]) for r in changes.collect()) == [(1, 1, "insert", "A"), (2, 1, "delete", "A"), (2, 2, "insert", None)]
    for found in (conflicting_rows(rows), jobs.roster_change_feed(spark, str(tmp_path))):
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert sum("Exchange hashpartitioning" in line and "rownum" in line for line in plan.splitlines()) == 1
        assert "SortMergeJoin" not in plan


def test_conflict_split_without_conflicts(spark, tmp_path):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, None, "b"), (2, 1, "c")], "snapshot_date int, rownum int, club string")
    accepted, conflicts = validation.write_conflict_split(rows, f"{tmp_path}/split")
    assert sorted(map(tuple, accepted.collect())) == [(1, 1, "a"), (2, 1, "c")] and conflicts.count() == 0
