import datetime as dt
import itertools
import random
from decimal import Decimal

import numpy as np
import pytest

from squadlens import jobs
from squadlens.operators import influence, near_text
from squadlens.operators.as_of import as_of_join
from squadlens.operators.near_text import near_pairs
from squadlens.plans import market, timelines
from squadlens.plans.players import club_transfers, name_key_text
from squadlens.plans.squads import LINES_442
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.batch_values_as_of, timelines.BATCH_VALUES_AS_OF_SQL), (jobs.squad_size_timeline, timelines.SQUAD_SIZE_TIMELINE_SQL),
    (jobs.value_break_days, timelines.VALUE_BREAK_DAYS_SQL), (jobs.value_cube, market.VALUE_CUBE_SQL),
    (jobs.roster_change_feed, timelines.ROSTER_CHANGE_FEED_SQL), (jobs.nation_value_restatements, timelines.NATION_VALUE_RESTATEMENTS_SQL)],
    ids=["as_of", "squad_size", "break_days", "cube", "change_feed", "restatements"])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_late_rows_restate_past_days(spark):
    def day(n, hour=0):
        return dt.datetime(2024, 1, n, hour)

    rows = [
        (day(1), day(1, 9), 1, "A", "€1M"), (day(1), day(1, 9), 2, "B", "€2M"),
        (day(2), day(3, 9), 1, "B", "€5M"),  # arrives a day late, and the player changed nation
        (day(3), day(9, 9), 2, "B", "€7M"),  # arrives after the last day
        (day(3), None, 3, None, "n/a"), (day(4), day(4, 9), None, "C", "€9M")]
    table = spark.createDataFrame(rows, "snapshot_date timestamp_ntz, received_at timestamp_ntz, rownum long, nationality string, value string").selectExpr(
        "cast(snapshot_date as date) snapshot_date", "received_at", "rownum", "nationality", "value", "'' wage")
    got = {(r["snapshot_date"].day, r["nationality"]): (int(r["known_value"]) // 10**6, int(r["final_value"]) // 10**6, int(r["restatement"]) // 10**6)
           for r in timelines.nation_value_restatements(table).collect()}
    assert got == {(1, "A"): (1, 1, 0), (1, "B"): (2, 2, 0), (2, "A"): (1, 0, -1), (2, "B"): (2, 7, 5), (3, "B"): (7, 12, 5), (3, None): (0, 0, 0),
                   (4, "B"): (7, 12, 5), (4, None): (0, 0, 0)}


def test_as_of_join_equals_a_search_for_each_row(spark):
    draw, start = random.Random(1), dt.datetime(2024, 1, 1)
    times = [start + dt.timedelta(hours=6 * k) for k in range(60)]
    # One key has most rows.
    keys = ["hot"] * 6 + ["a", "b", None]
    rows = [(draw.choice(keys), draw.choice([*times, None]), n) for n in range(400)]
    facts = [(draw.choice(keys), draw.choice([*times[10:], None]), draw.choice([None, 1, 2, 3]), str(n % 7)) for n in range(300)]
    got = as_of_join(spark.createDataFrame(rows, "k string, t timestamp_ntz, n int"), spark.createDataFrame(facts, "k string, since timestamp_ntz, x int, y string"), "k", "t", "since")

    def last(key, time):
        known = [f for f in facts if None not in (key, time, f[0], f[1]) and f[0] == key and f[1] <= time]
        return max(known, key=lambda f: (f[1], f[2] is not None, f[2] or 0, f[3]))[1:] if known else (None, None, None)

    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == [(*r, *last(*r[:2])) for r in rows]


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_near_pairs_equal_all_comparisons(spark):
    draw = random.Random(2)
    texts = {"".join(draw.choice("abé✓𝄞 ") for _ in range(draw.randrange(8))) for _ in range(150)} | {"x" * 300, "x" * 299 + "y", "x" * 150 + "zz" + "x" * 150, "x" * 303}
    want = {(a, b, distance(a, b)) for a, b in itertools.combinations(sorted(texts, key=str.encode), 2) if abs(len(a) - len(b)) < 3 and distance(a, b) < 3}
    got = near_pairs(spark.createDataFrame([(t,) for t in [*texts, None, "ab", "ab"]], "text string"))
    assert sorted(map(tuple, got.collect())) == sorted(want | {tuple(r) for r in got.collect() if "ab" in r[:2] and "ab" not in texts})


def test_long_texts_are_listed_no_more_often_than_short_ones(spark):
    draw = random.Random(3)
    whole = "".join(draw.choice("abc ") for _ in range(5000))
    assert len(near_text.looked_up(whole)) + len(near_text.listed_under(whole)) < 500
    edited = {"".join(draw.choice("ab ") for _ in range(n)) for n in range(18, 32)}
    texts = edited | {t[1:-1] for t in edited} | {t[:9] + "z" + t[9:-3] + "yz" + t[-2:] for t in edited} | {t[:12] + "xz" + t[12:] for t in edited}
    want = {(a, b, distance(a, b)) for a, b in itertools.combinations(sorted(texts), 2) if distance(a, b) < 3}
    got = near_pairs(spark.createDataFrame([(t,) for t in [*texts, whole, whole[:99] + whole[100:] + "!"]], "text string")).collect()
    assert sorted(tuple(r) for r in got if len(r[0]) < 99) == sorted(want) and [r[2] for r in got if len(r[0]) > 99] == [2]


def test_name_typo_pairs_count_players(spark, data_root):
    folder = f"{data_root}/odd"
    players = {}
    for name, key in {tuple(r) for r in spark.read.parquet(f"{folder}/roster_snapshots.parquet").select("name", "rownum").collect()}:
        if name is not None and name_key_text(name):
            players.setdefault(name_key_text(name), set()).update([key] if key is not None else [])
    got = [tuple(r) for r in jobs.name_typo_pairs(spark, folder).collect()]
    assert len(set(got)) == len(got) and all(a.encode() < b.encode() and distance(a, b) == d for a, b, d, _, _ in got)
    assert all((len(players[a]), len(players[b])) == (m, n) for a, b, _, m, n in got)
    near = [(a, b) for a, b in itertools.combinations(sorted(players, key=str.encode), 2) if abs(len(a) - len(b)) < 3 and len(set(a) ^ set(b)) < 5 and distance(a, b) < 3]
    assert sorted(r[:2] for r in got) == sorted(near)


@pytest.mark.parametrize("in_memory", [influence.LINKS_IN_MEMORY, 0])
def test_influence_solves_its_equations(spark, data_root, monkeypatch, in_memory):
    monkeypatch.setattr(influence, "LINKS_IN_MEMORY", in_memory)
    monkeypatch.setattr(influence, "TOLERANCE", 1e-8 if in_memory else 0.1)
    if in_memory:
        folder = f"{data_root}/odd"
        rows = {r["club"]: r for r in jobs.transfer_influence(spark, folder).collect()}
        day_rows = jobs._day_rows(spark, folder, ["club"])
        moves = [(r["from_club"], r["to_club"]) for r in club_transfers(day_rows).collect() if None not in (r["from_club"], r["to_club"])]
        assert set(rows) == {r[0] for r in day_rows.select("club").distinct().collect()} - {None}
    else:
        moves = [("a", "b"), ("a", "c"), ("a", "c"), ("b", "a"), ("d", "a")]
        links = spark.createDataFrame([("a", "b", 1), ("a", "c", 2), ("b", "a", 1), ("d", "a", 1)], "src string, dst string, weight long")
        rows = {r["node"]: r for r in influence.influence(spark.createDataFrame([(x,) for x in "abcd"], "node string"), links).collect()}
    clubs = sorted(rows)
    passed = np.zeros((len(clubs), len(clubs)))
    for src, dst in moves:
        passed[clubs.index(dst), clubs.index(src)] += 1
    sent = passed.sum(axis=0)
    passed = np.where(sent > 0, passed / np.maximum(sent, 1), 1 / len(clubs))
    want = np.linalg.solve(np.eye(len(clubs)) - 0.85 * passed, np.full(len(clubs), 0.15 / len(clubs)))
    got = np.array([rows[c]["influence"] for c in clubs])
    assert np.allclose(got, want, rtol=1e-6 if in_memory else 1e-2) and abs(got.sum() - 1) < 1e-9
    if in_memory:
        assert {c: (rows[c]["moves_in"], rows[c]["moves_out"]) for c in clubs} == {c: (sum(m[1] == c for m in moves), sum(m[0] == c for m in moves)) for c in clubs}


def test_best_eleven_equals_all_elevens(spark):
    draw, rows = random.Random(3), []
    for nation in ("A", "B", "C", None):
        for _, codes in LINES_442.values():
            for _ in range(5 if nation != "C" else 1):
                rows.append((len(rows), nation, draw.choice(codes), draw.choice([60, 61, 62, 70]), f"€{draw.randrange(1, 9)}00K", None))
    rows += [(903, "A", "ST", None, "€0", None), (900, "A", "GK", 99, "€9M", None), (901, "A", "XX", 99, "€0", None), (902, "A", "ST", 99, "n/a", None)]
    day_rows = spark.createDataFrame(rows, "rownum long, nationality string, position string, overall int, value string, wage string")
    got = {r["nationality"]: r for r in market.best_eleven_on_budget(day_rows).collect()}

    cost = {r[0]: int(r[4][1:-1]) * 1000 for r in rows if r[4].endswith("00K")}
    for nation in ("A", "B"):
        own = [r for r in rows if r[1] == nation and r[3] is not None and r[0] in cost]
        lines = [itertools.combinations([r for r in own if r[2] in codes], n) for n, codes in LINES_442.values()]
        teams = [sum(team, ()) for team in itertools.product(*lines)]
        best = max(((sum(r[3] for r in t), -sum(cost[r[0]] for r in t)) for t in teams if sum(cost[r[0]] for r in t) <= 5_000_000), default=None)
        if best is None:
            assert nation not in got
            continue
        row = got[nation]
        assert (row["team_overall"], -row["team_value"]) == best and row["players"] == sorted(row["players"])
        assert sum(cost[k] for k in row["players"]) == row["team_value"] and len(set(row["players"])) == 11
    assert "A" in got or "B" in got
    assert "C" not in got and None not in got
    assert market.best_eleven_on_budget(day_rows, Decimal("0.01")).count() == 0
