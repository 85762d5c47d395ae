import math

import numpy as np
import pytest

from squadlens import jobs, schema
from squadlens.functions.money import parse_money
from squadlens.operators.players import on_latest_day
from squadlens.plans import models, players
from tests.oracle import assert_same, duck


def _day_rows_pdf(spark, folder, columns):
    return players.day_rows_of(spark.read.parquet(f"{folder}/roster_snapshots.parquet"), columns).toPandas()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.wage_outliers, models.WAGE_OUTLIERS_SQL),
                                     (jobs.skill_correlation, models.SKILL_CORRELATION_SQL),
                                     (jobs.similar_players, players.SIMILAR_PLAYERS_SQL),
                                     (jobs.transfer_network_components, players.TRANSFER_NETWORK_COMPONENTS_SQL)],
                         ids=["wage_outliers", "skill_correlation", "similar_players", "transfer_network_components"])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(job(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_similar_players_equals_brute_force(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    pdf = _day_rows_pdf(spark, folder, players.SKILL_COLUMNS)
    pdf = pdf[pdf["snapshot_date"] == pdf["snapshot_date"].max()].dropna(subset=schema.SKILLS)
    keys = pdf["rownum"].to_numpy(np.int64)
    x = pdf[schema.SKILLS].to_numpy(np.int64)
    want = set()
    for i in range(len(keys)):
        d2 = ((x - x[i]) ** 2).sum(axis=1)
        order = sorted((int(d2[j]), int(keys[j])) for j in range(len(keys)) if j != i)[:5]
        for r, (d, kk) in enumerate(order, 1):
            want.add((int(keys[i]), kk, round(math.sqrt(d), 9), r))
    got = {(r[0], r[1], round(r[2], 9), r[3]) for r in jobs.similar_players(spark, folder).collect()}
    assert got == want


def _brute_force_neighbours(keys, x, k):
    want = set()
    for i in range(len(keys)):
        d2 = ((x - x[i]) ** 2).sum(axis=1)
        order = sorted((int(d2[j]), int(keys[j])) for j in range(len(keys)) if j != i)[:k]
        for r, (d, kk) in enumerate(order, 1):
            want.add((int(keys[i]), kk, round(math.sqrt(d), 9), r))
    return want


def test_transfer_components_equal_union_find(spark, data_root):
    folder = f"{data_root}/odd"
    pdf = _day_rows_pdf(spark, folder, players.TRANSFER_COLUMNS).sort_values(["rownum", "snapshot_date"])
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for c in pdf["club"].dropna():
        parent.setdefault(c, c)
    for _, g in pdf.groupby("rownum"):
        clubs = g["club"].tolist()
        for a, b in zip(clubs, clubs[1:]):
            if a is not None and b is not None and a == a and b == b and a != b:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb, key=lambda s: s.encode())] = min(ra, rb, key=lambda s: s.encode())
    comps = {}
    for c in parent:
        comps.setdefault(find(c), []).append(c)
    want = {}
    for members in comps.values():
        smallest = min(members, key=lambda s: s.encode())
        for m in members:
            want[m] = (smallest, len(members))
    got = {r["club"]: (r["component"], r["component_size"]) for r in jobs.transfer_network_components(spark, folder).collect()}
    assert got == want


def test_value_model_matches_numpy(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = jobs.value_model_fit(spark, folder).first()
    roster = spark.read.parquet(f"{folder}/roster_snapshots.parquet")
    rows = models.value_training_rows(players.day_rows_of(on_latest_day(roster), models.VALUE_MODEL_COLUMNS)).select("value_millions", *models.FEATURES).toPandas()
    X = np.column_stack([np.ones(len(rows))] + [rows[f].to_numpy(float) for f in models.FEATURES])
    y = rows["value_millions"].to_numpy(float)
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    r2 = 1 - ((y - X @ coef) ** 2).sum() / ((y - y.mean()) ** 2).sum()
    assert got["rows"] == len(rows)
    assert np.allclose([got["intercept"], got["b_overall"], got["b_potential"], got["b_age"]], coef, rtol=1e-6, atol=1e-6)
    assert math.isclose(got["r2"], r2, rel_tol=1e-6)
    under = jobs.undervalued_players(spark, folder).orderBy("rank").collect()
    resid = y - X @ coef
    assert len(under) == 20
    assert np.allclose([u["residual"] for u in under], np.sort(resid)[:20], atol=1e-6)


def test_constant_skill_has_no_correlation(spark):
    rows = spark.createDataFrame([(i, *[50 if s == "vision" else (i * 7 + k * i * i) % 90 for k, s in enumerate(schema.SKILLS)]) for i in range(9)],
                                 ["rownum", *schema.SKILLS])
    found = {(r["skill_a"], r["skill_b"]): r for r in models.skill_correlation(rows).collect()}
    assert found["crossing", "vision"]["correlation"] is None and found["crossing", "vision"]["pairs"] == 9
    assert found["crossing", "finishing"]["correlation"] is not None


def test_approx_players_by_nation_within_error(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r[0]: r[1] for r in jobs.approx_players_by_nation(spark, folder).collect()}
    con = duck(folder)
    want = dict(con.execute("SELECT nationality, count(DISTINCT rownum) FROM roster_snapshots GROUP BY 1").fetchall())
    assert set(got) == set(want)
    for k, v in want.items():
        if v <= 100:
            assert got[k] == v
        else:
            assert abs(got[k] - v) <= 0.05 * v


def test_approx_wage_quantiles_rank_error(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r["position"]: r for r in jobs.approx_wage_quantiles(spark, folder).collect()}
    roster = spark.read.parquet(f"{folder}/roster_snapshots.parquet")
    w = roster.select("position", parse_money("wage").alias("w")).where("w IS NOT NULL").toPandas()
    for pos, g in w.groupby("position", dropna=False):
        key = None if pos != pos else pos
        vals = sorted(g["w"])
        n = len(vals)
        row = got[key]
        assert row["rows"] == n
        for q, col in [(0.5, "wage_p50"), (0.9, "wage_p90"), (0.99, "wage_p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_approx_frequent_nations_thresholds(spark, data_root):
    folder = f"{data_root}/odd"
    got = {r[0]: r[1] for r in jobs.approx_frequent_nations(spark, folder).collect()}
    con = duck(folder)
    counts = dict(con.execute("SELECT nationality, count(*) FROM roster_snapshots GROUP BY 1").fetchall())
    n = sum(counts.values())
    for k, c in counts.items():
        if c >= 0.05 * n:
            assert k in got and abs(got[k] - c) <= 0.01 * n
        if c < 0.04 * n:
            assert k not in got


def test_skill_clusters_cover_every_complete_player(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = jobs.skill_clusters(spark, folder)
    pdf = _day_rows_pdf(spark, folder, models.PROFILE_COLUMNS)
    pdf = pdf[pdf["snapshot_date"] == pdf["snapshot_date"].max()].dropna(subset=schema.SKILLS)
    rows = out.toPandas()
    assert sorted(rows["rownum"]) == sorted(pdf["rownum"])
    assert (rows.groupby("cluster").size() == rows.groupby("cluster")["cluster_size"].first()).all()


def test_position_classifier_beats_majority_guess(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = {r["position"]: r for r in jobs.position_classifier(spark, folder).collect()}
    overall = out["ALL"]
    assert overall["rows"] > 0
    assert overall["accuracy"] > overall["baseline_accuracy"]
