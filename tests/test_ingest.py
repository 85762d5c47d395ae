import csv
import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from squadlens import jobs, schema
from squadlens.plans import ingest
from squadlens.session import scratch_folder
from squadlens.sources import csv_lines, history
from tests.oracle import assert_same, duck

CASES = [
    (jobs.incremental_ingest, ingest.INCREMENTAL_INGEST_SQL),
    (jobs.ingest_backfill_all_days, ingest.INGEST_BACKFILL_ALL_DAYS_SQL),
    (jobs.ingest_resume_after_stop, ingest.INGEST_RESUME_AFTER_STOP_SQL),
    (jobs.history_consolidate, ingest.HISTORY_CONSOLIDATE_SQL),
    (jobs.batch_audit, ingest.BATCH_AUDIT_SQL),
    (jobs.history_scan, ingest.HISTORY_SCAN_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(job(spark, folder), duck(folder), sql)


def _tables(spark, folder):
    r = spark.read.parquet(f"{folder}/roster_snapshots.parquet")
    h = spark.read.parquet(f"{folder}/roster_history.parquet")
    return r, h


def test_rerun_lands_nothing_and_batch_is_not_overwritten(spark, data_root):
    roster, hist = _tables(spark, f"{data_root}/odd")
    root = scratch_folder(spark, "history")
    first = ingest.ingest_day(roster, hist, root, f"{root}_q")
    assert first.count() > 0
    landed = history.read_history(spark, root)
    assert landed.count() == first.count()
    again = ingest.ingest_day(roster, hist.unionByName(landed), root, f"{root}_q")
    assert again.count() == 0
    with pytest.raises(Exception):
        history.write_batch(first, root, first.first()["batch_id"])
    quarantined = spark.read.parquet(f"{root}_q")
    last = roster.agg(F.max("snapshot_date")).first()[0]
    assert quarantined.count() == 2 * roster.where((F.col("snapshot_date") == last) & F.col("rownum").isNull()).count()


def test_backfill_equals_day_by_day_and_reruns_empty(spark, data_root):
    roster, hist = _tables(spark, f"{data_root}/sf0.001")
    root = scratch_folder(spark, "history")
    once = ingest.backfill(roster, hist, root, f"{root}_q")
    days = sorted(r[0] for r in roster.select("snapshot_date").distinct().collect())
    step_root = scratch_folder(spark, "history")
    known = hist
    stepwise = []
    for d in days:
        out = ingest.ingest_day(roster, known, step_root, f"{step_root}_q", day=d)
        stepwise += out.collect()
        known = hist.unionByName(history.read_history(spark, step_root))
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(once.collect(), key=key) == sorted(stepwise, key=key)
    assert history.landed_batch_ids(spark, root) == history.landed_batch_ids(spark, step_root)
    rerun = ingest.backfill(roster, hist.unionByName(history.read_history(spark, root)), scratch_folder(spark, "h"), f"{root}_q2")
    assert rerun.count() == 0


def test_resume_twice_lands_nothing(spark, data_root):
    folder = f"{data_root}/sf0.001"
    roster, hist = _tables(spark, folder)
    log = spark.read.parquet(f"{folder}/batch_log.parquet")
    root = scratch_folder(spark, "history")
    assert ingest.resume_after_stop(roster, hist, log, root, f"{root}_q").count() > 0
    assert ingest.resume_after_stop(roster, hist, log, root, f"{root}_q").count() == 0


def test_stop_before_the_log_loses_and_repeats_nothing(spark, data_root, monkeypatch):
    roster, hist = _tables(spark, f"{data_root}/sf0.001")
    root = scratch_folder(spark, "history")
    with monkeypatch.context() as stopped:
        stopped.setattr(history, "LOG", "_missing/\0")  # the log can't be written, as if the run had stopped there
        with pytest.raises(Exception):
            ingest.ingest_day(roster, hist, root, f"{root}_q")
    assert history.landed_keys(spark, root).count() == 0
    landed = ingest.ingest_day(roster, hist, root, f"{root}_q")
    want = ingest.ingest_day(roster, hist, scratch_folder(spark, "history"), f"{root}_q")
    assert landed.count() == want.count() > 0
    assert ingest.ingest_day(roster, hist, root, f"{root}_q").count() == 0
    assert history.read_history(spark, root).count() == landed.count()


def test_sink_refuses_any_existing_folder(spark, data_root, monkeypatch):
    roster = _tables(spark, f"{data_root}/sf0.001")[0].limit(5)
    root = scratch_folder(spark, "batches")
    with monkeypatch.context() as stopped:
        stopped.setattr(history, "LOG", "_missing/\0")  # a run that stops before its log
        with pytest.raises(Exception):
            history.write_batch(roster, root, "20190101000000")
    before = sorted(map(tuple, history.read_history(spark, root).collect()), key=str)
    with pytest.raises(FileExistsError):
        history.write_batch(roster, root, "20190101000000")
    assert len(before) == 5 and sorted(map(tuple, history.read_history(spark, root).collect()), key=str) == before


def test_files_follow_rows_not_tasks(spark, data_root, monkeypatch):
    hist = _tables(spark, f"{data_root}/sf0.001")[1]
    root = scratch_folder(spark, "history")
    monkeypatch.setattr(history, "ROWS_PER_FILE", 500)
    history.write_batches(hist.repartition(16), root)
    sizes = [r["count"] for r in hist.groupBy("batch_id").count().collect()]
    read = history.read_history(spark, root)
    assert read.count() == sum(sizes) and len(read.inputFiles()) <= 2 * sum(-(-n // 500) for n in sizes)


def test_batch_csv_sink_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    got = jobs.batch_csv_sink(spark, folder)
    roster = spark.read.parquet(f"{folder}/roster_snapshots.parquet")
    last = roster.agg(F.max("snapshot_date")).first()[0]
    want = history.as_feed_text(roster.where(F.col("snapshot_date") == last)).select(
        *[F.when(F.col(c) != "", F.col(c)).alias(c) for c in schema.FEED_COLUMNS])
    stamp = last.strftime("%Y%m%d") + "000000"
    assert {r["batch_id"] for r in got.select("batch_id").distinct().collect()} == {stamp}
    key = lambda r: tuple((x is None, str(x)) for x in r)
    assert sorted(got.drop("batch_id").collect(), key=key) == sorted(want.collect(), key=key)


def test_write_batch_keeps_quotes_commas_breaks_and_blanks(spark):
    # made-up names for the test: quotes, commas, a line break, edge blanks and accents
    names = ['Fábio "Dun" Rødić', "a, b", "line\nbreak", "  edge  ", None, ""]
    rows = [tuple([i, i] + [n] + [None] * (len(schema.FEED_COLUMNS) - 3)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, schema.feed_schema())
    root = scratch_folder(spark, "batches")
    history.write_batch(df, root, "20190101000000")
    back = {r["rownum"]: r["name"] for r in history.read_history(spark, root).collect()}
    assert back == {str(i): (n if n else None) for i, n in enumerate(names)}


def _python_parse(lines_pdf):
    """Brute-force reference: Python's csv module on each file's lines."""
    out, bad = {}, set()
    for f, g in lines_pdf.groupby("source_file"):
        g = g.sort_values("line_no")
        header_line = g.iloc[0]["line"].lstrip("﻿")
        header = next(csv.reader([header_line]))
        names = []
        for h in header:
            h = h.strip()
            h = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", h)
            h = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", h)
            h = re.sub(r"[\s_]+", "_", h).lower()
            names.append(h or "rownum")
        for _, r in g.iloc[1:].iterrows():
            if r["line"] == "":
                continue
            fields = next(csv.reader([r["line"]]))
            if len(fields) != len(names):
                bad.add((f, r["line_no"]))
                continue
            rec = dict(zip(names, [x if x != "" else None for x in fields]))
            out[(f, r["line_no"])] = rec
    return out, bad


def test_csv_parse_matches_python_csv(spark, data_root):
    folder = f"{data_root}/odd"
    lines = spark.read.parquet(f"{folder}/snapshot_lines.parquet")
    want, want_bad = _python_parse(lines.toPandas())
    good, bad = csv_lines.parse_lines(lines)
    assert {(r[0], r[1]) for r in bad.select("source_file", "line_no").collect()} == want_bad
    got = {(r["source_file"], r["line_no"]): r for r in good.collect()}
    assert set(got) == set(want)
    for k, rec in want.items():
        row = got[k]
        for c in schema.FEED_COLUMNS:
            v = rec.get(c)
            if c in schema.INTEGER_FEED_COLUMNS:
                v = int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) else None
            assert row[c] == v, (k, c, row[c], v)


def test_csv_scan_strings_keeps_every_line(spark, data_root):
    folder = f"{data_root}/odd"
    lines = spark.read.parquet(f"{folder}/snapshot_lines.parquet")
    text = csv_lines.scan_strings(lines)
    assert text.count() == lines.where("line_no > 1 AND line <> ''").count()
    inferred = csv_lines.infer_types(text)
    types = dict(inferred.dtypes)
    assert types["name"] == "string" and types["id"] in ("int", "bigint")


def test_key_index_matches_landed_history(spark, data_root):
    roster, hist = _tables(spark, f"{data_root}/sf0.001")
    root = scratch_folder(spark, "history")
    ingest.backfill(roster, hist, root, f"{root}_q")
    from_text = history.history_keys(history.read_history(spark, root))
    from_index = history.landed_keys(spark, root)
    assert sorted(from_text.collect()) == sorted(from_index.collect())
    assert set(history.read_history(spark, root).columns) == {"batch_id", *schema.FEED_COLUMNS}
    keys = history.history_keys(hist).unionByName(from_index)
    again = ingest.ingest_day(roster, hist, scratch_folder(spark, "h"), f"{root}_q3", known_keys=keys)
    assert again.count() == 0


def test_long_quoted_fields_parse(spark):
    # made-up lines for the test
    name = 'a,"" ' * 20_000
    lines = spark.createDataFrame([("f.csv", 1, ",Name,Age"), ("f.csv", 2, f'7,"{name}",30')], "source_file string, line_no long, line string")
    good, bad = csv_lines.parse_lines(lines)
    row = good.first()
    assert (row["rownum"], row["name"], row["age"]) == (7, name.replace('""', '"'), 30) and bad.isEmpty()


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_landed_roster_is_typed(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    assert_same(jobs.landed_roster_typed(spark, folder), duck(folder), ingest.LANDED_ROSTER_TYPED_SQL)


def test_unreadable_landed_text_is_set_aside(spark):
    text = schema.feed_schema(as_text=True).add("batch_id", "string")
    # made-up rows with unreadable text
    values = [{"rownum": " 7 ", "age": " 21 ", "value": "lots", "joined": "Feb 30, 2018", "overall": "99999999999", "batch_id": "2"},
              {"rownum": "7", "age": "x", "batch_id": "1"}, {"rownum": "none", "age": "x", "batch_id": "3"}]
    folder = scratch_folder(spark, "unreadable")
    rows = ingest.type_landed(spark.createDataFrame([tuple(v.get(c) for c in text.fieldNames()) for v in values], text), folder).collect()
    assert [(r["batch_id"], r["rownum"], r["age"], r["value"], r["joined"], r["overall"]) for r in rows] == [("2", 7, 21, None, None, None)]
    assert {tuple(r) for r in spark.read.parquet(folder).collect()} == {(7, "value", "lots"), (7, "joined", "Feb 30, 2018"), (7, "overall", "99999999999")}


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_reconciliation_equals_counted_records(spark, data_root, folder_name):
    folder = f"{data_root}/{folder_name}"
    lines = spark.read.parquet(f"{folder}/snapshot_lines.parquet")
    files = {r[0] for r in lines.select("source_file").distinct().collect()}

    def records(df):
        return Counter(tuple(None if v == "" else v for v in r) for r in df.select("source_file", *schema.FEED_COLUMNS).collect() if r[0] in files)

    in_file, in_table = records(csv_lines.parse_lines(lines)[0]), records(spark.read.parquet(f"{folder}/roster_snapshots.parquet"))
    want = {(*r, in_file[r], in_table[r]) for r in in_file | in_table if in_file[r] != in_table[r]}
    got = [tuple(r) for r in jobs.delivery_reconciliation(spark, folder).collect()]
    assert len(got) == len(want) and set(got) == want


def _plan_without_size_rules(spark, make):
    """The plan of a table when Spark sends only what the code asks it to send to all tasks."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        return make()._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def _delivered(spark, keys):
    """Rows of players on days in January 2024, with all other columns null."""
    rows = [{"rownum": key, "source_file": "a.csv", "snapshot_date": dt.date(2024, 1, day), "received_at": dt.datetime(2024, 1, day, 9)} for key, day in keys]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.ROSTER_COLUMNS) for r in rows], schema.roster_schema())


def test_rows_that_do_not_land_are_not_moved(spark):
    rows, known = _delivered(spark, [(1, 1), (1, 2), (2, 2), (2, 2), (2, 3), (3, 1), (None, 1)]), spark.createDataFrame([(3,)], "rownum long")
    plan = _plan_without_size_rules(spark, lambda: ingest.first_landing_rows(rows, known))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    landing = ingest.first_landing_rows(rows, known).select("rownum", F.dayofmonth("snapshot_date")).collect()
    assert sorted(map(tuple, landing)) == [(1, 1), (2, 2), (2, 2)]


def test_rows_of_files_without_lines_are_not_moved(spark):
    rows = _delivered(spark, [(1, 1)])
    lines = spark.createDataFrame([("a.csv", 1, ",Name"), ("a.csv", 2, "1,")], "source_file string, line_no long, line string")
    assert ingest.reconcile_delivery(lines, rows).isEmpty()
    assert "SortMergeJoin" not in _plan_without_size_rules(spark, lambda: ingest.reconcile_delivery(lines, rows))
