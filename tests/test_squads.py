import pytest

from squadlens import jobs, schema
from squadlens.plans import ingest, squads
from squadlens.session import scratch_folder
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", [(jobs.club_best_eleven_442, squads.CLUB_BEST_ELEVEN_442_SQL),
                                     (jobs.club_value_bridge, squads.CLUB_VALUE_BRIDGE_SQL),
                                     (jobs.replacement_shortlist, squads.REPLACEMENT_SHORTLIST_SQL)],
                         ids=["best_eleven", "value_bridge", "shortlist"])
def test_matches_reference_sql(spark, data_root, folder_name, job, sql):
    folder = f"{data_root}/{folder_name}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_bridge_adds_up(spark, data_root):
    rows = jobs.club_value_bridge(spark, f"{data_root}/sf0.01").collect()
    assert rows and all(r["opening_value"] + r["transfers_in"] - r["transfers_out"] + r["arrivals"] - r["departures"] + r["revaluation"]
                        == r["closing_value"] for r in rows)


def test_refresh_finds_changed_values_only(spark):
    def rows(values, types):
        data = [tuple(v.get(c) for c in types.fieldNames()) for v in values]
        return spark.createDataFrame(data, types)

    text = schema.feed_schema(as_text=True).add("batch_id", "string")
    history = rows([{"rownum": " 1", "batch_id": "1", "name": "old", "age": "20"}, {"rownum": "1", "batch_id": "2", "name": " A ", "age": "21", "club": ""},
                    {"rownum": "2", "batch_id": "1", "name": "same"}, {"rownum": "x", "batch_id": "1"}], text)
    current = rows([{"rownum": 1, "name": "A", "age": 22}, {"rownum": 2, "name": "same"}, {"rownum": 3, "name": "new"}], schema.feed_schema())
    folder = scratch_folder(spark, "refreshed")
    assert [tuple(r) for r in ingest.refresh_landed(history, current, folder).collect()] == [(1, "age", "21", "22")]
    assert [r[0] for r in spark.read.parquet(folder).select("rownum").collect()] == [1]
