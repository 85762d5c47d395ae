from pyspark.sql import functions as F

from squadlens import jobs
from squadlens.plans import export
from tests.oracle import assert_same, duck

EXPORT_SQL = """
SELECT CAST(coalesce(overall, 0) AS INT), coalesce(position, 'Unknown'), coalesce(nationality, 'Unknown'),
       coalesce(name, 'Unknown'), coalesce(club, 'Unknown'),
       CAST({w} AS DECIMAL(20,5)), {v}, {j}, CAST(coalesce(age, 0) AS INT)
FROM roster_snapshots
"""


def test_export_schema_and_values(spark, data_root):
    from squadlens.plans.sql_money import joined, money
    folder = f"{data_root}/odd"
    out = jobs.roster_export(spark, folder)
    assert out.columns == export.EXPORT_COLUMNS
    types = dict(out.dtypes)
    assert types["Wage"] == "decimal(20,5)" and types["Value"] == "decimal(20,2)" and types["joined"] == "date"
    assert types["Overall_Rating"] == "int" and types["Age"] == "int"
    sql = EXPORT_SQL.format(w=money("coalesce(wage, '0')"), v=money("coalesce(value, '0')"), j=joined("joined"))
    assert_same(out, duck(folder), sql)


def test_daily_run_writes_every_output(spark, data_root):
    folder = f"{data_root}/sf0.001"
    summary = {r["output"]: r["rows"] for r in jobs.daily_run(spark, folder).collect()}
    assert {"landed", "validation", "formation_strength", "goalkeeper_profile", "export"} <= set(summary)
    roster = spark.read.parquet(f"{folder}/roster_snapshots.parquet")
    last = roster.agg(F.max("snapshot_date")).first()[0]
    assert summary["export"] == roster.where(F.col("snapshot_date") == last).count()
    assert summary["validation"] == roster.where(F.col("snapshot_date") == last).select("source_file").distinct().count()
