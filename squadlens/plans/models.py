"""Statistical jobs on player rows: a market value model, wage outliers, skill
correlations, playing-style clusters and a position classifier.

Fitting reduces the data to small sufficient statistics in one Spark
aggregation (sums of products for least squares, moments for correlation);
only those few numbers reach the driver. Clustering and classification use
Spark ML, which trains on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from squadlens import schema
from squadlens.functions.money import parse_money
from squadlens.operators.players import aggregate_on_rows
from squadlens.plans.players import SKILL_COLUMNS, day_rows_sql
from squadlens.plans.sql_money import money

DAY = "snapshot_date"
KEY = "rownum"
FEATURES = ["overall", "potential", "age"]

# Day-row columns each job reads (besides rownum, snapshot_date, received_at and wage).
VALUE_MODEL_COLUMNS = ["name", "club", "value", *FEATURES]
OUTLIER_COLUMNS = ["position"]
PROFILE_COLUMNS = ["position", *SKILL_COLUMNS]


# ------------------------------------------------------------ value model

def value_training_rows(day_rows: DataFrame) -> DataFrame:
    """The latest day's players with a parsed value and all three features."""
    rows = day_rows.withColumn("value_millions", parse_money("value").cast("double") / 1_000_000)
    cond = F.col("value_millions").isNotNull()
    for f in FEATURES:
        cond = cond & F.col(f).isNotNull()
    return rows.where(cond)


def fit_least_squares(rows: DataFrame, features: list[str], target: str) -> dict:
    """Ordinary least squares with an intercept, from one aggregation of cross products."""
    xs = [F.lit(1.0)] + [F.col(f).cast("double") for f in features]
    y = F.col(target)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(y).alias("sy"), F.sum(y * y).alias("syy")]
    p = len(xs)
    for i in range(p):
        aggs.append(F.sum(xs[i] * y).alias(f"xy{i}"))
        for j in range(i, p):
            aggs.append(F.sum(xs[i] * xs[j]).alias(f"xx{i}_{j}"))
    s = rows.agg(*aggs).first().asDict()
    n = s["n"]
    if not n:
        return {"coef": [None] * p, "rows": 0}
    xtx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xtx[i, j] = xtx[j, i] = s[f"xx{i}_{j}"]
    xty = np.array([s[f"xy{i}"] for i in range(p)])
    coef, *_ = np.linalg.lstsq(xtx, xty, rcond=None)
    return {"coef": [float(c) for c in coef], "rows": n, "mean_y": s["sy"] / n}


def _prediction(coef: list[float], features: list[str]) -> F.Column:
    pred = F.lit(coef[0])
    for c, f in zip(coef[1:], features):
        pred = pred + F.lit(c) * F.col(f).cast("double")
    return pred


def value_model_fit(day_rows: DataFrame) -> DataFrame:
    """Coefficients of value (millions) ~ overall + potential + age on the latest day, with R²."""
    rows = value_training_rows(day_rows)
    fit = fit_least_squares(rows, FEATURES, "value_millions")
    spark = rows.sparkSession
    out_schema = "intercept double, b_overall double, b_potential double, b_age double, rows bigint, r2 double"
    if not fit["rows"]:
        return spark.createDataFrame([(None, None, None, None, 0, None)], out_schema)
    resid = F.col("value_millions") - _prediction(fit["coef"], FEATURES)
    dev = F.col("value_millions") - F.lit(fit["mean_y"])
    sums = rows.agg(F.sum(resid * resid).alias("rss"), F.sum(dev * dev).alias("tss")).first()
    r2 = None if not sums["tss"] else 1.0 - sums["rss"] / sums["tss"]
    return spark.createDataFrame([(*fit["coef"], fit["rows"], r2)], out_schema)


def undervalued_players(day_rows: DataFrame, k: int = 20) -> DataFrame:
    """The latest day's players valued furthest below the value model's prediction."""
    rows = value_training_rows(day_rows)
    fit = fit_least_squares(rows, FEATURES, "value_millions")
    if not fit["rows"]:
        none = F.lit(None).cast("double")
        return rows.select(KEY, "name", "club", "value_millions", none.alias("predicted"), none.alias("residual"),
                           F.lit(None).cast("int").alias("rank")).limit(0)
    scored = rows.withColumn("predicted", _prediction(fit["coef"], FEATURES)).withColumn(
        "residual", F.col("value_millions") - F.col("predicted")
    )
    top = scored.orderBy(F.col("residual").asc(), F.col(KEY).asc()).limit(k)
    w = F.row_number().over(Window.orderBy("residual", KEY))
    return top.select(KEY, "name", "club", "value_millions", "predicted", "residual", w.cast("int").alias("rank"))


# ------------------------------------------------------------ wage outliers

def wage_outliers(day_rows: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Per day and position, players whose wage z-score exceeds the threshold."""
    rows = day_rows.select(DAY, KEY, "position", parse_money("wage").alias("wage_amount")).where(
        F.col("wage_amount").isNotNull()
    )
    stats = aggregate_on_rows(
        rows, [DAY, "position"],
        [F.avg(F.col("wage_amount").cast("double")).alias("position_mean"),
         F.stddev_pop(F.col("wage_amount").cast("double")).alias("_sd")],
    )
    z = (F.col("wage_amount").cast("double") - F.col("position_mean")) / F.col("_sd")
    return (
        stats.where(F.col("_sd") > 0)
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select(DAY, KEY, "position", "wage_amount", "position_mean", "z")
    )


WAGE_OUTLIERS_SQL = f"""
WITH r AS (SELECT snapshot_date, rownum, position, {money('wage')} AS wage_amount FROM ({day_rows_sql(OUTLIER_COLUMNS)})),
s AS (SELECT *, avg(CAST(wage_amount AS DOUBLE)) OVER w AS position_mean, stddev_pop(CAST(wage_amount AS DOUBLE)) OVER w AS sd
      FROM r WHERE wage_amount IS NOT NULL WINDOW w AS (PARTITION BY snapshot_date, position))
SELECT snapshot_date, rownum, position, wage_amount, position_mean, (CAST(wage_amount AS DOUBLE) - position_mean) / sd AS z
FROM s WHERE sd > 0 AND abs((CAST(wage_amount AS DOUBLE) - position_mean) / sd) > 3
"""


# --------------------------------------------------------- skill correlation

def skill_pairs(skills: list[str] = schema.SKILLS) -> list[tuple[str, str]]:
    return [(a, b) for i, a in enumerate(skills) for b in skills[i + 1:]]


def skill_correlation(day_rows: DataFrame) -> DataFrame:
    """Pearson correlation of every pair of skills over one day's players.

    Each pair skips players missing either skill; a constant skill gives null.
    """
    skills = F.array(*[F.col(s).cast("double") for s in schema.SKILLS])
    last = len(schema.SKILLS) - 1
    first = day_rows.select(skills.alias("_all")).select("_all", F.explode(F.sequence(F.lit(0), F.lit(last - 1))).alias("_a"))
    both = first.select("_all", "_a", F.explode(F.sequence(F.col("_a") + 1, F.lit(last))).alias("_b")).select(
        "_a", "_b", F.get("_all", F.col("_a")).alias("_x"), F.get("_all", F.col("_b")).alias("_y"))
    present = F.col("_x").isNotNull() & F.col("_y").isNotNull()
    x, y = F.when(present, F.col("_x")), F.when(present, F.col("_y"))
    correlation = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    found = both.groupBy("_a", "_b").agg(F.count(x).alias("pairs"), correlation.alias("correlation"))
    names = F.array(*[F.lit(s) for s in schema.SKILLS])
    return found.select(F.get(names, F.col("_a")).alias("skill_a"), F.get(names, F.col("_b")).alias("skill_b"), "pairs", "correlation")


SKILL_CORRELATION_SQL = "WITH d AS (SELECT * FROM (" + day_rows_sql(SKILL_COLUMNS) + ") WHERE snapshot_date = (SELECT max(snapshot_date) FROM roster_snapshots))\n" + \
    "\nUNION ALL\n".join(
        f"SELECT '{a}' AS skill_a, '{b}' AS skill_b, count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END) AS pairs, "
        f"CASE WHEN count(CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN 1 END) >= 2 AND NOT isnan(corr({a}, {b})) THEN corr({a}, {b}) END AS correlation FROM d"
        for a, b in skill_pairs()
    )


# --------------------------------------------------------------- clustering

def complete_skill_rows(day_rows: DataFrame) -> DataFrame:
    """The latest day's players with all 34 skills present, with a skills vector."""
    rows = day_rows.dropna(subset=list(schema.SKILLS))
    return VectorAssembler(inputCols=schema.SKILLS, outputCol="features").transform(rows)


def skill_clusters(day_rows: DataFrame, k: int = 8, seed: int = 7) -> DataFrame:
    """Playing-style clusters of the latest day's players (k-means on the 34 skills).

    Returns each player's cluster, the cluster's size and the player's distance
    to its centre. Without players there are no rows.
    """
    rows = complete_skill_rows(day_rows)
    if rows.isEmpty():
        return rows.select(KEY, DAY, "position", *[F.lit(None).cast(kind).alias(c) for c, kind in (("cluster", "int"), ("distance", "double"), ("cluster_size", "long"))])
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=40).fit(rows)
    centres = model.clusterCenters()
    spark = rows.sparkSession
    centre_rows = [(i, [float(x) for x in c]) for i, c in enumerate(centres)]
    centre_df = F.broadcast(spark.createDataFrame(centre_rows, "cluster int, centre array<double>"))
    assigned = model.transform(rows).select(KEY, DAY, "position", F.col("cluster").cast("int"), *schema.SKILLS)
    assigned = assigned.join(centre_df, "cluster", "inner")
    sq = F.aggregate(
        F.zip_with(F.array(*[F.col(s).cast("double") for s in schema.SKILLS]), F.col("centre"), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x,
    )
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("cluster_size"))
    return assigned.join(sizes, "cluster").select(KEY, DAY, "position", "cluster", F.sqrt(sq).alias("distance"), "cluster_size")


# ------------------------------------------------------ position classifier

def position_classifier(day_rows: DataFrame, test_share: float = 0.3, seed: int = 11) -> DataFrame:
    """Predict the position code from the 34 skills; report accuracy on held-out players.

    Players are split by a hash of rownum, so no player is in both the
    training and the held-out set. Missing skills count as 0. Output: one row
    per held-out position plus an `ALL` row, with rows and accuracy, beside the
    accuracy of always guessing the most common training position. Without players to
    learn from there are no rows.
    """
    rows = day_rows.where(F.col("position").isNotNull())
    rows = rows.select(KEY, "position", *[F.coalesce(F.col(s), F.lit(0)).alias(s) for s in schema.SKILLS])
    bucket = F.abs(F.xxhash64(F.col(KEY), F.lit(seed))) % 1000
    rows = rows.withColumn("_test", bucket < int(test_share * 1000))
    if rows.where(~F.col("_test")).isEmpty():
        return rows.limit(0).select("position", *[F.lit(None).cast(kind).alias(c) for c, kind in (("rows", "long"), ("accuracy", "double"), ("baseline_accuracy", "double"))])
    rows = VectorAssembler(inputCols=schema.SKILLS, outputCol="features").transform(rows)
    indexer = StringIndexer(inputCol="position", outputCol="label", handleInvalid="keep").fit(rows.where(~F.col("_test")))
    rows = indexer.transform(rows)
    train, test = rows.where(~F.col("_test")), rows.where(F.col("_test"))
    model = LogisticRegression(maxIter=100, regParam=0.001, family="multinomial").fit(train)
    scored = model.transform(test).withColumn("_hit", (F.col("prediction") == F.col("label")).cast("int"))
    majority = float(0.0)
    base = F.avg((F.col("label") == F.lit(majority)).cast("double"))
    per = scored.groupBy("position").agg(F.count(F.lit(1)).alias("rows"), F.avg("_hit").alias("accuracy"),
                                         base.alias("baseline_accuracy"))
    overall = scored.agg(F.lit("ALL").alias("position"), F.count(F.lit(1)).alias("rows"), F.avg("_hit").alias("accuracy"),
                         base.alias("baseline_accuracy"))
    return per.unionByName(overall)

