"""The landed history: one CSV folder per ingest batch under a single root.

Layout: `<root>/batch_id=<stamp>/attempt=<id>/part-*.csv`, each file with a header
of the 51 feed columns in the feed's order, every value written as text. The
`batch_id=` folder names make the stamp a partition column, so a reader that
filters on batch_id lists only the matching folders.

A batch is complete once the root's log names its attempt. The log is written last,
after the rows and their key index, so a run that stopped part-way leaves an attempt
that can be made again. Readers take one attempt of each batch: the complete one, else
the latest.

CSV cannot tell an empty string from a missing value: both are read back as
null. A root has a single writer; plain files offer no transactions.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlens import schema

BATCH = "batch_id"

# Options shared by the writer and the reader: doubled quotes inside quoted
# fields, and edge blanks kept as they are.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return fs.exists(p)


def batch_path(root: str, batch_id: str) -> str:
    return f"{root.rstrip('/')}/{BATCH}={batch_id}"


def landed_batch_ids(spark: SparkSession, root: str) -> list[str]:
    """Stamps of the batch folders under a root (a directory listing, no data read)."""
    p, fs = _jvm_path(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith(f"{BATCH}="):
            out.append(name.split("=", 1)[1])
    return sorted(out)


def as_feed_text(df: DataFrame) -> DataFrame:
    """The 51 feed columns in feed order, every value as text (integers in plain decimal)."""
    return df.select(*[F.col(c).cast("string").alias(c) for c in schema.FEED_COLUMNS])


KEYS = "_keys"
LOG = "_log"
ATTEMPT = "attempt"
ROWS_PER_FILE = 1_000_000


def _key_column() -> F.Column:
    return F.trim(F.col("rownum").cast("string")).try_cast(T.LongType()).alias("rownum")


def completed_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """Attempt and stamp of the root's complete batches (one small log row each)."""
    path = f"{root.rstrip('/')}/{LOG}"
    if not path_exists(spark, path):
        return {}
    return {r[ATTEMPT]: r[BATCH] for r in spark.read.schema(f"{BATCH} string, {ATTEMPT} string").parquet(path).collect()}


def write_batch(df: DataFrame, root: str, batch_id: str) -> str:
    """Write rows as the folder of batch `batch_id`; fails if that folder exists, complete or not."""
    path = batch_path(root, batch_id)
    if path_exists(df.sparkSession, path):
        raise FileExistsError(f"batch folder exists: {path}")
    write_batches(df.withColumn(BATCH, F.lit(batch_id)), root)
    return path


def write_batches(df: DataFrame, root: str) -> list[str]:
    """Write rows carrying a `batch_id` column as one folder per batch, in one job.

    The batches' distinct keys go to `<root>/_keys` (Parquet), a compact index that later
    ingests read instead of the text. Spark skips folders starting with `_` when it reads
    the root as CSV. Refuses to write if any of the batches is complete already.
    """
    # Attempts are named after their time, so the greatest name is the latest.
    spark, root, attempt = df.sparkSession, root.rstrip("/"), f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    sizes = dict(map(tuple, df.groupBy(BATCH).count().collect()))
    wanted = sorted(sizes)
    if clash := sorted(set(wanted) & set(completed_attempts(spark, root).values())):
        raise FileExistsError(f"batches already landed under {root}: {clash[:5]}")
    if not wanted:
        return []
    labels = [F.col(BATCH), F.lit(attempt).alias(ATTEMPT)]
    # Rows of a batch come together in as many parts as it fills files, not in one file for each task.
    parts = F.create_map(*[F.lit(x) for b, n in sizes.items() for x in (b, -(-n // ROWS_PER_FILE))])[F.col(BATCH)]
    text = df.select(*[F.col(c).cast("string").alias(c) for c in schema.FEED_COLUMNS], *labels)
    text.repartition(BATCH, F.pmod(F.xxhash64(*schema.FEED_COLUMNS), parts)).write.mode("append").partitionBy(
        BATCH, ATTEMPT).options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(root)
    df.select(_key_column(), *labels).where(F.col("rownum").isNotNull()).distinct().write.mode("append").partitionBy(
        BATCH, ATTEMPT).parquet(f"{root}/{KEYS}")
    spark.createDataFrame([(b, attempt) for b in wanted], f"{BATCH} string, {ATTEMPT} string").coalesce(1).write.mode(
        "append").parquet(f"{root}/{LOG}")
    return [batch_path(root, b) for b in wanted]


def _attempts_to_read(spark: SparkSession, root: str) -> list[str]:
    """One attempt for each batch folder: the complete one, else the latest (folder listings, no data read)."""
    done, out = set(completed_attempts(spark, root)), []
    for batch in landed_batch_ids(spark, root):
        p, fs = _jvm_path(spark, batch_path(root, batch))
        found = [st.getPath().getName().split("=", 1)[1] for st in fs.listStatus(p) if st.getPath().getName().startswith(f"{ATTEMPT}=")]
        out += sorted(found, key=lambda attempt: (attempt in done, attempt))[-1:]
    return out


def history_text_schema() -> T.StructType:
    return T.StructType(schema.feed_schema(as_text=True).fields + [T.StructField(c, T.StringType(), True) for c in (BATCH, ATTEMPT)])


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """Every batch under a root, complete or not, as one text table: batch_id, then the 51 feed columns.

    A batch that was written again after a stop counts once. A missing root is an empty history. The header of each file is checked
    against the feed's column names (a file in another order fails rather than
    binding columns by position). Quoted fields may span lines.
    """
    cols = [BATCH] + schema.FEED_COLUMNS
    if not landed_batch_ids(spark, root):
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType(), True) for c in cols]))
    df = (
        spark.read.schema(history_text_schema())
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("enforceSchema", "false")
        .csv(root)
    )
    return df.where(F.col(ATTEMPT).isin(_attempts_to_read(spark, root))).select(*cols)


def history_keys(history: DataFrame) -> DataFrame:
    """Distinct landed keys: rownum text trimmed and read as a 64-bit integer."""
    k = F.trim(F.col("rownum")).try_cast(T.LongType())
    return history.select(k.alias("rownum")).where(F.col("rownum").isNotNull()).distinct()


def landed_keys(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys of every complete batch under a root, from its key index."""
    done = completed_attempts(spark, root)
    path = f"{root.rstrip('/')}/{KEYS}"
    if not done or not path_exists(spark, path):
        return spark.createDataFrame([], "rownum bigint")
    keys = spark.read.schema(f"rownum bigint, {BATCH} string, {ATTEMPT} string").parquet(path)
    return keys.where(F.col(ATTEMPT).isin(list(done))).select("rownum").distinct()
