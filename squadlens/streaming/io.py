"""Stream sources and idempotent per-batch sinks."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlens import schema
from squadlens.sources.history import path_exists

LINES_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])


def roster_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Roster rows from Parquet files arriving in `folder`, a few files per micro-batch."""
    return (
        spark.readStream.schema(schema.roster_schema()).option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)
    )


def lines_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw CSV lines (source_file, line_no, line) from Parquet files arriving in `folder`."""
    return (
        spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(folder)
    )


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:010d}"


def write_for_batch(df: DataFrame, root: str, batch_id: int, *parts: str) -> None:
    """Write a micro-batch's output into a fresh attempt folder of its batch, with a folder for each value of `parts`.

    A batch replayed after a failure writes another attempt with the same rows;
    readers take one committed attempt per batch, so nothing is ever deleted
    or counted twice.
    """
    df.write.mode("errorifexists").partitionBy(*parts).parquet(f"{batch_path(root, batch_id)}/attempt={uuid.uuid4().hex}")


def _committed_attempts(spark: SparkSession, root: str, since: int, before: int | None) -> dict[int, str]:
    """Batch id -> path of one attempt that finished writing (has `_SUCCESS`), from batch `since` to before `before` if given."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out: dict[int, str] = {}
    if not fs.exists(base):
        return out
    for batch in fs.listStatus(base):
        name = batch.getPath().getName()
        if not (batch.isDirectory() and name.startswith("batch=")):
            continue
        number = int(name.split("=", 1)[1])
        if number < since or (before is not None and number >= before):
            continue
        done = sorted(
            a.getPath().toString() for a in fs.listStatus(batch.getPath())
            if a.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if done:
            out[number] = done[0]
    return out


def read_batches(
    spark: SparkSession, root: str, row_schema: T.StructType | str, before: int | None = None, since: int = 0, part: str = ""
) -> DataFrame:
    """Union of one committed attempt per batch under `root`, from batch `since` to before `before` if given.

    With `part`, only that folder of each attempt is read, such as `kind=parsed`.
    """
    paths = [p for _, p in sorted(_committed_attempts(spark, root, since, before).items())]
    if part:
        paths = [f"{p}/{part}" for p in paths if path_exists(spark, f"{p}/{part}")]
    if not paths:
        return spark.range(0).select(F.from_json(F.lit("{}"), row_schema).alias("row")).select("row.*")
    return spark.read.schema(row_schema).parquet(*paths)


def run_until_caught_up(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                        output_mode: str = "update") -> None:
    """Process everything available now, in micro-batches, then stop.

    Rerunning with the same checkpoint resumes after the last committed batch.
    """
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(handler)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

