"""Parse delivered CSV files held as raw lines (source_file, line_no, line).

Each file's first line is its header. Fields are split with one regular
expression per line and bound to roster columns by header name, so files with
reordered or extra columns parse alike. Everything runs as built-in column
expressions; a file's header reaches its data lines through an equi-join on
the file name (one header row per file).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from squadlens import schema
from squadlens.session import cut_lineage

FILE = "source_file"
LINE_NO = "line_no"
LINE = "line"
BOM = "﻿"

# One field after a separating comma: a quoted field (doubled quotes inside) or
# a run of non-commas. The line gets a leading comma so every field has one.
# Possessive repeats never go back, so fields of any length match without recursion.
FIELD_PATTERN = r',("(?:[^"]++|"")*+"|[^,]*)'
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the CSV files in a folder: source_file, line_no, line.

    A file's first line has line_no 1. The others have larger numbers that tell them apart.
    """
    start = F.col("_metadata.file_block_start")
    text = cut_lineage(spark.read.text(folder).select(
        F.col("_metadata.file_name").alias(FILE), start.alias("_start"), F.monotonically_increasing_id().alias("_id"), F.col("value").alias(LINE)))
    first = text.where(F.col("_start") == 0).groupBy(FILE).agg(F.min("_id").alias("_first"))
    number = F.when(F.col("_id") == F.col("_first"), F.lit(1)).otherwise(F.col("_id") + 2)
    return text.join(first, FILE).select(FILE, number.cast("bigint").alias(LINE_NO), LINE)


# The columns of a parsed line are written as SQL text. Built call by call they take seconds
# for each plan, which a stream would spend on every micro-batch.


def split_fields(line: str) -> Column:
    """Array of the fields of the CSV line in a column, unquoted; empty fields become null."""
    return F.expr(f"""transform(regexp_extract_all(concat(',', {line}), r'{FIELD_PATTERN}', 1), f -> case
        when f = '' or f = '""' then null
        when startswith(f, '"') and endswith(f, '"') and length(f) >= 2 then regexp_replace(substr(f, 2, length(f) - 2), '""', '"')
        else f end)""")


def feed_names(header: str) -> Column:
    """The feed header names in a column to roster column names: `Preferred Foot` -> preferred_foot,
    `FKAccuracy` -> fk_accuracy, `GKReflexes` -> gk_reflexes; a blank cell is rownum."""
    name = "trim(coalesce(cell, ''))"
    name = f"regexp_replace({name}, r'([a-z0-9])([A-Z])', '$1_$2')"
    name = f"regexp_replace({name}, r'([A-Z]+)([A-Z][a-z])', '$1_$2')"
    name = rf"lower(regexp_replace({name}, r'[\s_]+', '_'))"
    return F.expr(f"transform({header}, cell -> coalesce(nullif({name}, ''), 'rownum'))")


def headers(lines: DataFrame) -> DataFrame:
    """One row per file: its header as roster column names, and where each roster column sits.

    `_idx[i]` is the 1-based field position of roster column i in the file, or
    0 if the file lacks it; it is computed once per file, not once per line.
    """
    first = lines.where(F.col(LINE_NO) == 1).select(
        FILE, F.regexp_replace(F.col(LINE), f"^{BOM}", "").alias("_h")
    )
    named = first.select(FILE, split_fields("_h").alias("_cells")).select(FILE, feed_names("_cells").alias("_header"))
    columns = ", ".join(f"'{c}'" for c in schema.FEED_COLUMNS)
    idx = F.expr(f"transform(array({columns}), c -> cast(array_position(_header, c) as int))")
    return named.select(FILE, F.size("_header").alias("_width"), idx.alias("_idx"))


def bound_lines(lines: DataFrame, how: str = "inner") -> DataFrame:
    """Non-empty data lines with their fields, their file's header and a well-formed flag.

    Lines of files without a header are left out, or have a null flag if `how` is `left`.
    """
    data = lines.where((F.col(LINE_NO) > 1) & (F.col(LINE) != "")).select(
        FILE, LINE_NO, LINE, split_fields(LINE).alias("_fields")
    )
    # A header is one short row, so a file with very many lines stays in the tasks that read it.
    joined = data.join(F.broadcast(headers(lines)), FILE, how)
    return joined.withColumn("_well_formed", F.size("_fields") == F.col("_width"))


def _field(name: str) -> str:
    pos = f"_idx[{schema.FEED_COLUMNS.index(name)}]"
    return f"if({pos} > 0, try_element_at(_fields, {pos}), null)"


def _typed(name: str) -> str:
    text, t = _field(name), schema.FEED_TYPES[name]
    if isinstance(t, T.StringType):
        return text
    return f"if({text} rlike r'{INTEGER_TEXT}', try_cast({text} as {t.simpleString()}), null)"


def typed_lines(lines: DataFrame, how: str = "inner") -> DataFrame:
    """Non-empty data lines as typed roster columns with a well-formed flag; all but well-formed ones keep their text.

    `how` is that of `bound_lines`.
    """
    return bound_lines(lines, how).selectExpr(
        FILE, LINE_NO, *[f"{_typed(c)} as {c}" for c in schema.FEED_COLUMNS], "_well_formed",
        f"if(_well_formed, null, {LINE}) as {LINE}", "size(_fields) as fields", "_width as header_fields")


def parse_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed roster rows, malformed lines).

    A line whose field count differs from its header's is malformed; other
    data lines give one row each. Integer columns take integer text, else null.
    """
    # Both outputs come from one parse: the typed lines are written once to the
    # shared checkpoint folder instead of being split and matched twice.
    typed = cut_lineage(typed_lines(lines))
    good = typed.where(F.col("_well_formed")).select(FILE, LINE_NO, *schema.FEED_COLUMNS)
    bad = typed.where(~F.col("_well_formed")).select(FILE, LINE_NO, LINE, "fields", "header_fields")
    return good, bad


def scan_strings(lines: DataFrame) -> DataFrame:
    """Every non-empty data line as text columns bound by header name, none rejected.

    Short lines leave trailing columns null, extra fields are dropped, and
    columns a file lacks are null.
    """
    return bound_lines(lines).selectExpr(FILE, LINE_NO, *[f"{_field(c)} as {c}" for c in schema.FEED_COLUMNS])


NUMBER_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def infer_types(text: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Give each text column the narrowest type all its values fit: int, bigint, double or string.

    One aggregation counts, per column, the values that do not fit each type;
    only those counts (a few numbers per column) reach the driver.
    """
    cols = columns or [c for c in text.columns if c not in (FILE, LINE_NO)]
    checks = []
    for c in cols:
        v = F.col(c)
        checks += [
            F.count_if(v.isNotNull() & ~v.rlike(INTEGER_TEXT)).alias(f"{c}__notint"),
            F.count_if(v.isNotNull() & v.rlike(INTEGER_TEXT) & v.try_cast("int").isNull()).alias(f"{c}__big"),
            F.count_if(v.isNotNull() & ~v.rlike(NUMBER_TEXT)).alias(f"{c}__notnum"),
        ]
    stats = text.agg(*checks).first().asDict()
    out = []
    for c in cols:
        if stats[f"{c}__notint"] == 0:
            out.append(F.col(c).try_cast("int" if stats[f"{c}__big"] == 0 else "bigint").alias(c))
        elif stats[f"{c}__notnum"] == 0:
            out.append(F.col(c).try_cast("double").alias(c))
        else:
            out.append(F.col(c))
    keep = [c for c in text.columns if c not in cols]
    return text.select(*keep, *out)


def write_malformed(bad: DataFrame, folder: str) -> str:
    """Quarantine malformed lines (with file and line number) as Parquet."""
    bad.write.mode("append").parquet(folder)
    return folder

