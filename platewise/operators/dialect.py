"""Automatic detection of each landed file's CSV dialect.

For every candidate file the job decides, from the header line and the data
lines together:

* the delimiter: the candidate whose count outside quoted text is the same
  on the most lines (and at least one), ties going to the earlier candidate;
* the quote character: '"' when some field starts with a quote, else none;
* whether the first line is a header: some column whose data values are all
  numbers has a non-numeric first value, or some column whose data values
  all have one length has a first value of another length;
* a type per column from the data values: bigint, decimal or string.

Every step is a per-line expression or a per-file aggregation, so the work
spreads over all lines of all files.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.csv import COST_PATTERN, INTEGER_PATTERN, field_values, is_well_quoted

# Candidate delimiters in order of preference.
DELIMITERS = [",", ";", "\t", "|"]
_QUOTED = '"(?:[^"]|"")*"'


def _all_lines(files: DataFrame, records: DataFrame) -> DataFrame:
    first = files.select("file_id", F.lit(1).alias("line_no"), F.regexp_replace("header", "^﻿", "").alias("line"))
    return first.unionByName(records.join(files.select("file_id"), "file_id", "left_semi")
                             .select("file_id", "line_no", "line"))


def _delimiters(lines: DataFrame) -> DataFrame:
    """The chosen delimiter per file."""
    unquoted = F.regexp_replace("line", _QUOTED, "")
    counts = lines.select("file_id", "line_no", F.explode(F.array(*[
        F.struct(F.lit(i).alias("rank"), F.lit(d).alias("delimiter"),
                 (F.size(F.split(unquoted, re.escape(d), -1)) - 1).alias("n"))
        for i, d in enumerate(DELIMITERS)
    ])).alias("c")).select("file_id", "line_no", "c.*")
    per_count = counts.where(F.col("n") > 0).groupBy("file_id", "rank", "delimiter", "n").agg(
        F.count(F.lit(1)).alias("lines"))
    best = per_count.groupBy("file_id").agg(
        F.max_by(F.struct("delimiter", "n"), F.struct("lines", -F.col("rank"))).alias("b"))
    return best.select("file_id", F.col("b.delimiter").alias("delimiter"), F.col("b.n").alias("separators"))


def sniff_dialect(files: DataFrame, records: DataFrame) -> DataFrame:
    """Per candidate file: delimiter, quote character, header flag, column types."""
    lines = _all_lines(files, records)
    chosen = _delimiters(lines)
    joined = lines.join(chosen, "file_id")
    values = F.when(F.col("delimiter") == ",", F.when(is_well_quoted("line"), field_values("line")))
    for d in DELIMITERS[1:]:
        values = values.when(F.col("delimiter") == d, F.when(is_well_quoted("line", d), field_values("line", d)))
    quoted = F.exists(F.split(F.col("line"), "[" + re.escape("".join(DELIMITERS)) + "]"),
                      lambda f: f.startswith('"'))
    cells = joined.select("file_id", "line_no", quoted.alias("_quoted"),
                          F.posexplode_outer(values).alias("pos", "v"))
    is_number = F.col("v").rlike(COST_PATTERN)
    per_column = cells.groupBy("file_id", "pos").agg(
        F.max("_quoted").alias("_quoted"),
        F.max(F.when(F.col("line_no") == 1, F.col("v"))).alias("_first"),
        F.count(F.when(F.col("line_no") > 1, F.col("v"))).alias("_n"),
        F.sum(F.when((F.col("line_no") > 1) & F.col("v").isNotNull() & ~is_number, 1).otherwise(0)).alias("_text"),
        F.sum(F.when((F.col("line_no") > 1) & F.col("v").isNotNull()
                     & ~(F.col("v").rlike(INTEGER_PATTERN) & F.col("v").try_cast("bigint").isNotNull()), 1)
              .otherwise(0)).alias("_not_int"),
        F.min(F.when(F.col("line_no") > 1, F.length("v"))).alias("_min_len"),
        F.max(F.when(F.col("line_no") > 1, F.length("v"))).alias("_max_len"),
    )
    numeric_col = (F.col("_n") > 0) & (F.col("_text") == 0)
    header_vote = (
        (numeric_col & F.col("_first").isNotNull() & ~F.col("_first").rlike(COST_PATTERN))
        | ((F.col("_n") > 0) & (F.col("_min_len") == F.col("_max_len"))
           & (F.length("_first") != F.col("_min_len")))
    )
    kind = (F.when(F.col("_n") == 0, F.lit("string")).when(F.col("_not_int") == 0, F.lit("bigint"))
            .when(numeric_col, F.lit("decimal")).otherwise(F.lit("string")))
    typed = per_column.where(F.col("pos").isNotNull()).select(
        "file_id", "pos", "_quoted", header_vote.alias("_vote"),
        F.struct((F.col("pos") + 1).cast("int").alias("position"), F.col("_first").alias("name"),
                 kind.alias("type")).alias("column"))
    per_file = typed.groupBy("file_id").agg(
        F.max("_quoted").alias("quoted"), F.max(F.col("_vote").cast("int")).alias("votes"),
        F.array_sort(F.collect_list("column")).alias("columns"))
    return (
        files.select("file_id", "path").join(chosen, "file_id", "left").join(per_file, "file_id", "left")
        .select("file_id", "path", F.coalesce("delimiter", F.lit(",")).alias("delimiter"),
                F.when(F.col("quoted"), F.lit('"')).alias("quote_char"),
                F.coalesce(F.col("votes") > 0, F.lit(False)).alias("has_header"),
                "columns")
    )
