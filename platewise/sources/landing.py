"""The landing area as relations: candidate files, their records and fields.

A delivered export is a CSV file with a header line.  Files are aligned by
the names in their own header, never by position, so files with reordered,
extra or missing columns load side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.csv import (
    BOM,
    COST_PATTERN,
    field_values,
    header_names,
    is_well_quoted,
)
from platewise.functions.text import hour_after

# The four sale columns every export should carry, and the optional note.
SALE_COLUMNS = ["restaurant_names", "food_names", "first_name", "food_cost"]
NOTE_COLUMN = "note"
PARSED_COLUMNS = SALE_COLUMNS + [NOTE_COLUMN]

# Files the hourly loader picks up: directly in raw/, named *.csv (exact case).
CANDIDATE_PATH = r"^raw/[^/]*\.csv\z"

MOST_FILES_SENT = 1_000_000  # about 200 MB with their paths and headers
FILES_TOGETHER = 2000  # files of one batch whose lines lie in one task
LINES_TOGETHER = 500_000  # of one file


def for_every_task(files: DataFrame, count: int) -> DataFrame:
    """A table with one row per file, sent to every task that joins it unless there are very many files.

    The lines of the files, which are far more, then stay where they are.
    """
    return F.broadcast(files) if count <= MOST_FILES_SENT else files


def candidate_files(files: DataFrame) -> DataFrame:
    """Distinct candidate files with the batch time of the run that loads them.

    A file arriving during an hour is loaded by the run at the start of the
    next hour.  Re-uploads under the same path keep one row per file_id.
    """
    return (
        files.where(F.col("path").rlike(CANDIDATE_PATH))
        .dropDuplicates(["file_id"])
        .select("file_id", "path", "header", "arrived_at", hour_after("arrived_at").alias("loaded_at"))
    )


def header_columns(files: DataFrame) -> DataFrame:
    """One row per file and position of a column name in its header."""
    distinct = files.select("file_id", "header").dropDuplicates(["file_id"])
    return (
        distinct.where(F.col("header") != "")
        .select("file_id", F.posexplode(header_names("header")).alias("pos", "column_name"))
        .select("file_id", (F.col("pos") + 1).cast("int").alias("position"), "column_name")
    )


def file_records(rows: DataFrame) -> DataFrame:
    """Data lines once each: listing copies collapse and empty lines drop."""
    return rows.where(F.col("line") != "").select("file_id", "line_no", "line").distinct()


def tokenized_records(rows: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Data lines once each with their field values.

    Only lines of ``files`` (when given) are kept, before any other work, so
    an hourly run touches its own files' lines and not the landing history.
    Lines are tokenised before the de-duplication shuffle, so every plan
    branch that parses them (validation and loading) reuses one exchange and
    the regular expressions run once per line.
    """
    if files is not None:
        rows = rows.join(files.select("file_id"), "file_id", "left_semi")
    values = F.when(is_well_quoted("line"), field_values("line")).alias("_values")
    return rows.where(F.col("line") != "").select("file_id", "line_no", values).distinct()


def batch_records(rows: DataFrame, files: DataFrame, count: int) -> DataFrame:
    """Data lines of ``count`` files once each, with their field values; lines of one batch lie together.

    One shuffle serves both ends: copies of a line meet, and tables that are
    partitioned by batch can be written from the result as it lies.  Large
    batches and files are spread over several tasks.
    """
    batches = files.groupBy("loaded_at").agg(F.ceil(F.count(F.lit(1)) / FILES_TOGETHER).alias("_parts"))
    placed = files.join(F.broadcast(batches), "loaded_at").select(
        "file_id", "loaded_at", F.pmod(F.xxhash64("file_id"), F.col("_parts")).alias("_part"))
    lines = rows.where(F.col("line") != "").join(for_every_task(placed, count), "file_id").select(
        "file_id", "line_no", "line", "loaded_at", "_part", F.floor(F.col("line_no") / LINES_TOGETHER).alias("_piece"))
    once = lines.repartition("loaded_at", "_part", "_piece").distinct()
    return once.select("file_id", "line_no", F.when(is_well_quoted("line"), field_values("line")).alias("_values"))


def parse_records(files: DataFrame, records: DataFrame, keep_arrays: bool = False) -> DataFrame:
    """Fields of every record of the given files, taken by header name.

    ``files`` carries file_id, path, header and loaded_at.  A record is
    malformed when its quoting is broken, its field count differs from the
    header's, or a non-empty cost is not a plain decimal number.  Broken
    quoting or field count null all fields; a bad cost keeps them.  ``extra``
    holds the file's other columns, names and values in file order.  With
    ``keep_arrays`` the header names and field values stay as ``_names`` and
    ``_values`` for per-column profiling.  ``records`` are data lines
    (:func:`file_records`) or already tokenised (:func:`tokenized_records`).
    """
    per_file = files.select(
        "file_id", "path", "loaded_at",
        header_names("header").alias("_names"),
        F.col("header").startswith(BOM).alias("_bom"),
    )
    # Tokenise before the header join: predicates that later steps push into
    # the join then read the field array instead of re-running the regex.
    if "_values" in records.columns:
        tokens = records.select("file_id", "line_no", "_values")
    else:
        tokens = records.select("file_id", "line_no",
                                F.when(is_well_quoted("line"), field_values("line")).alias("_values"))
    joined = tokens.join(per_file, "file_id")
    shaped = joined.withColumn(
        "_shape_ok", F.coalesce(F.size("_values") == F.size("_names"), F.lit(False))
    )
    fields = []
    for name in PARSED_COLUMNS:
        pos = F.array_position("_names", F.lit(name)).cast("int")
        fields.append(
            F.when(F.col("_shape_ok") & (pos > 0), F.try_element_at("_values", pos)).alias(name)
        )
    others = F.filter(F.sequence(F.lit(1), F.size("_names")), lambda i: ~F.get("_names", i - 1).isin(PARSED_COLUMNS))
    fields.append(F.when(F.col("_shape_ok"), F.transform(others, lambda i: F.struct(
        F.get("_names", i - 1).alias("name"), F.get("_values", i - 1).alias("value")))).alias("extra"))
    extra = ["_names", "_values"] if keep_arrays else []
    out = shaped.select("file_id", "line_no", "path", "loaded_at", *fields, "_shape_ok", *extra)
    cost = F.col("food_cost")
    bad_cost = cost.isNotNull() & (cost != "") & ~cost.rlike(COST_PATTERN)
    return out.withColumn("malformed", ~F.col("_shape_ok") | F.coalesce(bad_cost, F.lit(False))).drop("_shape_ok")
