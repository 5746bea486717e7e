"""Validation, batching and the raw load of landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.csv import BOM, COST_PATTERN, INTEGER_PATTERN, header_names
from platewise.functions.text import RAW_COST
from platewise.sources.landing import SALE_COLUMNS

ARCHIVED = "archived"
ERROR = "error"
STARTED = "started"


def _missing_sale_columns(header: str) -> F.Column:
    names = header_names(header)
    return F.array_sort(F.filter(F.array(*[F.lit(c) for c in SALE_COLUMNS]),
                                 lambda c: ~F.array_contains(names, c)))


def validate_files(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per candidate file: records, malformed records and missing sale columns.

    The line counts come from one distributed pass over the parsed records
    (partial aggregation per task); files without data lines count zero.  A
    cost with more digits than the raw table holds counts as malformed, so its
    batch is set aside instead of losing the sale.
    """
    too_large = F.coalesce((F.col("food_cost") != "") & F.col("food_cost").try_cast(RAW_COST).isNull(), F.lit(False))
    per_file = parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.sum((F.col("malformed") | too_large).cast("long")).alias("malformed_lines"),
    )
    return (
        files.join(per_file, "file_id", "left")
        .select(
            "file_id", "path", "loaded_at", "header",
            F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
            F.coalesce("malformed_lines", F.lit(0)).cast("long").alias("malformed_lines"),
            _missing_sale_columns("header").alias("missing_columns"),
        )
        .withColumn("valid", F.col("malformed_lines") == 0)
    )


def number_batches(validated: DataFrame) -> DataFrame:
    """Hourly batches with their number, rejection flag and file count.

    One row per batch time, so the table is bounded by the hours the data
    spans; the numbering window over it is tiny.
    """
    names = header_names("header")
    has = [F.max(F.array_contains(names, c).cast("int")).alias(f"_has_{c}") for c in SALE_COLUMNS]
    batches = validated.groupBy("loaded_at").agg(
        F.sum("malformed_lines").alias("_bad"), F.count(F.lit(1)).alias("files"), *has
    )
    complete = None
    for c in SALE_COLUMNS:
        cond = F.col(f"_has_{c}") == 1
        complete = cond if complete is None else complete & cond
    return batches.select(
        "loaded_at", "files",
        F.row_number().over(Window.orderBy("loaded_at")).cast("long").alias("batch_id"),
        ((F.col("_bad") > 0) | ~complete).alias("rejected"),
    )


def load_manifest(validated: DataFrame) -> DataFrame:
    """File statuses after each hourly batch's validation.

    A batch is rejected as a whole when any of its files has a malformed line
    or a sale column is missing from every file of the batch; its files are
    recorded as ``error``, the files of accepted batches as ``archived``.
    """
    batches = number_batches(validated)
    return validated.join(F.broadcast(batches), "loaded_at").select(
        "file_id",
        F.col("path").alias("filename"),
        "batch_id",
        "loaded_at",
        F.col("data_lines").alias("row_count"),
        F.col("malformed_lines").alias("bad_rows"),
        F.when(F.col("rejected"), F.lit(ERROR)).otherwise(F.lit(ARCHIVED)).alias("status"),
    )


def load_raw(manifest: DataFrame, parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows of accepted files with file name, load time and a fresh id.

    Fields stay as parsed (untrimmed); the cost becomes an exact decimal.
    Every row gets a random version-4 UUID, so identical lines remain
    separate sales.  ``keep`` names further parsed columns to load.
    """
    accepted = manifest.where(F.col("status") == ARCHIVED).select("file_id")
    return parsed.join(accepted, "file_id", "left_semi").select(
        "restaurant_names", "food_names", "first_name",
        F.col("food_cost").try_cast(RAW_COST).alias("food_cost"),
        "note",
        F.col("path").alias("filename"),
        "loaded_at",
        F.expr("uuid()").alias("transaction_id"),
        *keep,
    )


def transaction_id_check(raw: DataFrame) -> DataFrame:
    """Counts of raw rows, distinct ids and ids shaped 8-4-4-4-12 hex."""
    shape = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    return raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.countDistinct("transaction_id").alias("distinct_ids"),
        F.sum(F.col("transaction_id").rlike(shape).cast("long")).alias("well_formed_ids"),
    ).select(
        "raw_rows", "distinct_ids", F.coalesce("well_formed_ids", F.lit(0)).cast("long").alias("well_formed_ids")
    )


def header_variants(files: DataFrame, records: DataFrame) -> DataFrame:
    """Header layouts in use: files, files with a byte-order mark, data lines."""
    per_file = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    return (
        files.join(per_file, "file_id", "left")
        .groupBy(F.regexp_replace("header", f"^{BOM}", "").alias("header"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum(F.col("header").startswith(BOM).cast("long")).alias("bom_files"),
            F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("data_lines"),
        )
    )


def infer_column_types(files: DataFrame, parsed_fields: DataFrame) -> DataFrame:
    """A type per header column name from the values of well-formed lines.

    ``parsed_fields`` has file_id, malformed and ``_names``/``_values`` arrays
    (see :func:`name_value_pairs`).  'bigint' when every non-null value is an
    integer within 64 bits, 'decimal' when every one is a plain decimal
    number, otherwise 'string'; a column without values is 'string'.
    """
    pairs = parsed_fields.select(F.explode(F.arrays_zip("_names", "_values")).alias("p")).select(
        F.col("p._names").alias("column_name"), F.col("p._values").alias("v")
    )
    stats = pairs.groupBy("column_name").agg(
        F.count("v").alias("non_null_values"),
        F.sum((F.col("v").isNotNull() & ~(F.col("v").rlike(INTEGER_PATTERN)
                                           & F.col("v").try_cast("bigint").isNotNull())).cast("long")).alias("_not_int"),
        F.sum((F.col("v").isNotNull() & ~F.col("v").rlike(COST_PATTERN)).cast("long")).alias("_not_dec"),
    )
    names = files.select(F.explode(header_names("header")).alias("column_name")).distinct()
    joined = names.join(stats, "column_name", "left")
    n = F.coalesce(F.col("non_null_values"), F.lit(0)).cast("long")
    kind = (
        F.when(n == 0, F.lit("string"))
        .when(F.col("_not_int") == 0, F.lit("bigint"))
        .when(F.col("_not_dec") == 0, F.lit("decimal"))
        .otherwise(F.lit("string"))
    )
    return joined.select("column_name", kind.alias("inferred_type"), n.alias("non_null_values"))


def content_prints(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Files with their number of data lines and two order-aware hashes over them."""
    # Copies of a line meet by its hashes; the text itself stays where it is.
    lines = rows.join(files.select("file_id"), "file_id", "left_semi").select(
        "file_id", "line_no", F.xxhash64("line_no", "line").alias("_h1"), F.xxhash64("line", "line_no").alias("_h2"))
    prints = lines.dropDuplicates(["file_id", "line_no"]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"), *(F.sum(F.col(h).cast("decimal(38,0)")).alias(h) for h in ("_h1", "_h2")))
    zero = F.lit(0)
    return files.join(prints, "file_id", "left").withColumns({
        "lines": F.coalesce("lines", zero).cast("long"), "_h1": F.coalesce("_h1", zero), "_h2": F.coalesce("_h2", zero)})


def duplicate_deliveries(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Candidate files whose content repeats an earlier-arrived candidate.

    Content is the header text plus the data lines in line order.  Files are
    grouped by an exact key (header, line count) and two order-aware line
    hashes summed per file, each file is paired only with the earliest file
    of its group, and every pair is then verified line by line, so the
    answer is exact and no group ever emits all of its pairs.
    """
    lines = rows.dropDuplicates(["file_id", "line_no"]).join(files.select("file_id"), "file_id", "left_semi")
    keyed = content_prints(files, rows).select("file_id", "path", "header", "arrived_at", "lines", "_h1", "_h2")
    group = ["header", "lines", "_h1", "_h2"]
    firsts = keyed.groupBy(*group).agg(
        F.min(F.struct("arrived_at", "file_id")).getField("file_id").alias("first_file_id")
    )
    pairs = keyed.join(firsts, group).where(F.col("file_id") != F.col("first_file_id"))
    dup_lines = lines.join(pairs.select("file_id", "first_file_id"), "file_id")
    first_lines = lines.select(F.col("file_id").alias("first_file_id"), "line_no", "line")
    mismatched = dup_lines.join(first_lines, ["first_file_id", "line_no", "line"], "left_anti").select("file_id").distinct()
    return pairs.join(mismatched, "file_id", "left_anti").select("file_id", "path", "first_file_id", "lines")
