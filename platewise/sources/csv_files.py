"""A landing folder of real CSV files as the listing and line relations.

Each file becomes one listing row (a delivery id from its path and modification
time, the path relative to the landing root, its header, its modification time as
arrival time and its size) and one row for each record, numbered by its first
line.  Every job in the library then runs on real files as on the landed tables.

Large files are read in pieces by several tasks.  A piece does not know how many
lines come before it, so its lines are numbered from the sums of earlier pieces.  A
record may span lines, where a quoted field holds a line break.  Empty files have
no row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.session import new_work_dir
from platewise.sources.records import join_records

FILE_COLUMNS = ["value", "_metadata.file_path", "_metadata.file_block_start", "_metadata.file_size", "_metadata.file_modification_time"]


def text_options(reader):
    """Settings of a batch or streaming reader for files below a folder, line by line."""
    return reader.format("text").option("recursiveFileLookup", "true").option("lineSep", "\n")


def read_files(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Lines of all files below ``root`` with the piece and file that each comes from."""
    reader = text_options(spark.read)
    return (reader.option("pathGlobFilter", glob) if glob else reader).load(root).select(*FILE_COLUMNS)


def numbered_lines(files: DataFrame, root: str) -> DataFrame:
    """Lines with their file's listing columns and their number in the file."""
    base = root.removeprefix("file://").removeprefix("file:").rstrip("/") + "/"
    # A plus sign is itself in a file's address, unlike in a form's.
    path = F.url_decode(F.replace(F.col("file_path"), F.lit("+"), F.lit("%2B")))
    start = F.instr(path, base)
    named = files.select(
        F.xxhash64("file_path", "file_modification_time").alias("file_id"),
        F.when(start > 0, F.substr(path, start + len(base))).otherwise(path).alias("path"),
        F.col("file_modification_time").alias("arrived_at"), F.col("file_size").alias("byte_size"),
        F.col("file_block_start").alias("piece"), F.monotonically_increasing_id().alias("place"), F.regexp_replace("value", "\r$", "").alias("line"))
    earlier = Window.partitionBy("file_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    before = named.groupBy("file_id", "piece").count().select("file_id", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    in_piece = F.row_number().over(Window.partitionBy("file_id", "piece").orderBy("place"))
    return (named.withColumn("nth", in_piece).join(before, ["file_id", "piece"])
            .withColumn("line_no", (F.col("nth") + F.col("before")).cast("int")).drop("piece", "place", "nth", "before"))


def landing_from_files(files: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Listing and line relations of files read line by line (a batch or a micro-batch).

    The files are read once; their records are written below the shared folder.
    """
    spark = files.sparkSession
    lines = numbered_lines(files, root)
    records, listing = new_work_dir(spark, "csv-records"), new_work_dir(spark, "csv-files")
    join_records(lines).write.mode("append").parquet(records)
    lines.groupBy("file_id", "path", "arrived_at", "byte_size").count().drop("count").write.mode("append").parquet(listing)
    stored = spark.read.parquet(records)
    headers = stored.where("record_no = 0").select("file_id", F.col("record").alias("header"))
    listed = spark.read.parquet(listing).join(headers, "file_id", "left").select(
        "file_id", "path", F.coalesce("header", F.lit("")).alias("header"), "arrived_at", "byte_size")
    return listed, stored.where("record_no > 0").select("file_id", "line_no", F.col("record").alias("line"))


def read_landing_folder(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Listing and lines of every file below the landing root."""
    return landing_from_files(read_files(spark, root), root)
