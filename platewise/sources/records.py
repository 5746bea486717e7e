"""Join the physical lines of CSV files into records.

A quoted field may hold line breaks, so a line starts a record only if the quotes
before it in its file are even in number.  That count runs through a whole file,
but not through one task: lines are numbered and counted in pieces, and each piece
starts from the sums of the pieces before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECE_LINES = 20_000


def quote_count(text: str) -> F.Column:
    return F.length(text) - F.length(F.replace(F.col(text), F.lit('"')))


def join_records(lines: DataFrame, piece_lines: int = PIECE_LINES) -> DataFrame:
    """Records of files given as lines (file_id, line_no, line), the first of each file being number 0.

    Returns file_id, record_no, the record's first line_no and its text, lines
    joined by line feeds.  A repeated line number counts once, and an empty line
    outside quotes is no record.  A quote that is never closed makes one record
    of all lines after it.
    """
    pieces = (lines.select("file_id", "line_no", "line", F.floor(F.col("line_no") / piece_lines).alias("piece"))
              .repartition("file_id", "piece"))
    in_piece = Window.partitionBy("file_id", "piece").orderBy("line_no")
    before = in_piece.rowsBetween(Window.unboundedPreceding, -1)
    single = pieces.withColumn("last_no", F.lag("line_no").over(in_piece)).where("last_no is null or last_no <> line_no").drop("last_no")
    counted = (single.withColumn("quotes", quote_count("line"))
               .withColumn("odd", F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2))
    # Whether a piece starts inside quotes is known only from the pieces before
    # it, so the records that start in it are counted for both cases.
    starts = lambda odd: F.sum(((F.col("odd") == odd) & (F.col("line") != "")).cast("long"))
    sums = counted.groupBy("file_id", "piece").agg(F.sum("quotes").alias("quotes"), starts(0).alias("outside"), starts(1).alias("inside"))
    earlier = Window.partitionBy("file_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    opened = (sums.withColumn("opened", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2)
              .withColumn("starts", F.when(F.col("opened") == 0, F.col("outside")).otherwise(F.col("inside")))
              .select("file_id", "piece", "opened", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("records")))
    inside = F.col("odd") != F.col("opened")
    start = (~inside & (F.col("line") != "")).cast("long")
    numbered = (counted.join(opened, ["file_id", "piece"]).withColumn("inside", inside)
                .withColumn("record_no", F.col("records") + F.sum(start).over(in_piece) - 1)
                .where(F.col("inside") | (F.col("line") != "")))
    text = F.array_sort(F.collect_list(F.struct("line_no", "line")))
    return (numbered.groupBy("file_id", "record_no").agg(text.alias("parts"))
            .select("file_id", "record_no", F.col("parts")[0]["line_no"].alias("line_no"),
                    F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("record")))
