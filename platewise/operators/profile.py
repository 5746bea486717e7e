"""A profile of every column of the raw sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import trim_spaces

PROFILED = ["restaurant_names", "food_names", "first_name", "food_cost", "note"]


def plain_digits(cost: str) -> F.Column:
    """A decimal without needless zeros."""
    text = F.col(cost).cast("string")
    return F.when(F.col(cost) == 0, "0").otherwise(F.regexp_replace(F.regexp_replace(text, r"(\..*?)0+$", "$1"), r"\.$", ""))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: rows, missing and blank values, distinct values, the most frequent one, and the longest's length.

    Each task first counts the values it has, so a value that many rows share is
    one row behind the shuffle.  Costs compare as numbers.
    """
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), (plain_digits(c) if c == "food_cost" else F.col(c)).alias("value")) for c in PROFILED])
    counts = raw.select(F.explode(values).alias("v")).groupBy("v.column_name", "v.value").agg(F.count("*").alias("rows"))
    names = raw.sparkSession.createDataFrame([(c,) for c in PROFILED], "column_name string")
    value, rows = F.col("value"), F.col("rows")
    blank = (trim_spaces("value") == "") & (F.col("column_name") != "food_cost")
    found = counts.groupBy("column_name").agg(
        F.sum("rows").alias("row_count"), F.sum(F.when(value.isNull(), rows)).alias("null_values"), F.sum(F.when(blank, rows)).alias("blank_values"),
        F.count("value").alias("distinct_values"), F.min(F.when(value.isNotNull(), F.struct((-rows).alias("less"), "value"))).alias("top"),
        F.max(F.length("value")).cast("long").alias("longest"))
    zero = lambda column: F.coalesce(column, F.lit(0)).cast("long")
    return names.join(found, "column_name", "left").select(
        "column_name", *[zero(F.col(c)).alias(c) for c in ("row_count", "null_values", "blank_values", "distinct_values")],
        F.col("top.value").alias("top_value"), zero(-F.col("top.less")).alias("top_count"), "longest")
