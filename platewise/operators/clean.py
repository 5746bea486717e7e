"""Cleaning raw rows into staged sales, with reports on what cleaning does."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM, round_cents, trim_spaces

STAGED_COLUMNS = ["restaurant_name", "food_name", "first_name", "food_cost", "filename", "loaded_at", "transaction_id"]
# Raw name columns and the staged names they become.
NAME_COLUMNS = {"restaurant_names": "restaurant_name", "food_names": "food_name", "first_name": "first_name"}
REQUIRED = ["restaurant_name", "food_name", "first_name", "food_cost", "filename"]
RAW_REQUIRED = [*NAME_COLUMNS, "food_cost", "filename"]


def trimmed_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Raw rows in the staged shape: singular names, trimmed, cost in cents.

    ``keep`` names extra columns to pass through unchanged.
    """
    return raw.select(
        *[trim_spaces(src).alias(dst) for src, dst in NAME_COLUMNS.items()],
        round_cents("food_cost").alias("food_cost"),
        "filename", "loaded_at", "transaction_id", *keep,
    )


def complete(required: list[str] = REQUIRED) -> F.Column:
    cond = None
    for c in required:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return cond


def clean_sales(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Staged sales: every raw row whose names, cost and file are all present.

    Names empty after trimming and zero or negative costs stay; identical
    rows stay separate sales.  Trimming and rounding turn no value into null,
    so rows drop before that work, and columns that nobody reads are not trimmed.
    """
    return trimmed_sales(raw.where(complete(RAW_REQUIRED)), keep).select(*STAGED_COLUMNS, *keep)


def trim_report(raw: DataFrame) -> DataFrame:
    """Each distinct raw name spelling per column with its trimmed form."""
    stacked = raw.select(
        F.explode(F.array(*[
            F.struct(F.lit(src).alias("column_name"), F.col(src).alias("raw_value"))
            for src in NAME_COLUMNS
        ])).alias("p")
    ).select("p.column_name", "p.raw_value")
    return (
        stacked.where(F.col("raw_value").isNotNull()).distinct()
        .withColumn("trimmed", trim_spaces("raw_value"))
    )


def round_report(raw: DataFrame) -> DataFrame:
    """Each distinct raw cost with its value rounded to cents."""
    return (
        raw.select(F.col("food_cost").alias("raw_cost")).where(F.col("raw_cost").isNotNull()).distinct()
        .withColumn("food_cost", round_cents("raw_cost"))
    )


def incomplete_rows_report(raw: DataFrame) -> DataFrame:
    """Per loaded file: raw rows, rows staging keeps and NULLs per column."""
    t = trimmed_sales(raw)

    def as_long(cond: F.Column) -> F.Column:
        return F.sum(cond.cast("long"))

    return t.groupBy("filename", "loaded_at").agg(
        F.count(F.lit(1)).alias("raw_rows"),
        as_long(complete()).alias("staged_rows"),
        as_long(F.col("restaurant_name").isNull()).alias("null_restaurant"),
        as_long(F.col("food_name").isNull()).alias("null_food"),
        as_long(F.col("first_name").isNull()).alias("null_customer"),
        as_long(F.col("food_cost").isNull()).alias("null_cost"),
    )


def staged_per_batch(staged: DataFrame) -> DataFrame:
    """Staged rows and their cost total per load batch."""
    return staged.groupBy("loaded_at").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("food_cost").cast(MONEY_SUM).alias("cost_total")
    )
