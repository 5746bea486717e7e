"""Landed lines stored by the hour that loads them.

Lines arrive for all hours, but a run needs only those of the hours that are due.
Stored in one partition per hour, the others are not even listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import hour_after

HOUR = "load_hour"


def store(listing: DataFrame, lines: DataFrame, folder: str) -> None:
    """Append the lines of the listed files to their hours; a repeated line does no harm."""
    hours = listing.select("file_id", hour_after("arrived_at").alias(HOUR)).distinct()
    rows = lines.select("file_id", "line_no", "line").join(hours, "file_id")
    rows.hint("rebalance", HOUR).write.mode("append").partitionBy(HOUR).parquet(folder)


def of_hours(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Stored lines of the hours in which ``files`` arrived (one value for each hour that is due)."""
    hours = [r[0] for r in files.select(hour_after("arrived_at")).distinct().collect()]
    return lines.where(F.col(HOUR).isin(hours)).drop(HOUR)
