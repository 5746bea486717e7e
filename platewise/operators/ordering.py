"""Order-dependent scans that stay distributed.

A window with an ORDER BY but no PARTITION BY moves every row into one task.
These helpers instead range-partition the rows by the sort key, compute a
per-range summary (a row count or a maximum) on the executors, combine the
summaries of earlier ranges in a table with one row per range, and finish
each row with a local window inside its own range.  Range bounds come from
sampling, so the range-partitioned rows are checkpointed to the shared
checkpoint folder once: both branches then read the same ranges, and a lost
executor cannot make a recomputation disagree with them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.session import materialize


def _range_count(df: DataFrame, num_ranges: int | None) -> int:
    if num_ranges:
        return num_ranges
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, n: int, keys: list[Column]) -> DataFrame:
    ranged = df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id())
    return materialize(ranged)


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right
    cond = None
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
        term = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(F.broadcast(renamed), cond)
    return joined.drop(*[f"_r_{k}" for k in keys])


def with_position(df: DataFrame, order: list[Column], group_cols: list[str] | None = None,
                  name: str = "position", num_ranges: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` within each group (or overall).

    ``group_cols`` must have few distinct values: the offsets table holds one
    row per range and group.  ``order`` must be a total order within a group.
    """
    groups = list(group_cols or [])
    n = _range_count(df, num_ranges)
    ranged = _ranged(df, n, [F.col(g) for g in groups] + list(order))
    counts = ranged.groupBy("_range", *groups).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", *groups, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range", *groups).orderBy(*order))
    )
    joined = _null_safe_join(local, offsets, ["_range", *groups])
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_range", "_local", "_offset"
    )


def running_max_before(df: DataFrame, order: list[Column], value: str, name: str,
                       num_ranges: int | None = None) -> DataFrame:
    """Add the maximum of ``value`` over all rows strictly before each row."""
    n = _range_count(df, num_ranges)
    ranged = _ranged(df, n, list(order))
    range_max = ranged.groupBy("_range").agg(F.max(value).alias("_m"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    prior = range_max.select("_range", F.max("_m").over(before).alias("_prior"))
    local = ranged.withColumn(
        "_local",
        F.max(value).over(Window.partitionBy("_range").orderBy(*order)
                          .rowsBetween(Window.unboundedPreceding, -1)),
    )
    joined = local.join(F.broadcast(prior), "_range")
    return joined.withColumn(name, F.greatest("_local", "_prior")).drop("_range", "_local", "_prior")
