"""Mergeable distinct-visitor sketches.

Each load batch keeps one HyperLogLog sketch of customer names per
restaurant.  Sketches of many batches merge by union without rescanning
the fact, and the merged estimate equals a sketch over all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# log2 of the sketch's bucket count: 2^14 buckets give about 0.8% relative
# standard error, and small sets are counted exactly.
SKETCH_LG_K = 14


def visitor_sketches(staged: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Per restaurant and load batch: a visitor sketch and the exact visits."""
    return staged.groupBy("restaurant_name", "loaded_at").agg(
        F.hll_sketch_agg("first_name", lg_k).alias("sketch"),
        F.count(F.lit(1)).alias("visits"),
    )


def merge_visitor_sketches(states: DataFrame) -> DataFrame:
    """Merge per-batch states into the estimate and exact visits per restaurant."""
    return states.groupBy("restaurant_name").agg(
        F.hll_union_agg("sketch", True).alias("sketch"), F.sum("visits").cast("long").alias("visitors_count")
    ).select(
        "restaurant_name",
        F.hll_sketch_estimate("sketch").cast("double").alias("unique_visitors_estimate"),
        "visitors_count",
    )
