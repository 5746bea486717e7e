"""Deal documents into shards of nearly equal size by sampled splitters.

Documents are ordered by a hash of their text, so equal texts lie together.
Size-weighted samples give quantile boundaries that cut this order into ranges;
ranges that turn out overfull are sampled again and subdivided.  Running sums
within the ranges then place every document exactly, so the shards' sizes differ
by less than the largest document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import saved

ROWS_PER_RANGE = 50_000
DRAWS = 8  # samples for each range that is wanted


def _in_ranges(keyed: DataFrame, splitters: np.ndarray) -> DataFrame:
    """Number the range between sorted splitters (text_hash, doc_order) of each row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text, doc = (batch[c].to_numpy() for c in ("text_hash", "doc_order"))
            found = np.searchsorted(splitters[:, 0], text, "left")
            tied = np.flatnonzero(found < np.searchsorted(splitters[:, 0], text, "right"))
            for value in np.unique(text[tied]):  # a text that holds splitters is parted by document
                own = tied[text[tied] == value]
                found[own] += np.searchsorted(splitters[splitters[:, 0] == value, 1], doc[own], "right")
            yield batch.append_column("range", pa.array(found, pa.int64()))

    return keyed.mapInArrow(run, keyed.withColumn("range", F.lit(0).cast("long")).schema)


def _sampled(keyed: DataFrame, chance, seed: int) -> list[tuple[int, int]]:
    coin = F.pmod(F.xxhash64("text_hash", "doc_order", F.lit(seed)), F.lit(1 << 30)) / float(1 << 30)
    return [tuple(r) for r in keyed.where(coin < chance).select("text_hash", "doc_order").collect()]


def _cut(samples: list[tuple[int, int]], parts: int) -> list[tuple[int, int]]:
    samples = sorted(samples)
    return [samples[len(samples) * i // parts] for i in range(1, parts)] if samples else []


def shard(docs: DataFrame, shards: int, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Per row of ``docs``: doc_id, size, text_crc32, shard and slot (gapless from 0 in each shard).

    A document's size is its UTF-8 bytes plus 8; a null text counts as empty.
    Rows with a null id or equal ids are placed like any others, and an empty
    table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = saved(docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("doc_order")), "shard-keys")
    rows, size = keyed.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    ranges = rows // rows_per_range + 1
    splitters = _cut(_sampled(keyed, F.col("size") * (DRAWS * ranges / max(size, 1)), 0), ranges)
    for attempt in range(1, 5):
        marks = np.array(sorted(set(splitters)), np.int64).reshape(-1, 2)
        ranged = _in_ranges(keyed, marks)
        sums = {r[0]: r[1:] for r in ranged.groupBy("range").agg(F.count("*"), F.sum("size")).collect()}
        overfull = {k: c // rows_per_range + 1 for k, (c, _) in sums.items() if c > 2 * rows_per_range}
        if not overfull or attempt == 4:  # what is left then are repeated rows, which nothing parts
            break
        for k, parts in overfull.items():
            chance = F.lit(2 * DRAWS * parts / sums[k][0])
            splitters += _cut(_sampled(ranged.where(F.col("range") == k), chance, attempt), parts)
    order = sorted(sums)
    before = np.cumsum([0] + [sums[k][1] for k in order])
    starts = keyed.sparkSession.createDataFrame(
        [(k, int(b)) for k, b in zip(order, before, strict=False)], "range long, bytes_before long")
    in_order = Window.partitionBy("range").orderBy("text_hash", "doc_order", "text_crc32")
    running = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = saved(ranged.withColumn("running", running).withColumn("place", F.row_number().over(in_order))
                   .join(F.broadcast(starts), "range")  # one row for each range
                   .withColumn("shard", F.expr(f"least({shards - 1}L, ({shards}L * (2 * (bytes_before + running) + size)) div {2 * max(size, 1)}L)").cast("int"))
                   .drop("bytes_before", "running"), "shard-places")
    parts = placed.groupBy("shard", "range").agg(F.count("*").alias("n"), F.min("place").alias("least"))
    earlier = F.sum("n").over(Window.partitionBy("shard").orderBy("range")) - F.col("n")
    firsts = parts.select("shard", "range", (earlier - F.col("least")).alias("shift"))
    return placed.join(F.broadcast(firsts), ["shard", "range"]).select(  # at most one row for each range and shard edge
        "doc_id", "size", "text_crc32", "shard", (F.col("place") + F.col("shift")).cast("long").alias("slot"))
