"""Hard negatives: for an anchor and one of its nearest rows of the same label, the
rows of other labels that score high, but clearly lower.

Scores are exact integer inner products.  Eight dimensions of an anchor have only
256 subset sums, so a table of them, indexed with a byte that packs one bit of
eight components of a candidate, adds eight products at once.  Doubling the sum
between the candidates' bit planes completes the score.

All anchors must meet all candidates.  Candidates are packed into blocks and dealt
over the cluster once; the anchors, far fewer, are sent to every part.  Each task
reduces its blocks to the few best rows before anything is shuffled again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import saved

CANDIDATES = 4096  # rows in a block
ANCHORS = 128  # rows in a block, and wide enough for whole cache lines of sums
STRIP = 1024  # candidates that are scored at once
HELD = 50_000  # lists of best rows that a task keeps before it hands them on

BLOCK = "ids array<long>, labels array<long>, width int, planes int, bits binary"
ANCHOR_BLOCK = "anchor_ids array<long>, anchor_labels array<long>, anchor_width int, components array<long>, bounds array<long>"
PAIR = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


def _matrix(rows: pa.ListArray) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros, and so does the last group of eight."""
    sizes = np.diff(rows.offsets.to_numpy())
    width = -(-max(1, sizes.max(initial=0)) // 8) * 8
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """Two's-complement bits of integer vectors: plane, row, byte of eight dimensions."""
    count = int(np.maximum(vectors, ~vectors).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((vectors >> b & 1).astype(np.uint8), axis=1, bitorder="little") for b in range(count)])


def subset_sums(anchors: np.ndarray, kind=np.int64) -> np.ndarray:
    """For each group of eight dimensions and each subset of them, the sum of every anchor's components."""
    groups = anchors.T.reshape(-1, 8, len(anchors)).astype(kind)
    sums = np.zeros((len(groups), 256, len(anchors)), kind)
    for i in range(8):
        sums[:, 1 << i: 2 << i] = sums[:, : 1 << i] + groups[:, i, None]
    return sums


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all candidates (rows) with all anchors (columns)."""
    total = np.zeros((planes.shape[1], sums.shape[2]), sums.dtype)
    for number, plane in enumerate(planes[::-1]):
        total += total
        for table, index in zip(sums, plane.T, strict=False):
            # The highest plane holds the signs and counts negatively.
            (np.add if number else np.subtract)(total, table[index], out=total)
    return total


def _pack_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, CANDIDATES):
            rows = batch.slice(start, CANDIDATES)
            ids, labels = (rows[n].to_numpy(zero_copy_only=False) for n in ("vec_id", "label"))
            order, vectors = np.lexsort((ids, labels)), _matrix(rows["components"])
            if len(np.unique(ids)) < len(ids):  # exact copies count once
                first = np.unique(np.column_stack([ids, labels, vectors]), axis=0, return_index=True)[1]
                order = order[np.isin(order, first)]
            vectors = vectors[order]
            planes = bit_planes(vectors)
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[order]]), pa.array([labels[order]]), pa.array([vectors.shape[1]], pa.int32()),
                pa.array([len(planes)], pa.int32()), pa.array([planes.tobytes()]),
            ], ["ids", "labels", "width", "planes", "bits"])


def _pack_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ANCHORS):
            rows = batch.slice(start, ANCHORS)
            vectors = _matrix(rows["components"])
            yield pa.RecordBatch.from_arrays([
                pa.array([rows["vec_id"].to_numpy()]), pa.array([rows["label"].to_numpy()]), pa.array([vectors.shape[1]], pa.int32()),
                pa.array([vectors.ravel()]), pa.array([_matrix(rows["bounds"]).ravel()]),
            ], ["anchor_ids", "anchor_labels", "anchor_width", "components", "bounds"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Every meeting of a candidate block with an anchor block, as arrays."""
    for batch in batches:
        for i in range(batch.num_rows):
            value = lambda name: batch[name][i]
            array = lambda name: value(name).values.to_numpy()
            ids, anchor_ids, width = array("ids"), array("anchor_ids"), min(value("width").as_py(), value("anchor_width").as_py())
            planes = np.frombuffer(value("bits").as_buffer(), np.uint8).reshape(value("planes").as_py(), len(ids), -1)
            anchors = array("components").reshape(len(anchor_ids), -1)[:, :width]
            largest = float(np.abs(anchors).max(initial=0)) * 2.0 ** len(planes) * width
            yield (ids, array("labels"), planes[:, :, : width // 8], anchor_ids, array("anchor_labels"),
                   subset_sums(anchors, np.int32 if largest < 2 ** 31 else np.int64),
                   array("bounds").reshape(len(anchor_ids), -1))


class BestRows:
    """The ``count`` best rows of each anchor and positive over all blocks of a task."""

    def __init__(self, count: int):
        self.count, self.held = count, {}

    def add(self, key: tuple[int, int, int], ids: np.ndarray, score: np.ndarray) -> None:
        """``key`` is an anchor's id, its positive's id and that one's score."""
        if key in self.held:
            known, theirs = self.held[key]
            if len(known) == self.count and score[0] < theirs[-1]:
                return
            ids, score = np.concatenate([known, ids]), np.concatenate([theirs, score])
            order = np.lexsort((ids, ~score))
            ids, score = ids[order], score[order]
            new = np.concatenate([[True], (ids[1:] != ids[:-1]) | (score[1:] != score[:-1])])
            ids, score = ids[new][:self.count], score[new][:self.count]
        self.held[key] = ids, score

    def flush(self, least: int = 0) -> Iterator[pa.RecordBatch]:
        """Hand on all lists as columns of ``PAIR``, if there are more than ``least``."""
        if len(self.held) > least:
            keys, found = np.array(list(self.held), np.int64), list(self.held.values())
            counts = [len(ids) for ids, _ in found]
            columns = [np.repeat(keys[:, k], counts) for k in range(3)] + [np.concatenate([f[k] for f in found]) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PAIR.split(", ")])
            self.held.clear()


def _nearest_alike(count: int):
    """The best rows of each anchor's own label in each block; only that label's rows are scored."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestRows(count)
        for ids, labels, planes, anchor_ids, anchor_labels, sums, _ in _blocks(batches):
            for label in np.intersect1d(labels, anchor_labels):
                start, end = np.searchsorted(labels, label), np.searchsorted(labels, label, "right")
                mine = np.flatnonzero(anchor_labels == label)
                same = scores(planes[:, start:end], np.ascontiguousarray(sums[:, :, mine])).T
                for anchor, row in zip(anchor_ids[mine], same, strict=True):
                    others = np.flatnonzero(ids[start:end] != anchor)
                    best = others[np.argsort(~row[others], kind="stable")[:count]]
                    if len(best):
                        found.add((anchor, 0, 0), ids[start:end][best], row[best].astype(np.int64))
            yield from found.flush(HELD)
        yield from found.flush()
    return run


def _below_positives(count: int, low: int, high: int):
    """The best rows of other labels in each block whose scores lie in the range of each positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = BestRows(count)
        for ids, labels, planes, anchor_ids, anchor_labels, sums, bounds in _blocks(batches):
            order = np.argsort(ids, kind="stable")
            ids, labels, planes = ids[order], labels[order], planes[:, order]
            for start in range(0, len(ids), STRIP):
                part = slice(start, start + STRIP)
                for anchor, label, row, known in zip(anchor_ids, anchor_labels, scores(planes[:, part], sums).T, bounds, strict=True):
                    row = row.astype(np.int64)
                    positives = [(known[i], known[i + 1]) for i in range(1, 1 + 2 * known[0], 2)]
                    if not positives:
                        continue
                    # Whole bounds of score * 100 between low and high percent of the positive's.
                    ranges = [(-(-low * int(s) // 100), high * int(s) // 100) for _, s in positives]
                    inside = np.flatnonzero((row >= min(a for a, _ in ranges)) & (row <= max(b for _, b in ranges)) & (labels[part] != label))
                    inside = inside[np.argsort(~row[inside], kind="stable")]
                    falling = ~row[inside]
                    for (positive, score), (least, most) in zip(positives, ranges, strict=True):
                        first, end = np.searchsorted(falling, ~most), np.searchsorted(falling, ~least, "right")
                        best = inside[first:min(end, first + count)]
                        if len(best):
                            found.add((anchor, positive, score), ids[part][best], row[best])
            yield from found.flush(HELD)
        yield from found.flush()
    return run


def _best(pairs: DataFrame, count: int) -> DataFrame:
    """The highest scores of each anchor and positive, ties by id; a row that occurs twice counts once."""
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return pairs.withColumn("rank", F.dense_rank().over(order)).where(F.col("rank") <= count).distinct()


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of the anchors among ``rows`` (vec_id long, label int or long, embedding array).

    Components become ``floor(scale * x)``.  An anchor's positives are the
    ``positives`` best other rows of its label.  For each of them, the
    ``negatives`` best rows of other labels are returned whose score is ``low`` to
    ``high`` percent of the positive's, with their ``rank``; ties go to the smaller id.

    Rows with a null id, label, vector or component, or an infinite or NaN one,
    take no part.  Shorter vectors count as ending in zeros.  Exact copies of a row
    count once.  Scores wrap at 64 bits.  Other columns are ignored.  Anchors
    without positives, and positives without rows in range, have no result.
    """
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
    components = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    label = F.col("label").cast("long").alias("label")
    # Each part returns its best rows for every anchor, so there are no more parts than keep all cores busy.
    parts = 2 * rows.sparkSession.sparkContext.defaultParallelism

    packed = usable.select("vec_id", label, components.alias("components")).mapInArrow(_pack_candidates, BLOCK)
    candidates = saved(packed, "candidates").withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"))
    anchors = usable.where(is_anchor).select("vec_id", label, components.alias("components")).distinct()

    def met(anchors: DataFrame, search) -> DataFrame:
        everywhere = anchors.mapInArrow(_pack_anchors, ANCHOR_BLOCK).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        return candidates.repartition(parts, "part").join(everywhere.repartition(parts, "part"), "part").drop("part").mapInArrow(search, PAIR)

    nothing = F.array().cast("array<long>").alias("bounds")
    alike = saved(_best(met(anchors.select("*", nothing), _nearest_alike(positives)), positives), "positives")
    known = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.array("found_id", "score")).alias("found"))
    bounds = F.concat(F.array(F.size("found").cast("long")), F.flatten("found")).alias("bounds")
    below = met(anchors.join(known, "vec_id").select("vec_id", "label", "components", bounds), _below_positives(negatives, low, high))
    return _best(below, negatives).select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                                          "positive_score", F.col("score").alias("negative_score"))
