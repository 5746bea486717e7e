"""Find passages that nearly repeat one of an earlier document, by compact windows.

For each of a few hash functions, the shingle with the least hash in a passage is
its signature.  The Cartesian tree over the hashes tells how far each shingle
stays the least, so one compact window stands for all passages that it signs.
Passages that any function signs alike are compared: where the text around the
signature is the same, by a hash of it, and else shingle by shingle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import saved
from platewise.llm.words import mixed, shingles, text_slices

SHINGLE = 5
PASSAGE = 50  # words
FUNCTIONS = 4
SIMILARITY = 0.8
BLOCK_ROWS = 2000  # windows of one signature that a task compares at a time
MARKS = 1024  # places where a text marks the shingles around a signature
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def compact_windows(values: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, least, last) for every value that is the least of some ``width`` neighbours in its text.

    ``first`` and ``last`` bound the value's subtree in the text's Cartesian tree;
    of equal values the leftmost is the least.
    """
    longest = int(np.diff(offsets).max(initial=0))
    if longest < width:
        return (np.zeros(0, np.int64),) * 3
    tables = [values]  # tables[k][i] is the least of the 2**k values from i on
    while 2 << (len(tables) - 1) <= longest:
        step = 1 << (len(tables) - 1)
        tables.append(np.minimum(tables[-1][:-step], tables[-1][step:]))
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    level = width.bit_length() - 1
    least = np.minimum(tables[level][: len(values) - width + 1], tables[level][width - (1 << level):][: len(values) - width + 1])
    inside = np.arange(len(least)) + width <= offsets[owner[: len(least)] + 1]
    # Each run of equal window minima starts where its value enters, at the window's end, or a smaller one left.
    starts = np.flatnonzero(inside & np.concatenate([[True], (least[1:] != least[:-1]) | (owner[1: len(least)] != owner[: len(least) - 1])]))
    at, low = starts.copy(), least[starts]
    for k in range(level, -1, -1):  # go right while nothing is as small
        ahead = at + (1 << k) <= starts + width
        skip = ahead & (tables[k][np.minimum(at, len(tables[k]) - 1)] > low)
        at = np.where(skip, at + (1 << k), at)
    at = np.unique(at)
    low, begin, end = values[at], offsets[owner[at]], offsets[owner[at] + 1]
    first, last = at.copy(), at + 1
    for k in range(len(tables) - 1, -1, -1):
        step = 1 << k
        ok = (first - step >= begin) & (tables[k][np.clip(first - step, 0, len(tables[k]) - 1)] > low)
        first = np.where(ok, first - step, first)
        ok = (last + step <= end) & (tables[k][np.minimum(last, len(tables[k]) - 1)] >= low)
        last = np.where(ok, last + step, last)
    return first, at, last - 1


def near_copies(group: np.ndarray, doc: np.ndarray, around: np.ndarray, low: np.ndarray, high: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(row, earlier document, first and last start) of passages like one around the same signature in an earlier document.

    Rows are sorted by ``group`` (the signature), then ``doc``.  ``around`` holds the
    shingles about each signature, 0 where the text has none; ``low`` and ``high``
    bound the columns where the row's passages start.
    """
    need = 2 * SIMILARITY / (1 + SIMILARITY) * width  # two sets of this size are then similar enough
    rows, there = np.arange(len(doc)), around > 0
    starts = np.arange(around.shape[1] - width + 1)

    def enough(hits: np.ndarray) -> np.ndarray:
        sums = np.pad(np.cumsum(hits, 1, dtype=np.int32), ((0, 0), (1, 0)))
        return sums[:, width:] - sums[:, :-width] >= need

    new_group = np.concatenate([[True], group[1:] != group[:-1]])[: len(rows)]
    new_doc = new_group | np.concatenate([[True], doc[1:] != doc[:-1]])[: len(rows)]
    other = np.maximum.accumulate(np.where(new_group, rows, 0))
    end = np.maximum.accumulate(np.where(new_doc, rows, 0))

    # Most passages leave at once: too few of their shingles are in any earlier document of the group.
    # Shingles that share a place in the table only let more of them stay.
    bits = around.size.bit_length() + 1
    place = mixed((group.astype(np.uint64)[:, None] << np.uint64(32)) + around) >> np.uint64(64 - bits)
    least = np.zeros(1 << bits, np.int64)
    least[place.ravel()[::-1]] = np.repeat(rows, around.shape[1])[::-1]  # the first row is written last
    left = enough(there & (least[place] < end[:, None])) & (starts >= low[:, None]) & (starts <= high[:, None])

    held = ((rows.astype(np.uint64)[:, None] << np.uint64(32)) + np.sort(around, 1)).ravel()
    mark = (around >> np.uint64(1)) % np.uint64(MARKS)
    marked = np.zeros((len(rows), MARKS), bool)
    marked[rows[:, None], mark] = True
    out, done = [(np.zeros(0, np.int64),) * 4], np.zeros(len(rows), bool)
    own = rows[left.any(1)]
    while len(own := own[other[own] < end[own]]):
        for part in np.array_split(own, len(own) // 8192 + 1):
            # The marks of two texts tell most pairs apart; only the others are compared shingle by shingle.
            part = part[(there[part] & marked[other[part, None], mark[part]]).sum(1) >= need]
            wanted = (other[part].astype(np.uint64)[:, None] << np.uint64(32)) + around[part]
            at = np.minimum(np.searchsorted(held, wanted), len(held) - 1)
            alike = enough(there[part] & (held[at] == wanted)) & left[part]
            left[part] &= ~alike
            done[part] = ~left[part].any(1)
            edges = np.diff(np.pad(alike, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            (row, first), last = np.nonzero(edges == 1), np.nonzero(edges == -1)[1] - 1
            out.append((part[row], doc[other[part[row]]], first, last))
        other[own] += 1
        own = own[~done[own]]
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def joined_spans(doc: np.ndarray, earlier: np.ndarray, first: np.ndarray, last: np.ndarray,
                 width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of passage starts as spans of shingles, one for all that touch and have the same documents."""
    order = np.lexsort((first, earlier, doc))
    doc, earlier, first, end = doc[order], earlier[order], first[order], last[order] + width
    new = np.concatenate([[True], (doc[1:] != doc[:-1]) | (earlier[1:] != earlier[:-1])])[: len(doc)]
    base = np.cumsum(new) << 32  # keeps the running end of one pair of documents from the next
    reach = np.maximum.accumulate(end + base)
    fresh = np.flatnonzero(new | np.concatenate([[True], (first + base)[1:] > reach[:-1]])[: len(doc)])
    return doc[fresh], earlier[fresh], first[fresh], (reach - base)[np.append(fresh[1:], len(doc))[: len(fresh)] - 1]


def _spans(docs: DataFrame, passage: int) -> DataFrame:
    """Repeated passages of rows (doc_id, version, text): doc_id, version, earlier_doc_id, first_word, last_word."""
    width = passage - SHINGLE + 1
    reach = int(width / SIMILARITY) - 1  # a passage like one of this width has no shingle further from the signature
    passages = "signature long, doc_id long, version long, least int, low int, high int"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashes, offsets = shingles(pc.ascii_lower(pc.fill_null(batch["text"], "")), SHINGLE)
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(SHINGLE)), dtype=np.uint64)])
            for function in range(FUNCTIONS):
                first, at, last = compact_windows(mixed(hashes ^ mixed(np.array([function + 1], np.uint64))), offsets, width)
                owner = np.searchsorted(offsets, at, "right") - 1
                begin, end = offsets[owner], offsets[owner + 1]
                around = sums[np.minimum(at + reach + 1, end)] - sums[np.maximum(at - reach, begin)]
                places = [at, np.maximum(first, at - width + 1), np.minimum(at, last - width + 1)]
                rows = pa.array(owner)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mixed(hashes[at] + np.uint64(function)).view(np.int64)), batch["doc_id"].take(rows), batch["version"].take(rows),
                     *(pa.array((p - begin).astype(np.int32)) for p in places), pa.array(around.view(np.int64))],
                    ["signature", "doc_id", "version", "least", "low", "high", "around"])

    # All windows of a signature meet in one shuffle, and only those that another document shares are kept.
    signed = docs.mapInArrow(sign, f"{passages}, around long").repartition("signature")
    alike, signature = Window.partitionBy("signature", "around"), Window.partitionBy("signature")
    # Of windows with the same text around them, those of the first document stand for all.
    first = F.col("doc_id") == F.col("earlier_doc_id")
    shared = signed.withColumn("earlier_doc_id", F.min("doc_id").over(alike)).withColumns({
        "n": F.count(F.when(first, 1)).over(signature), "last_doc_id": F.max(F.when(first, F.col("doc_id"))).over(signature),
        "first_doc_id": F.min("doc_id").over(signature)})
    shared = saved(shared.where(~first | (F.col("first_doc_id") < F.col("last_doc_id"))).drop("around", "first_doc_id", "last_doc_id"), "shared-windows")
    same = shared.where(~first).select("doc_id", "version", "earlier_doc_id", "low", "high")
    differing = shared.where(first).drop("earlier_doc_id")
    tasks = differing.count() // BLOCK_ROWS * 2 + 1

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, max_bytes=4 << 20):
            hashes, offsets = shingles(pc.ascii_lower(batch["text"]), SHINGLE)
            windows = batch["windows"]
            owner, windows = pc.list_parent_indices(windows), pc.list_flatten(windows)
            at, rows = windows.field("least").to_numpy(), owner.to_numpy()
            for part in np.array_split(np.arange(len(at)), len(at) // 20_000 + 1):
                place = (offsets[rows[part]] + at[part])[:, None] + np.arange(-reach, reach + 1)
                inside = (place >= offsets[rows[part], None]) & (place < offsets[rows[part] + 1, None])
                around = np.where(inside, (hashes >> np.uint64(32))[np.clip(place, 0, len(hashes) - 1)] | np.uint64(1), 0).astype("<u4")
                picked = windows.take(pa.array(part))
                yield pa.RecordBatch.from_arrays(
                    [picked.field("signature"), *(batch[c].take(owner.take(pa.array(part))) for c in ("doc_id", "version")),
                     *(picked.field(c) for c in ("least", "low", "high", "n")), pa.array([a.tobytes() for a in around], pa.binary())],
                    ["signature", "doc_id", "version", "least", "low", "high", "n", "around"])

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["signature", "doc_id"])
        around = np.frombuffer(b"".join(block["around"]), "<u4").reshape(len(block), -1).astype(np.uint64)
        shift = block["least"].to_numpy() - reach  # of a column's place in the text
        row, earlier, first, last = near_copies(
            pd.factorize(block["signature"])[0], block["doc_id"].to_numpy(), around, block["low"].to_numpy() - shift, block["high"].to_numpy() - shift, width)
        return pd.DataFrame({"doc_id": block["doc_id"].to_numpy()[row], "version": block["version"].to_numpy()[row], "earlier_doc_id": earlier,
                             "low": first + shift[row], "high": last + shift[row]})

    by_text = differing.groupBy("doc_id", "version").agg(F.collect_list(F.struct("signature", "least", "low", "high", "n")).alias("windows"))
    near = docs.join(by_text, ["doc_id", "version"]).select("doc_id", "version", "text", "windows").mapInArrow(
        look_around, f"{passages}, n long, around binary")
    # Small groups share a task; a large one is cut, and every two of its parts meet in a task.
    cuts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    near = near.withColumn("cuts", cuts).withColumn("cut", F.pmod(F.xxhash64("doc_id"), F.col("cuts")))
    near = near.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    near = near.withColumn("block", F.when(F.col("cuts") == 1, F.pmod(F.xxhash64("signature"), F.lit(tasks))).otherwise(F.col("signature")))
    near = near.withColumn("part", F.when(F.col("cuts") > 1, F.least("cut", "with")).otherwise(-1)).withColumn("other_part", F.greatest("cut", "with"))
    near = near.select("block", "part", "other_part", "signature", "doc_id", "version", "least", "low", "high", "around")
    near = near.groupBy("block", "part", "other_part").applyInPandas(compare, "doc_id long, version long, earlier_doc_id long, low int, high int")

    def join_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pc.list_flatten(batch["found"])
            row, earlier, first, end = joined_spans(pc.list_parent_indices(batch["found"]).to_numpy().astype(np.int64),
                                                    *(found.field(c).to_numpy().astype(np.int64) for c in ("earlier_doc_id", "low", "high")), width)
            yield pa.RecordBatch.from_arrays(
                [*(batch[c].take(pa.array(row)) for c in ("doc_id", "version")), pa.array(earlier), *(pa.array(p.astype(np.int32)) for p in (first, end + SHINGLE - 2))],
                ["doc_id", "version", "earlier_doc_id", "first_word", "last_word"])

    found = same.union(near).groupBy("doc_id", "version").agg(F.collect_list(F.struct("earlier_doc_id", "low", "high")).alias("found"))
    return found.mapInArrow(join_spans, "doc_id long, version long, earlier_doc_id long, first_word int, last_word int")


def repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """Per repeated passage: doc_id, earlier_doc_id, first_word and last_word.

    A passage of ``passage`` words or more is repeated if a document with a
    smaller id has one like it; one such document is named for each part of it.
    Between texts of one id and for rows without an id nothing is reported.
    Null and short texts have none.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null")
    return _spans(docs, passage).drop("version")


def cut_words(text: str | None, spans: list | None) -> str | None:
    """A text without the words in the spans [first, last], and without the space behind them."""
    if not text or not spans:
        return text
    edges = [m.start() for m in WORD.finditer(text)] + [len(text)]
    out, at = [], 0
    for first, last in sorted(map(tuple, spans)):
        out.append(text[at: max(edges[first], at)])
        at = max(at, edges[last + 1])
    return "".join(out) + text[at:]


def without_repeated_passages(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """``docs`` with repeated passages cut from the later texts; all rows and other columns stay."""
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("version"), "text").where("doc_id is not null")
    spans = _spans(texts, passage).groupBy(F.col("doc_id").alias("of_doc"), F.col("version").alias("of_text")).agg(
        F.collect_set(F.array("first_word", "last_word")).alias("spans"))
    spans = saved(spans, "repeated-spans")  # the search leaves the disks before whole texts are shuffled
    columns = docs.columns
    own = [f"own_{i}" for i in range(len(columns))]  # names that no column added here has
    doc_id, text = own[columns.index("doc_id")], own[columns.index("text")]
    marked = docs.toDF(*own).join(spans, (F.col(doc_id) == F.col("of_doc")) & (F.xxhash64(text) == F.col("of_text")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([cut_words(t, s) for t, s in zip(batch[text].to_pylist(), batch["spans"].to_pylist(), strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays([texts if c == text else batch[c] for c in own], columns)

    return marked.select(*own, "spans").mapInArrow(cut, docs.schema)
