"""Remove long byte strings that an earlier document has too, with a logarithmic suffix index.

Every string of ``length`` bytes is filed under the smallest hash among the short
grams in it, so equal strings meet in one part of the index wherever they occur,
and neighbouring strings travel together as one stretch of text.  A part takes
its stretches batch by batch: each batch becomes a sorted array of suffixes,
which is merged with the arrays before it whenever they are of like size.  Few
arrays remain, and scanning them tells the earliest document for any string.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.storage import saved
from platewise.llm.words import mixed, text_slices

GRAM = 12
LONGEST_STRETCH = 48  # strings that start in one stretch
BYTES_PER_PART = 4 << 20
BATCH_STRINGS = 1 << 20  # sorted at a time; many small batches would be merged again and again
FACTOR = 0x9E3779B97F4A7C15
HASH_BLOCK = 1 << 14
BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


@cache
def _powers(factor: int, count: int) -> np.ndarray:
    """1, factor, factor**2, ... modulo 2**64."""
    powers = np.full(count, factor, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


def rolling_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of every substring of ``size`` bytes, from sums over blocks that fit a processor's cache."""
    out = np.empty(max(len(raw) - size + 1, 0), np.uint64)
    powers, inverses = _powers(FACTOR, HASH_BLOCK + size), _powers(pow(FACTOR, -1, 1 << 64), HASH_BLOCK)
    for at in range(0, len(out), HASH_BLOCK):
        part = raw[at: at + HASH_BLOCK + size - 1]
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(BYTE_CODES[part] * powers[: len(part)], dtype=np.uint64)])
        out[at: at + HASH_BLOCK] = mixed((sums[size:] - sums[:-size]) * inverses[: len(sums) - size])
    return out


def sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values, width = np.minimum(values[:-width], values[width:]), 2 * width
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All of starts[i], starts[i] + 1, ... for counts[i] places, one after another."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


class SuffixLevels:
    """Sorted suffixes with the earliest document of each, in arrays of growing size."""

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    @staticmethod
    def _distinct(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        return keys[first], np.minimum.reduceat(docs, first) if len(first) else docs

    def add(self, keys: np.ndarray, docs: np.ndarray) -> None:
        """Take in sorted suffixes."""
        level = self._distinct(keys, docs)
        while self.levels and len(self.levels[-1][0]) <= 2 * len(level[0]):
            other = self.levels.pop()
            keys, docs = np.concatenate([other[0], level[0]]), np.concatenate([other[1], level[1]])
            order = np.argsort(keys, kind="stable")
            level = self._distinct(keys[order], docs[order])
        self.levels.append(level)

    def earliest(self, keys: np.ndarray) -> np.ndarray:
        """The earliest document with each suffix; sorted keys scan the arrays in step."""
        found = np.full(len(keys), np.iinfo(np.int64).max)
        for level, docs in self.levels:
            at = np.minimum(np.searchsorted(level, keys), max(len(level) - 1, 0))
            if len(level):
                found = np.where(level[at] == keys, np.minimum(found, docs[at]), found)
        return found


def _spans_by_document(owner: np.ndarray, start: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, bytes]]:
    """Each owner with its spans as packed 64-bit pairs."""
    order = np.argsort(owner, kind="stable")
    owners, first = np.unique(owner[order], return_index=True)
    packed = np.stack([start[order], end[order]], 1).astype("<i8")
    for o, part in zip(owners.tolist(), np.split(packed, first[1:]), strict=bool(len(owners))):
        yield o, part.tobytes()


def repeated_spans(docs: DataFrame, length: int, parts: int) -> DataFrame:
    """Spans (doc_id, version, spans) of bytes in strings that start in an earlier document too.

    ``version`` is a hash of the text and tells apart rows that share an id.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in text_slices(batches, max_bytes=8 << 20):
            texts = pc.cast(batch["text"], pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
            raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
            offsets = offsets - offsets[0]
            if len(raw) < length:
                continue
            least = sliding_least(rolling_hashes(raw, GRAM), length - GRAM + 1)
            # Strings that start in the last bytes of a document would cross into the next.
            edges = np.concatenate([offsets[:-1], np.maximum(offsets[1:] - length + 1, offsets[:-1])])
            change = np.ones(len(least), bool)
            change[1:] = least[1:] != least[:-1]
            change[edges[edges < len(least)]] = True
            first = np.flatnonzero(change)
            count = np.diff(np.append(first, len(least)))
            owner = np.searchsorted(offsets, first, "right") - 1
            usable = first + length <= offsets[owner + 1]
            first, count, owner = first[usable], count[usable], owner[usable]
            pieces = -(-count // LONGEST_STRETCH)
            nth = spread(np.zeros(len(first), np.int64), pieces)
            first, owner = np.repeat(first, pieces) + nth * LONGEST_STRETCH, np.repeat(owner, pieces)
            count = np.minimum(np.repeat(count, pieces) - nth * LONGEST_STRETCH, LONGEST_STRETCH)
            if not len(first):
                continue
            ids = batch["order_id"].to_numpy()
            strings = rolling_hashes(raw, length)
            content = mixed(strings[first] + mixed(strings[first + count - 1] + count.astype(np.uint64)))
            del strings
            # Of equal stretches, those of later documents are settled here.
            order = np.argsort(content)
            starts = np.flatnonzero(np.concatenate([[True], np.diff(content[order]) != 0]))
            earliest = np.minimum.reduceat(ids[owner[order]], starts)
            settled = np.zeros(len(first), bool)
            settled[order] = ids[owner[order]] > np.repeat(earliest, np.diff(np.append(starts, len(order))))
            versions = batch["version"].to_numpy()
            own, at, n = owner[settled], first[settled], count[settled]
            found = list(_spans_by_document(own, at - offsets[own], at - offsets[own] + n - 1 + length))
            rows = [o for o, _ in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(len(found)) % parts, pa.int64()), pa.array(ids[rows], pa.int64()), pa.array(versions[rows], pa.int64()),
                pa.array([s for _, s in found], pa.binary()), pa.nulls(len(found), pa.binary())], names)
            first, count, owner = first[~settled], count[~settled], owner[~settled]
            gram = least[first]
            part = (gram % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            out = []
            for p, own in zip(*_groups(part[order], order), strict=True):
                n, start = count[own], first[own]
                rows = owner[own]
                text = raw[spread(start, n + length - 1)]
                head = np.array([len(own)], "<i8").tobytes() + (gram[own] // np.uint64(parts)).astype("<u4").tobytes()
                used, code = np.unique(rows, return_inverse=True)
                places = np.concatenate([[len(used)], ids[used], versions[used]]).astype("<i8").tobytes()
                body = b"".join([places, code.astype("<i4").tobytes(), (start - offsets[rows]).astype("<i4").tobytes(), n.astype("u1").tobytes(), text.tobytes()])
                out.append((int(p), head, pack(body)))
            nothing = pa.array(np.zeros(len(out), np.int64))
            yield pa.RecordBatch.from_arrays([
                pa.array([o[0] for o in out], pa.int64()), nothing, nothing,
                pa.array([o[1] for o in out], pa.binary()), pa.array([o[2] for o in out], pa.binary())], names)

    def find(part: pd.DataFrame) -> pd.DataFrame:
        out = [part[part["stretches"].isna()][["doc_id", "version", "spans"]]]
        part = part[part["stretches"].notna()]
        grams = [np.frombuffer(x, "<u4", offset=8) for x in part["spans"]]
        if grams:
            _, place, used = np.unique(np.concatenate(grams), return_inverse=True, return_counts=True)
            shared = np.split(used[place] > 1, np.cumsum([len(gram) for gram in grams])[:-1])
            index, batches = SuffixLevels(), []
            for batch in _large_batches(_suffixes(zstandard.decompress(packed), wanted, length)
                                        for wanted, packed in zip(shared, part["stretches"], strict=True)):
                batches.append(batch)
                keys, count, own, _, ids, _ = batch
                order = np.argsort(keys)
                batches[-1] = (order, *batches[-1])
                index.add(keys[order], np.repeat(ids[own], count)[order])
            for order, keys, count, own, start, ids, versions in batches:
                earliest = np.empty(len(keys), np.int64)
                earliest[order] = index.earliest(keys[order])
                again = np.flatnonzero(earliest < np.repeat(ids[own], count))
                end = np.cumsum(count)
                stretch = np.searchsorted(end, again, "right")
                run = np.concatenate([[True], (np.diff(again) > 1) | (np.diff(stretch) > 0)])[: len(again)]
                at, who = again + (start - end + count)[stretch], own[stretch]
                edge = np.flatnonzero(run)
                last = np.append(edge[1:], len(again))[: len(edge)] - 1
                found = list(_spans_by_document(who[edge], at[edge], at[last] + length))
                rows = [o for o, _ in found]
                out.append(pd.DataFrame({"doc_id": ids[rows], "version": versions[rows], "spans": [s for _, s in found]}))
        return pd.concat(out).astype({"doc_id": "int64", "version": "int64"})

    names = ["part", "doc_id", "version", "spans", "stretches"]
    stretches = docs.select("order_id", "version", "text").mapInArrow(
        cut, "part long, doc_id long, version long, spans binary, stretches binary")
    return stretches.groupBy("part").applyInPandas(find, "doc_id long, version long, spans binary")


def _groups(sorted_keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    keys, first = np.unique(sorted_keys, return_index=True)
    return keys, np.split(values, first[1:]) if len(keys) else []


def _suffixes(body: bytes, wanted: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Hashes of the strings that start in the wanted stretches, and where those lie."""
    docs, n = int(np.frombuffer(body, "<i8", 1)[0]), len(wanted)
    ids, versions = np.frombuffer(body, "<i8", 2 * docs, 8).reshape(2, docs)
    at = 8 + 16 * docs
    own, start = np.frombuffer(body, "<i4", n, at), np.frombuffer(body, "<i4", n, at + 4 * n)
    count = np.frombuffer(body, "u1", n, at + 8 * n).astype(np.int64)
    text = np.frombuffer(body, np.uint8, offset=at + 9 * n)
    size = count + length - 1
    own, start, count, first = own[wanted], start[wanted].astype(np.int64), count[wanted], (np.cumsum(size) - size)[wanted]
    text = text[spread(first, count + length - 1)]
    first = np.cumsum(count + length - 1) - (count + length - 1)
    keys = rolling_hashes(text, length)[spread(first, count)] if len(text) else np.zeros(0, np.uint64)
    return keys, count, own, start, ids, versions


def _large_batches(batches: Iterator[tuple[np.ndarray, ...]], strings: int = BATCH_STRINGS) -> Iterator[tuple[np.ndarray, ...]]:
    """Results of ``_suffixes`` put together until they hold ``strings`` strings or more."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += len(batch[0])
        if held >= strings:
            yield _together(waiting)
            waiting, held = [], 0
    if waiting:
        yield _together(waiting)


def _together(batches: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    keys, count, own, start, ids, versions = zip(*batches, strict=True)
    before = np.cumsum([0, *map(len, ids)])  # documents of the batches before
    own = [o + b for o, b in zip(own, before[:-1], strict=True)]
    return tuple(np.concatenate(c) for c in (keys, count, own, start, ids, versions))


def remove_repeats(docs: DataFrame, length: int = 50, bytes_per_part: int = BYTES_PER_PART, with_text: bool = False) -> DataFrame:
    """Every document without the bytes that earlier documents hold in strings of ``length`` bytes.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256, and ``kept``
    with the bytes left if ``with_text`` is set.  Documents are ordered by
    doc_id; rows without one come last and nothing is removed between rows of
    one id.  Null texts are empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("order_id", F.coalesce("doc_id", F.lit((1 << 63) - 1))).withColumn("version", F.xxhash64("text"))
    total = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    found = saved(repeated_spans(docs, length, total // bytes_per_part + 1), "repeated-spans")
    spans = found.groupBy("doc_id", "version").agg(F.collect_list("spans").alias("spans")).withColumnRenamed("doc_id", "order_id")

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, own in zip(batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
                kept, spans = text, []
                if own:
                    edges = np.unique(np.frombuffer(b"".join(own), "<i8").reshape(-1, 2), axis=0)
                    reach = np.maximum.accumulate(edges[:, 1])
                    fresh = np.flatnonzero(np.concatenate([[True], edges[1:, 0] > reach[:-1]]))
                    spans = list(zip(edges[fresh, 0].tolist(), reach[np.append(fresh[1:], len(edges)) - 1].tolist(), strict=True))
                    kept = b"".join(text[a:b] for a, b in zip([0, *(e for _, e in spans)], [*(s for s, _ in spans), len(text)], strict=True))
                out.append((len(text), len(text) - len(kept), len(spans), hashlib.sha256(kept).hexdigest(), kept))
            columns = [batch["doc_id"], *(pa.array(list(c)) for c in zip(*out, strict=True))]
            yield pa.RecordBatch.from_arrays(columns[: 6 if with_text else 5], names[: 6 if with_text else 5])

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    return docs.join(spans, ["order_id", "version"], "left").select("doc_id", "text", "spans").mapInArrow(
        strip, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)
