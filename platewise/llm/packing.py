"""Pack tokenised documents into training sequences of a fixed length.

Documents are tokenised where they lie; only their lengths move.  A sequence
length bounds how many distinct lengths there are, so the whole corpus reduces
to a small histogram.  Bin completion turns it into a plan: around the largest
length left, branch and bound looks for the filling that wastes least, and the
filling is repeated as often as its lengths last.  Every document then finds its
sequence and offset from its length and its rank among equally long ones.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.storage import saved
from platewise.llm.words import split_words, text_slices

MARK = "\0"  # set between words that are tokenised in one call
CACHED_WORDS = 1_000_000  # per Python worker
ROWS_PER_BUCKET = 20_000
MOST_TRIED = 12  # lengths in a filling up to which alternatives are tried; best fit continues beyond


class WordTokenizer:
    """Token ids of words, for tokenisers that lower case, part letters from
    punctuation and never merge across white space."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.cache: dict[str, bytes] = {}
        self.mark = self.tokenizer.encode(MARK, add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> list[bytes]:
        """Tokenise words in long joined texts, where a known token marks each boundary."""
        if len(self.mark) != 1 or any(MARK in w for w in words):
            found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
            return [np.array(x.ids, "<u4").tobytes() for x in found]
        groups = [f" {MARK} ".join(words[i: i + 1000]) for i in range(0, len(words), 1000)]
        out = []
        for found in self.tokenizer.encode_batch_fast(groups, add_special_tokens=False):
            ids = np.array(found.ids, "<u4")
            edges = np.flatnonzero(ids == self.mark[0])
            raw, starts = ids.tobytes(), [0, *(edges + 1).tolist()]
            out += [raw[4 * a: 4 * b] for a, b in zip(starts, [*edges.tolist(), len(ids)], strict=True)]
        return out

    def ids(self, words: pa.StringArray) -> list[bytes]:
        """Little-endian 32-bit ids of each word.

        ASCII capitals and one full stop or comma after a letter or digit are
        split off first: the tokeniser lowers the former and always parts the
        latter, and far fewer distinct words remain.
        """
        words = pc.ascii_lower(words)
        core = pc.utf8_slice_codeunits(words, 0, -1)
        apart = pc.match_substring_regex(words, r"[\p{L}\p{N}][.,]$")
        encoded = pc.if_else(apart, core, words).dictionary_encode()
        ends = pc.if_else(apart, pc.utf8_slice_codeunits(words, -1), "").dictionary_encode()
        cores, tails = (self._cached(x.dictionary.to_pylist()) for x in (encoded, ends))
        return [cores[i] + tails[j] for i, j in zip(encoded.indices.to_pylist(), ends.indices.to_pylist(), strict=True)]

    def _cached(self, words: list[str]) -> list[bytes]:
        found = [self.cache.get(w) for w in words]
        missing = [i for i, x in enumerate(found) if x is None]
        odd = [i for i in missing if MARK in words[i]]
        for group in ([i for i in missing if MARK not in words[i]] if odd else missing), odd:
            for i, ids in zip(group, self._encode([words[i] for i in group]) if group else [], strict=True):
                found[i] = ids
        if len(self.cache) + len(missing) > CACHED_WORDS:
            self.cache.clear()
        self.cache.update((words[i], found[i]) for i in missing[:CACHED_WORDS])
        return found


_TOKENIZERS: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokeniser for each Python worker, kept between tasks."""
    key = zlib.crc32(definition.encode())
    if key not in _TOKENIZERS:
        _TOKENIZERS.clear()
        _TOKENIZERS[key] = WordTokenizer(definition)
    return _TOKENIZERS[key]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, length: int, end_id: int) -> DataFrame:
    """Per piece of a document: doc_id, piece, start, length, ids_crc32.

    A document is its tokens and ``end_id``; null and empty texts are just that
    id.  Only documents over ``length`` tokens are cut, into pieces of it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition)
        for batch in text_slices(batches, max_bytes=8 << 20):
            words = split_words(batch["text"])
            coded = tokenizer.ids(words.distinct)
            size = np.array([len(x) // 4 for x in coded], np.int64)
            flat = np.frombuffer(b"".join(coded), "<u4")
            first = np.cumsum(size) - size
            sizes = size[words.index]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            tokens = flat[np.repeat(first[words.index] - ends[:-1], sizes) + np.arange(ends[-1])]
            edges, out = ends[words.offsets], []
            for doc, a, b in zip(batch["doc_id"].to_pylist(), edges[:-1], edges[1:], strict=True):
                ids = np.append(tokens[a:b], np.uint32(end_id)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start: start + length]
                    out.append((doc, piece, start, len(part), zlib.crc32(part)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long")


def best_filling(lengths: list[int], left: dict[int, int], room: int, budget: int = 4000) -> list[int]:
    """Lengths, largest first, that fill ``room`` with least waste.

    The first incumbent is the best-fit filling.  Branch and bound then replaces
    it by any filling with less waste; the last length of a filling is always the
    largest that fits, since a smaller one would be dominated.  The search ends at
    a perfect filling, when nothing is left to try, or after ``budget`` fillings.
    """
    best: list[int] = []
    waste = room
    tried = 0
    stack: list[tuple[list[int], int, int]] = [([], room, len(lengths))]
    while stack and waste and tried < budget:
        chosen, space, below = stack.pop()
        at = min(bisect_right(lengths, space), below)
        while at and chosen.count(lengths[at - 1]) >= left[lengths[at - 1]]:
            at -= 1
        tried += 1
        if not at:
            if space < waste:
                best, waste = chosen, space
            continue
        length = lengths[at - 1]
        # Without this length, the rest of the filling holds at most this much.
        most = (MOST_TRIED - len(chosen)) * lengths[at - 2] if at > 1 else 0
        if space - most < waste and len(chosen) < MOST_TRIED:
            stack.append((chosen, space, at - 1))
        stack.append(([*chosen, length], space - length, at))
    return best


def packing_plan(histogram: dict[int, int], length: int) -> np.ndarray:
    """Rows (document length, first rank, copies per sequence, first sequence, first offset), sorted.

    Documents of one length are ranked from 0; those from a row's first rank on
    fill its sequences one after another, ``copies`` in each.
    """
    left = {n: c for n, c in histogram.items() if c > 0}
    lengths, used, rows, sequence = sorted(left), dict.fromkeys(left, 0), [], 0
    while lengths:
        largest = lengths[-1]
        left[largest] -= 1
        filling = [largest, *best_filling(lengths, left, length - largest)]
        left[largest] += 1
        copies = {n: filling.count(n) for n in filling}
        times = min(left[n] // c for n, c in copies.items())
        offset = 0
        for n, c in copies.items():
            rows.append((n, used[n], c, sequence, offset))
            used[n] += times * c
            left[n] -= times * c
            offset += n * c
        sequence += times
        lengths = [n for n in lengths if left[n]]
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.  Each
    row of ``docs`` is packed once, repeated rows and null ids included; an empty
    table gives no rows.
    """
    pieces = saved(tokenized_pieces(docs, tokenizer_file, length, end_id), "pieces")
    histogram = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}
    plan = packing_plan(histogram, length)

    # Ranks within one length, counted in buckets so that no length meets in one task.
    buckets = sum(histogram.values()) // ROWS_PER_BUCKET + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(buckets)))
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    first = pieces.groupBy("length", "bucket").count().select("length", "bucket", before.alias("first"))
    nth = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")) - 1
    ranked = pieces.withColumn("nth", nth).join(first, ["length", "bucket"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = np.int64(1) << 40  # more documents of one length than a table can hold
        keys = plan[:, 0] * span + plan[:, 1]
        for batch in batches:
            size, rank = (batch[c].to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            _, from_rank, copies, sequence, offset = plan[np.searchsorted(keys, size * span + rank, "right") - 1].T
            nth = rank - from_rank
            arrays = [*(batch[c] for c in names), pa.array(sequence + nth // copies), pa.array(offset + nth % copies * size)]
            yield pa.RecordBatch.from_arrays(arrays, [*names, "sequence_id", "offset"])

    names = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return ranked.select(*names, (F.col("first") + F.col("nth")).alias("rank")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
