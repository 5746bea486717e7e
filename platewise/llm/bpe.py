"""Encode texts as byte-pair tokens and decode them again.

Texts repeat their words, so the distinct words of a task are merged, all words of
one length together.  A word is a row of contiguous arrays: the parts between its
boundaries and, beside them, the rank of joining each part with the next.  The
lowest rank of a row names the next boundary to delete; only the ranks on both
sides of it change.  Words of more than ``SHORT`` characters, for which such scans
grow too long, use a heap instead.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.words import split_words, text_slices

SHORT = 100
NEVER = 1 << 30  # the rank of a pair that no merge joins
CACHED_WORDS = 300_000  # per Python worker
SLICE_BYTES = 2 << 20


class Merges:
    """The ranks of joining two parts, and the part that each join makes; parts are token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.span = max(vocabulary.values()) + 1
        self.pairs = pd.Index([vocabulary[a] * self.span + vocabulary[b] for a, b in merges])
        self.joined = np.array([vocabulary[a + b] for a, b in merges], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        found = self.pairs.get_indexer((left * self.span + right).ravel()).reshape(left.shape)
        return np.where(found < 0, NEVER, found)

    def merge_short(self, parts: np.ndarray) -> list[list[int]]:
        """Token ids of words of one length, one a row; equal ranks join from the left."""
        out: list[list[int]] = [[]] * len(parts)
        rows, ranks = np.arange(len(parts)), self.ranks(parts[:, :-1], parts[:, 1:])
        while len(rows):
            each = np.arange(len(rows))
            place = ranks.argmin(1) if ranks.shape[1] else np.zeros(len(rows), int)
            least = ranks[each, place] if ranks.shape[1] else np.full(len(rows), NEVER)
            done = least == NEVER
            for row, ids in zip(rows[done].tolist(), parts[done].tolist(), strict=True):
                out[row] = ids
            if done.all():
                break
            rows, parts, ranks, place, least = (x[~done] for x in (rows, parts, ranks, place, least))
            each = np.arange(len(rows))
            parts[each, place] = self.joined[least]
            columns = np.arange(parts.shape[1])
            parts = parts[columns != place[:, None] + 1].reshape(len(rows), -1)
            ranks = ranks[columns[:-1] != place[:, None]].reshape(len(rows), -1)
            for side in (place - 1, place):
                there = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                at = side[there]
                ranks[there, at] = self.ranks(parts[there, at], parts[there, at + 1])
        return out

    def merge_long(self, parts: list[int]) -> list[int]:
        """The same for one long word, in time nearly in proportion to its length."""
        after, before, last = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1)), len(parts)
        ranks = self.ranks(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(rank, i, parts[i], parts[i + 1]) for i, rank in enumerate(ranks) if rank != NEVER]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j == last or parts[j] != right:
                continue
            parts[i], parts[j], after[i] = int(self.joined[rank]), -1, after[j]
            if after[i] < last:
                before[after[i]] = i
            for a in (before[i], i):
                if a >= 0 and after[a] < last:
                    found = self.pairs.get_indexer([parts[a] * self.span + parts[after[a]]])[0]
                    if found >= 0:
                        heapq.heappush(heap, (int(found), a, parts[a], parts[after[a]]))
        return [part for part in parts if part >= 0]


class Encoder:
    """Token ids of texts, for tokeniser definitions (JSON) that lower case, part letters and
    digits from punctuation, and never merge across white space."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        model = json.loads(definition)["model"]
        self.vocabulary, ending = model["vocab"], model["end_of_word_suffix"] or ""
        self.merges = Merges(self.vocabulary, model["merges"])
        rules = Tokenizer.from_str(definition)
        self.normal, self.pieces = rules.normalizer.normalize_str, rules.pre_tokenizer.pre_tokenize_str
        self.special = {token.content: i for i, token in rules.get_added_tokens_decoder().items()}
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        letters = [c for c in self.vocabulary if len(c) == 1]
        self.inner = np.zeros(max(map(ord, letters)) + 1, np.int64)
        self.final = self.inner.copy()
        for c in letters:
            self.inner[ord(c)], self.final[ord(c)] = self.vocabulary[c], self.vocabulary[c + ending]
        self.known: dict[str, list[int]] = {}

    def _merged(self, pieces: list[str]) -> list[list[int]]:
        """Ids of pieces, whose last character carries the mark of a word's end."""
        lengths = defaultdict(list)
        for i, piece in enumerate(pieces):
            lengths[len(piece)].append(i)
        out: list[list[int]] = [[]] * len(pieces)
        for length, places in lengths.items():
            codes = np.frombuffer("".join([pieces[i] for i in places]).encode("utf-32-le"), "<u4").reshape(-1, length)
            parts = self.inner[codes]
            parts[:, -1] = self.final[codes[:, -1]]
            found = self.merges.merge_short(parts) if length <= SHORT else map(self.merges.merge_long, parts.tolist())
            for i, ids in zip(places, found, strict=True):
                out[i] = ids
        return out

    def words(self, words: list[str]) -> list[list[int]]:
        """Ids of words without white space; special tokens inside them count as such."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        missing = [w for w in words if w not in self.known]
        pieces, owners = [], []
        for word in missing:
            self.known[word] = []
            for part in self.apart.split(word) if "<" in word else [word]:
                found = [part] if part in self.special else [p for p, _ in self.pieces(self.normal(part))] if part else []
                pieces += found
                owners += [word] * len(found)
        plain = iter(self._merged([p for p in pieces if p not in self.special]))
        for word, piece in zip(owners, pieces, strict=True):
            self.known[word] = self.known[word] + ([self.special[piece]] if piece in self.special else next(plain))
        return [self.known[w] for w in words]

    def texts(self, texts: pa.Array) -> pa.ListArray:
        """Ids of every text.

        ASCII capitals and one full stop or comma after a letter or digit are
        taken off first, as the rules would do, so that fewer distinct words remain.
        """
        found = split_words(texts)
        words = pc.if_else(pc.match_substring(found.distinct, "<"), found.distinct, pc.ascii_lower(found.distinct))
        apart = pc.match_substring_regex(words, r"[\p{L}\p{N}][.,]$")
        cores = pc.if_else(apart, pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        tails = pc.if_else(apart, pc.utf8_slice_codeunits(words, -1), "").dictionary_encode()
        ids = pa.array(self.words(cores.dictionary.to_pylist()) + self.words(tails.dictionary.to_pylist()), pa.list_(pa.int32()))
        halves = np.stack([cores.indices.to_numpy(), tails.indices.to_numpy() + len(cores.dictionary)], 1)
        index = halves[found.index].ravel()
        lengths = pc.list_value_length(ids).to_numpy(zero_copy_only=False)[index]
        ends = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])[2 * found.offsets]
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids.take(pa.array(index)).flatten())


def _read(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode(docs: DataFrame, tokenizer: str, column: str = "text", into: str = "ids") -> DataFrame:
    """Add every text's token ids; ``tokenizer`` is the path of a tokeniser definition that the driver reads.

    Texts are read whole.  A null, empty or blank text has no ids; equal texts
    have equal ones.  Other columns stay as they are, but one named like
    ``into`` is replaced.  A task holds 2 MB of texts at a time, or one longer text.
    """
    definition = _read(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        for batch in text_slices(batches, column, SLICE_BYTES):
            yield _with(batch, into, encoder.texts(batch[column]))

    return _mapped(docs, run, into, "array<int>")


def decode(docs: DataFrame, tokenizer: str, column: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text of every row's token ids: its tokens, word ends marked, joined by spaces.

    Null or no ids give an empty text.  A column named like ``into`` is replaced.
    """
    definition = _read(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(definition)
        names = {i: token for token, i in (encoder.vocabulary | encoder.special).items()}
        tokens = pa.array([names.get(i) for i in range(max(names) + 1)], pa.string())
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = pc.fill_null(part[column], pa.scalar([], part[column].type))
                lists = pa.ListArray.from_arrays(pc.subtract(ids.offsets, ids.offsets[0]), tokens.take(ids.flatten()))
                yield _with(part, into, pc.binary_join(lists, " "))

    return _mapped(docs, run, into, "string")


def _with(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in kept), values], [*kept, name])


def _mapped(docs: DataFrame, run, into: str, kind: str) -> DataFrame:
    schema = docs.drop(into).withColumn(into, F.lit(None).cast(kind)).schema
    return docs.mapInArrow(run, schema)
