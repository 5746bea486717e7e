"""Find benchmark questions in documents, also when their numbers or names were changed.

Words become template tokens: numbers, units after numbers and names turn into
typed placeholders.  Windows of template tokens of all documents are looked up
among those of the benchmark.  A capital that starts a sentence may or may not be
a name's, so such words are looked up either way.  A question counts as found if
most of its windows are there and each of its values has one value in their place.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.words import mixed, split_words, text_slices, word_hashes

WINDOW = 8
ITEMS_PER_PASS = 20_000  # benchmark items that tasks hold in memory at a time
UNITS = ("%", "km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "h", "min", "s", "km/h", "mph", "miles", "feet", "inches",
         "pounds", "hours", "minutes", "seconds", "days", "weeks", "years", "dollars", "euros", "cents", "$", "€", "£")
#: Words that often start a sentence and are no names.
OPENERS = tuple("""a an the this that these those there here it its he she they we you i his her their our your my
    what which who whom whose when where why how if in on at of for from to by with after before during while since and or but so then
    is are was were do does did has have had can could will would should may let find each every all some no not one two
    der die das ein eine wer was wie wo wann warum welche welcher welches wenn es er sie wir ihr ist sind hat im am
    le la les un une des qui que quoi quel quelle quels quelles comment quand pourquoi combien si il elle ils elles nous vous est dans en
    el los las una unos unas quién qué cuál cuándo dónde cómo cuánto cuántos cuántas es son""".split())
NUMBER, UNIT, NAME = mixed(np.arange(1, 4, dtype=np.uint64))
BASE = np.uint64(0x9E3779B97F4A7C15)  # of the windows' polynomial hashes


class Templates:
    """Template tokens of texts by ``offsets``, with their ``values``.

    ``slots`` marks those whose value may change, ``starts`` those that start a
    sentence with a capital: their token is the word, and may be a name instead.
    """

    def __init__(self, texts: pa.Array):
        # A line break ends a sentence, as a full stop does.
        words = split_words(pc.replace_substring(pc.fill_null(texts.cast(pa.string()), ""), "\n", " \x1f "))
        plain = pc.utf8_trim(pc.utf8_lower(words.distinct), " .,;:!?\"'()")
        test = lambda pattern, of=plain: pc.match_substring_regex(of, pattern).to_numpy(zero_copy_only=False)
        value = word_hashes(plain)
        number, unit = test(r"^[+\-$€£]?\p{N}[\p{N}.,:/]*%?$"), np.isin(value, word_hashes(pa.array(UNITS)))
        capital, ends, mark = test(r"^[\"'(]*\p{Lu}", words.distinct), test(r"[.!?:][\"')]*$", words.distinct), test("^\x1f$", words.distinct)
        use = words.index
        before = np.concatenate([[len(value)], use[:-1]])
        before[words.offsets[:-1][words.offsets[:-1] < len(use)]] = len(value)  # a text's first word follows a sentence's end
        capital &= ~number & ~np.isin(value, word_hashes(pa.array(OPENERS)))
        starts = capital[use] & np.append(ends | mark, True)[before]
        names = capital[use] & ~starts
        units = unit[use] & np.append(number, False)[before]
        tokens = np.select([number[use], units, names], [NUMBER, UNIT, NAME], value[use])
        stay = ~mark[use]
        self.tokens = tokens[stay]
        self.values, self.starts = value[use][stay], starts[stay]
        self.slots = (number[use] | units | names | starts)[stay]
        self.offsets = np.concatenate([[0], np.cumsum(stay)])[words.offsets]

    def windows(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(hash, first token) of every window of ``size`` tokens that lies in one text, for each reading of its unsure words."""
        count = max(len(self.tokens) - size + 1, 0)
        end = np.repeat(self.offsets[1:], np.diff(self.offsets))[:count]
        at = np.flatnonzero(np.arange(count) + size <= end)
        plain = np.full(count, np.uint64(size))
        for i in range(size):
            plain = plain * BASE + self.tokens[i: i + count]
        power = np.cumprod(np.concatenate([[np.uint64(1)], np.full(size - 1, BASE)]), dtype=np.uint64)
        unsure, nth = np.flatnonzero(self.starts), np.concatenate([[0], np.cumsum(self.starts)])
        several = nth[at + size] - nth[at]
        yield plain[at], at
        for reading in range(1, 1 << int(several.max(initial=0))):  # bit k: the window's k-th unsure word is a name
            own = at = at[several >= reading.bit_length()]
            several = several[several >= reading.bit_length()]
            out = plain[own]
            for k in range(reading.bit_length()):
                if reading >> k & 1:
                    word = unsure[nth[own] + k]
                    out = out + (NAME - self.tokens[word]) * power[size - 1 - (word - own)]
            yield out, own


class QuestionIndex:
    """Windows of benchmark items, by size; items shorter than ``WINDOW`` tokens are one window."""

    def __init__(self, ids: list[int], texts: pa.Array):
        self.ids, self.of = ids, Templates(texts)
        sizes, rows = np.diff(self.of.offsets), defaultdict(list)
        for item, n in enumerate(sizes.tolist()):
            if n >= 3:  # fewer words are no question
                rows[min(n, WINDOW)].append(item)
        self.tables = {}
        owner = np.repeat(np.arange(len(ids)), sizes)
        for size, items in rows.items():
            hashes, at = (np.concatenate(parts) for parts in zip(*self.of.windows(size), strict=True))
            own = np.isin(owner[at], items)
            order = np.argsort(hashes[own], kind="stable")
            self.tables[size] = hashes[own][order], at[own][order], owner[at[own][order]]
        self.needed = np.maximum(sizes - WINDOW + 1, 1)

    def search(self, docs: Templates, share: float) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, first and last word) of every item found."""
        found = defaultdict(set)
        for size, (hashes, places, items) in self.tables.items():
            for windows, at in docs.windows(size):
                low = np.searchsorted(hashes, windows)
                hit = np.flatnonzero(hashes[np.minimum(low, len(hashes) - 1)] == windows)
                texts = np.searchsorted(docs.offsets, at[hit], "right") - 1
                for text, first, start, value in zip(texts.tolist(), at[hit].tolist(), low[hit].tolist(), windows[hit], strict=True):
                    while start < len(hashes) and hashes[start] == value:
                        found[text, int(items[start])].add((first, int(places[start]), size))
                        start += 1
        for (text, item), hits in found.items():
            need = share * self.needed[item]
            if len({place for _, place, _ in hits}) < need:
                continue
            for own in occurrences(hits, int(self.needed[item])):
                if len(own) < need:
                    continue
                # Where a sentence's first word changed, it may have been no name; the other windows can still do.
                same = [h for h in own if not any(self.changed_start(docs, h[1] + i, h[0] + i) for i in range(h[2]))]
                if any(len({p for _, p, _ in part}) >= need and self.consistent(docs, part) for part in (own, same)):
                    start = int(docs.offsets[text])
                    yield text, item, min(f for f, _, _ in own) - start, max(f + size - 1 for f, _, size in own) - start
                    break

    def changed_start(self, docs: Templates, place: int, at: int) -> bool:
        return (self.of.starts[place] or docs.starts[at]) and self.of.values[place] != docs.values[at]

    def consistent(self, docs: Templates, hits: list[tuple[int, int, int]]) -> bool:
        """Whether each value of the item has one value in its place; two may get the same."""
        pairs = {(self.of.values[p + i], docs.values[f + i]) for f, p, size in hits for i in range(size) if self.of.slots[p + i]}
        return len({a for a, _ in pairs}) == len(pairs)


def occurrences(hits: set[tuple[int, int, int]], reach: int) -> Iterator[list[tuple[int, int, int]]]:
    """Hits (place in the text, place in the item, size) that may be one copy of the item; all of them come last.

    A copy's hits have one offset, or nearly so if words were added or left out.
    """
    ordered = sorted(hits, key=lambda h: (h[0] - h[1], h))
    offsets = [f - p for f, p, _ in ordered]
    for offset in sorted(set(offsets)):
        near = ordered[bisect_left(offsets, offset - reach): bisect_right(offsets, offset + reach)]
        copy: dict[int, tuple[int, int, int]] = {}
        for hit in sorted(near, key=lambda h: abs(h[0] - h[1] - offset)):
            copy.setdefault(hit[1], hit)
        yield [h for h in near if h[0] - h[1] == offset]
        yield list(copy.values())
    yield ordered


def find_questions(docs: DataFrame, benchmark: DataFrame, share: float = 0.8) -> DataFrame:
    """Per benchmark item found in a document: doc_id, item_id, first_word and last_word.

    ``share`` of an item's windows must be in the document.  Null and empty texts
    neither hold nor are questions, and items under three words are left out.
    The benchmark is a stated set of questions; all documents are read once for
    every ``ITEMS_PER_PASS`` of them.
    """
    schema = "doc_id long, item_id long, first_word int, last_word int"
    items = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("long"), "text")
    passes = items.count() // ITEMS_PER_PASS + 1
    found = None
    for i in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).orderBy("item_id", "text").toArrow()
        index = QuestionIndex(own["item_id"].to_pylist(), own["text"].combine_chunks().cast(pa.string()))

        def run(batches: Iterator[pa.RecordBatch], index: QuestionIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in text_slices(batches):
                rows = list(index.search(Templates(batch["text"]), share))
                ids = batch["doc_id"].take(pa.array([r[0] for r in rows], pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array([index.ids[r[1]] for r in rows], pa.int64()), *(pa.array([r[k] for r in rows], pa.int32()) for k in (2, 3))],
                    ["doc_id", "item_id", "first_word", "last_word"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
        found = part if found is None else found.union(part)
    return found
