"""Toxicity scores from a support vector machine with a gap-weighted subsequence kernel.

Two words are alike when they share runs of four letters in the same order, even
with other letters between them; each gap costs a factor ``DECAY``.  So "idxiot"
and "i-d-i-o-t" stay close to the insult they hide; "i d i o t" is read as one word.  The machine sees a word
through its kernel values with landmark words (a Nyström map).  As the kernel is
a dot product of weights per letter sequence, the trained machine folds into one
weight per sequence, and scoring a word is a handful of table lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.words import BatchWords, split_words, text_slices, with_columns

LETTERS = 40  # 26 plain letters, 13 classes of all others, and the start of a word
START = LETTERS - 1
DECAY = 0.6
STEPS = [(1, 1, 1), (1, 1, 2), (1, 2, 1), (2, 1, 1), (2, 2, 2)]  # distances between the letters of a sequence
PIECE = 32  # letters looked at in one go; longer words are read in overlapping pieces


def letter_pieces(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes in rows of ``PIECE`` (-1 where there is none), and the word of each row.

    Only letters count, so marks put between them do not matter.
    """
    lowered = [f"^{w.lower()}" for w in words]
    code = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    size = np.array([len(w) for w in lowered], np.int64)
    owner = np.repeat(np.arange(len(words)), size)
    first = np.zeros(len(code), bool)
    first[np.cumsum(size) - size] = True
    letter = ((code >= 97) & (code <= 122)) | (code >= 0xAA) | first
    code = np.where(first, 0, code)
    code, owner = code[letter], owner[letter]
    code = np.select([code == 0, code <= 122], [START, code - 97], 26 + code % (START - 26))
    size = np.bincount(owner, minlength=len(words))
    fresh = PIECE - 6  # pieces overlap by the longest sequence's reach
    pieces = np.maximum(-(-(size - 6) // fresh), 1)
    row_word = np.repeat(np.arange(len(words)), pieces)
    nth = np.arange(len(row_word)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = (np.cumsum(size) - size)[row_word, None] + nth[:, None] * fresh + np.arange(PIECE)
    inside = nth[:, None] * fresh + np.arange(PIECE) < size[row_word, None]
    return np.where(inside, np.append(code, 0)[np.minimum(at, len(code))], -1), row_word


def sequences(letters: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """(sequence ids, which exist, weight) for every way to step from letter to letter."""
    for steps in STEPS:
        end, at = letters.shape[1] - sum(steps), 0
        ids = letters[:, :end]
        for step in steps:
            at += step
            ids = ids * LETTERS + letters[:, at: at + end]
        yield ids, letters[:, at: at + end] >= 0, DECAY ** (sum(steps) - 3)


def spelled_words(words: BatchWords) -> tuple[list[str], np.ndarray]:
    """Words written letter by letter with spaces between, and the text of each."""
    test = lambda pattern: pc.match_substring_regex(words.distinct, pattern).to_numpy(zero_copy_only=False)[words.index]
    short, letter = test(r"^\P{L}*\p{L}?\P{L}*$"), test(r"\p{L}")
    owner = words.owners()
    new = np.concatenate([[True], (short[1:] != short[:-1]) | (owner[1:] != owner[:-1])])[: len(short)]
    start = np.flatnonzero(new)
    end, letters = np.append(start[1:], len(short))[: len(start)], np.concatenate([[0], np.cumsum(letter)])
    runs = np.flatnonzero(short[start] & (letters[end] - letters[start] >= 3))
    return ["".join(words.distinct.take(pa.array(words.index[start[r]: end[r]])).to_pylist()) for r in runs], owner[start[runs]]


@dataclass
class KernelMachine:
    """A trained machine: a weight per letter sequence, and how word scores pool into a document's chance."""

    weights: np.ndarray
    bias: float
    pooling: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Distance of each word from the decision boundary; words under three letters get the floor."""
        out = np.full(len(words), -9.0)
        if not words:
            return out
        letters, owner = letter_pieces(words)
        order = np.argsort((letters >= 0).sum(1), kind="stable")
        for part in np.array_split(order, len(order) // 16384 + 1):
            rows = letters[part, : max(int((letters[part] >= 0).sum(1).max(initial=0)), 7)]
            total, norm = np.zeros(len(part)), np.zeros(len(part))
            for ids, there, weight in sequences(rows):
                total += weight * np.where(there, self.weights[ids], 0).sum(1)
                norm += weight ** 2 * there.sum(1)
            score = np.where(norm > 0, total / np.sqrt(np.maximum(norm, 1)) + self.bias, -9.0)
            np.maximum.at(out, owner[part], score)
        return out

    def features(self, words: BatchWords) -> np.ndarray:
        """Per text: its highest word score, and how many of its words score as insults."""
        score = self.word_scores(words.distinct.to_pylist())
        texts = len(words.offsets) - 1
        best = np.full(texts, -9.0)
        np.maximum.at(best, words.owners(), score[words.index])
        insults = words.sums((score > 0).astype(float))
        spelled, owner = spelled_words(words)
        score = self.word_scores(spelled)
        np.maximum.at(best, owner, score)
        insults += np.bincount(owner, score > 0, minlength=texts)
        return np.stack([np.clip(best, -2, 2), np.log1p(insults), np.ones(texts)], 1)

    def chances(self, words: BatchWords) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.features(words) @ self.pooling, -30, 30)))


def profiles(words: list[str], used: np.ndarray) -> np.ndarray:
    """Each word's normalised weights over the letter sequences ``used``, as rows of a dense matrix."""
    letters, owner = letter_pieces(words)
    out = np.zeros((len(words), len(used)), np.float32)
    norm = np.zeros(len(words))
    for ids, there, weight in sequences(letters):
        rows, ids = np.repeat(owner, there.sum(1)), ids[there]
        at = np.minimum(np.searchsorted(used, ids), len(used) - 1)
        known = used[at] == ids
        np.add.at(out, (rows[known], at[known]), weight)
        np.add.at(norm, owner, weight ** 2 * there.sum(1))
    return out / np.sqrt(np.maximum(norm, 1))[:, None]


def fit_words(insults: list[str], counts: np.ndarray, plain: list[str],
              landmarks: int = 400) -> tuple[np.ndarray, float]:
    """Train on words of either kind, insults by how often they occur: (weight per sequence, bias)."""
    rng = np.random.default_rng(7)
    chosen = [insults[i] for i in np.argsort(-counts, kind="stable")[: landmarks // 2]]
    chosen += [plain[i] for i in rng.permutation(len(plain))[: landmarks // 2]]
    used = np.unique(np.concatenate([ids[there] for ids, there, _ in sequences(letter_pieces(chosen)[0])]))
    marks = profiles(chosen, used)
    values, vectors = np.linalg.eigh(marks @ marks.T)
    good = values > 1e-4 * values.max()
    to_map = vectors[:, good] / np.sqrt(values[good])
    words, to_map = insults + plain, marks.T @ to_map
    x = np.concatenate([profiles(words[i: i + 1000], used) @ to_map for i in range(0, len(words), 1000)])
    x = np.column_stack([x, np.ones(len(x))])
    y = np.repeat([1.0, -1.0], [len(insults), len(plain)])
    share = np.concatenate([counts / counts.sum(), np.full(len(plain), 1 / len(plain))]) / 2
    beta, penalty = np.zeros(x.shape[1]), 1e-5 * np.eye(x.shape[1])
    for _ in range(25):  # squared hinge loss by Newton steps on the words inside the margin
        inside = y * (x @ beta) < 1
        rows = x[inside] * share[inside, None]
        beta = np.linalg.solve(rows.T @ x[inside] + penalty, rows.T @ y[inside])
    weights = np.zeros(LETTERS ** 4, np.float32)
    weights[used] = to_map @ beta[:-1]
    return weights, float(beta[-1])


def unrelated(words: BatchWords, names: np.ndarray, rounds: int = 4) -> np.ndarray:
    """Which texts stay when near copies of earlier ones go: those that share two min-hashes of their longer words.

    Without this, every word of a toxic text with many copies would look like an insult.
    """
    owners, stay = words.owners(), np.ones(len(words.offsets) - 1, bool)
    long = np.array([len(w) > 5 for w in names], bool)
    owners, used = owners[long[words.index]], words.index[long[words.index]]
    for seed in range(rounds):
        lowest = np.full((2, len(stay)), np.inf)
        for hashes, own in zip(np.random.default_rng(seed).random((2, len(names))), lowest, strict=True):
            np.minimum.at(own, owners, hashes[used])
        again = np.isfinite(lowest[0])
        again[np.unique(lowest, axis=1, return_index=True)[1]] = False
        stay &= ~again
    return stay


def fit(texts: pa.Array, toxic: np.ndarray, plain_words: int = 8000) -> KernelMachine | None:
    """Train on labelled texts; None unless both labels occur with words.

    Labels belong to whole texts, so the words to blame are found first: those
    used in so many toxic texts, and in no other, that chance does not explain
    it.  A second training adds the plain words that the first one suspected.
    """
    words = split_words(pc.utf8_lower(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[.,!?;:\"]+(\s|$)", r"\1")))
    names = np.array(words.distinct.to_pylist(), object)
    single = unrelated(words, names)
    used = single[words.owners()]
    pairs = np.unique(words.owners()[used] * max(len(names), 1) + words.index[used])
    owner, word = pairs // max(len(names), 1), pairs % max(len(names), 1)
    in_toxic = np.bincount(word[toxic[owner]], minlength=len(names))
    in_plain = np.bincount(word[~toxic[owner]], minlength=len(names))
    readable = np.array([sum(c.isalpha() for c in w) >= 3 for w in names], bool)
    share = min(max(toxic[single].mean(), 0.01), 0.99) if single.any() else 0.5
    by_chance = max(2, np.ceil(np.log(max(len(names), 2)) / -np.log(share)))
    # Labels err, so a few plain texts may hold an insult if far more toxic ones do.
    insult = readable & (in_toxic >= by_chance * (1 + in_plain))
    insults = np.flatnonzero(insult)
    rng = np.random.default_rng(7)
    known = np.flatnonzero(readable & (in_plain > 0) & ~insult)
    common = known[np.argsort(-in_plain[known], kind="stable")][: plain_words // 2]
    plain = np.union1d(common, rng.permutation(known)[: plain_words // 2])
    if not len(insults) or not len(plain):
        return None
    machine = KernelMachine(*fit_words(list(names[insults]), in_toxic[insults], list(names[plain])), np.zeros(3))
    score = machine.word_scores(list(names[known]))
    suspects = known[np.argsort(-score, kind="stable")][: plain_words // 2]
    plain = np.union1d(plain, suspects)
    machine.weights, machine.bias = fit_words(list(names[insults]), in_toxic[insults], list(names[plain]))
    x, pooling = machine.features(words)[single], np.zeros(3)
    toxic = toxic[single]
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    for _ in range(30):  # logistic regression by Newton's method
        chance = 1 / (1 + np.exp(-np.clip(x @ pooling, -30, 30)))
        curve = (x * (share * chance * (1 - chance))[:, None]).T @ x + 1e-4 * np.eye(3)
        pooling = pooling - np.linalg.solve(curve, x.T @ (share * (chance - toxic)) + 1e-4 * pooling)
    machine.pooling = pooling
    return machine


def sampled_labels(labels: DataFrame, texts_per_label: int = 6000) -> DataFrame:
    """A bounded sample of the rows (doc_id, toxic) with each label, spread evenly over the ids."""
    order = F.xxhash64("doc_id"), "doc_id"
    plain, toxic = (labels.where(F.col("toxic") == label).orderBy(*order).limit(texts_per_label) for label in (0, 1))
    return plain.union(toxic)


def train(labelled: DataFrame, texts_per_label: int = 5000, longest_text: int = 20_000) -> KernelMachine | None:
    """Fit on a bounded sample of rows (text, toxic): up to ``texts_per_label`` texts
    of at most ``longest_text`` characters with each label."""
    nth = F.row_number().over(Window.partitionBy("toxic").orderBy(F.xxhash64("text"), "text"))
    sample = (labelled.where(F.col("toxic").isin(0, 1)).where(F.length("text").between(1, longest_text))
              .select("toxic", "text").withColumn("nth", nth).where(F.col("nth") <= texts_per_label)
              .orderBy("toxic", "nth").toArrow())
    if not sample.num_rows:
        return None
    return fit(sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1)


def score(docs: DataFrame, machine: KernelMachine | None, keep: list[str], threshold: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` to the columns ``keep`` of every document.

    Null, empty and wordless texts get the score of a text without insults;
    without a trained machine every score is 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            chance = np.zeros(batch.num_rows)
            if machine is not None:
                chance = machine.chances(split_words(batch["text"]))
            yield with_columns(batch, keep, score=chance, predicted=(chance >= threshold).astype(np.int32))

    columns = docs.select(*keep, "text") if "text" not in keep else docs.select(*keep)
    return columns.mapInArrow(run, docs.select(*keep, F.lit(0.0).alias("score"), F.lit(0).alias("predicted")).schema)
