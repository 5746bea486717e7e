"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads each word's bytes in both directions, gives every byte
position a probability per language, and a document pools the positions of all
its words.  It is trained here, in numpy, by backpropagation through time.
Words are independent sequences, so the distinct words of a batch are read once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.llm.words import split_words, text_slices, with_columns

UNDETERMINED = "und"
PIECE = 24  # bytes the network reads in one go; longer words are read in pieces


def byte_pieces(words: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of the words in rows of up to ``PIECE``: (bytes, lengths, word of each row)."""
    data = pc.cast(words, pa.large_binary())
    offsets = np.frombuffer(data.buffers()[1], np.int64)[data.offset: data.offset + len(data) + 1]
    raw = np.frombuffer(data.buffers()[2] or b"\0", np.uint8)
    sizes = np.diff(offsets)
    pieces = -(-sizes // PIECE)
    owner = np.repeat(np.arange(len(words)), pieces)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start = offsets[owner] + nth * PIECE
    length = np.minimum(sizes[owner] - nth * PIECE, PIECE)
    at = np.minimum(start[:, None] + np.arange(PIECE), max(len(raw) - 1, 0))
    return raw[at], length, owner


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class ByteGru:
    """Weights of the network: per direction an input table, recurrent weights and biases; one output layer."""

    languages: list[str]
    params: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str], hidden: int = 16, seed: int = 7) -> ByteGru:
        rng = np.random.default_rng(seed)
        draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
        params = {"out": draw(2 * hidden, len(languages)), "out_bias": np.zeros(len(languages), np.float32)}
        for way in ("f", "b"):
            params |= {f"in_{way}": draw(256, 3 * hidden), f"gates_{way}": draw(hidden, 2 * hidden),
                       f"state_{way}": draw(hidden, hidden)}
        return cls(languages, params)

    def _read(self, way: str, data: np.ndarray, live: np.ndarray, keep: bool = False):
        """Hidden states (time, row, unit) of one direction; padding leaves the state as it is."""
        table, gates, state = (self.params[f"{k}_{way}"] for k in ("in", "gates", "state"))
        hidden = state.shape[0]
        steps = range(data.shape[1]) if way == "f" else range(data.shape[1] - 1, -1, -1)
        h = np.zeros((len(data), hidden), np.float32)
        states, saved = np.empty((data.shape[1], len(data), hidden), np.float32), {}
        for t in steps:
            x = table[data[:, t]]
            zr = _sigmoid(x[:, :2 * hidden] + h @ gates)
            z, r = zr[:, :hidden] * live[:, t, None], zr[:, hidden:]
            new = np.tanh(x[:, 2 * hidden:] + (r * h) @ state)
            if keep:
                saved[t] = (h, z, r, new)
            h = h + z * (new - h)
            states[t] = h
        return states, saved

    def position_probabilities(self, data: np.ndarray, live: np.ndarray) -> np.ndarray:
        """Languages' log-probabilities at every byte position, (time, row, language)."""
        both = np.concatenate([self._read(way, data, live)[0] for way in ("f", "b")], 2)
        scores = both @ self.params["out"] + self.params["out_bias"]
        scores -= scores.max(2, keepdims=True)
        return scores - np.log(np.exp(scores).sum(2, keepdims=True))

    def word_scores(self, words: pa.StringArray, rows: int = 8192) -> np.ndarray:
        """Per word, the mean over its byte positions of each language's log-probability."""
        data, length, owner = byte_pieces(words)
        total = np.zeros((len(owner), len(self.languages)), np.float32)
        order = np.argsort(length, kind="stable")
        for at in range(0, len(order), rows):
            part = order[at: at + rows]
            width = int(length[part].max())
            live = (np.arange(width) < length[part, None]).astype(np.float32)
            total[part] = np.einsum("trl,rt->rl", self.position_probabilities(data[part, :width], live), live)
        out = np.stack([np.bincount(owner, weights=column, minlength=len(words)) for column in total.T], 1)
        return out / np.maximum(pc.binary_length(words).to_numpy(zero_copy_only=False), 1)[:, None]

    def _gradients(self, data: np.ndarray, live: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Backpropagation through time of the mean cross-entropy over positions."""
        runs = {way: self._read(way, data, live, keep=True) for way in ("f", "b")}
        both = np.concatenate([runs["f"][0], runs["b"][0]], 2)
        scores = both @ self.params["out"] + self.params["out_bias"]
        error = np.exp(scores - scores.max(2, keepdims=True))
        error /= error.sum(2, keepdims=True)
        error[:, np.arange(len(data)), target] -= 1
        error *= (live.T / live.sum())[:, :, None]
        grads = {"out": np.einsum("trh,trl->hl", both, error), "out_bias": error.sum((0, 1))}
        back = error @ self.params["out"].T
        hidden = back.shape[2] // 2
        for way, d_states in (("f", back[:, :, :hidden]), ("b", back[:, :, hidden:])):
            gates, state = self.params[f"gates_{way}"], self.params[f"state_{way}"]
            g_in, g_gates, g_state = (np.zeros_like(self.params[f"{k}_{way}"]) for k in ("in", "gates", "state"))
            carry = np.zeros((len(data), hidden), np.float32)
            steps = range(data.shape[1] - 1, -1, -1) if way == "f" else range(data.shape[1])
            for t in steps:
                h, z, r, new = runs[way][1][t]
                carry = carry + d_states[t]
                d_new = carry * z * (1 - new ** 2)
                d_rh = d_new @ state.T
                d_z = carry * (new - h) * z * (1 - z) * live[:, t, None]
                d_zr = np.concatenate([d_z, d_rh * h * r * (1 - r)], 1)
                g_gates += h.T @ d_zr
                g_state += (r * h).T @ d_new
                np.add.at(g_in, data[:, t], np.concatenate([d_zr, d_new], 1))
                carry = carry * (1 - z) + d_rh * r + d_zr @ gates.T
            grads |= {f"in_{way}": g_in, f"gates_{way}": g_gates, f"state_{way}": g_state}
        return grads

    def fit(self, words: pa.StringArray, target: np.ndarray, steps: int = 400, rows: int = 512,
            rate: float = 0.01, seed: int = 7) -> ByteGru:
        """Train on labelled words with Adam; the order of batches is fixed by the seed."""
        data, length, owner = byte_pieces(words)
        rng = np.random.default_rng(seed)
        first, second = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for step in range(1, steps + 1):
            part = rng.integers(0, len(owner), rows)
            width = int(length[part].max())
            live = (np.arange(width) < length[part, None]).astype(np.float32)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for k, g in self._gradients(data[part, :width], live, target[owner[part]]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                self.params[k] -= pace * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)
        return self


def train(labelled: DataFrame, texts_per_language: int = 300, longest_text: int = 20_000,
          languages: int = 200) -> ByteGru | None:
    """Fit the network on a bounded sample of the rows (text, lang); None if no row has both.

    The sample holds at most ``texts_per_language`` texts of up to
    ``longest_text`` characters for each of the ``languages`` most frequent values.
    """
    usable = labelled.where("text is not null and lang is not null").where(F.length("text").between(1, longest_text))
    named = [r[0] for r in usable.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages).collect()]
    if not named:
        return None
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    sample = (usable.where(F.col("lang").isin(named)).select("lang", "text").withColumn("nth", nth)
              .where(F.col("nth") <= texts_per_language).orderBy("lang", "nth").toArrow())
    words = split_words(sample["text"].combine_chunks())
    if not len(words.index):
        return None
    names = sorted(named)
    codes = np.array([names.index(x) for x in sample["lang"].to_pylist()])
    # Each language counts alike, and a word counts as often as it is used, up to its square root.
    pairs, used = np.unique(codes[words.owners()] * len(words.distinct) + words.index, return_counts=True)
    label, word = pairs // len(words.distinct), pairs % len(words.distinct)
    weight = np.sqrt(used) / np.bincount(label, np.sqrt(used))[label]
    drawn = np.random.default_rng(7).choice(len(pairs), 150_000, p=weight / weight.sum())
    return ByteGru.fresh(names).fit(words.distinct.take(pa.array(word[drawn])), label[drawn])


def identify(docs: DataFrame, model: ByteGru | None, keep: list[str]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to the columns ``keep`` of every document.

    A null text, one without a letter, or any text when no model could be
    trained is ``und`` with score 0.  Repeated rows get equal answers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = pc.fill_null(batch["text"], "")
            readable = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False)
            names, score = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
            if model is not None and readable.any():
                words = split_words(texts)
                pooled = words.sums(model.word_scores(words.distinct))
                chance = np.exp(pooled - pooled.max(1, keepdims=True))
                chance /= chance.sum(1, keepdims=True)
                names = np.where(readable, np.array(model.languages, object)[chance.argmax(1)], names)
                score = np.where(readable, chance.max(1), 0.0)
            yield with_columns(batch, keep, lang_pred=pa.array(names, pa.string()), score=score)

    columns = docs.select(*keep, "text") if "text" not in keep else docs.select(*keep)
    schema = docs.select(*keep, F.lit(None).cast("string").alias("lang_pred"), F.lit(None).cast("double").alias("score")).schema
    return columns.mapInArrow(run, schema)
