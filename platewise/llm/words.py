"""Words of Arrow text batches, handled once per distinct word.

Text repeats its words, so per-word work (tokenising, scoring) is done for the
distinct words of a batch and spread back to the documents by index.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array


@dataclass
class BatchWords:
    """Distinct words of some texts and where each text uses them."""

    distinct: pa.StringArray
    index: np.ndarray  # of every word, in text order, into ``distinct``
    offsets: np.ndarray  # text i owns index[offsets[i]:offsets[i + 1]]

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def sums(self, per_word: np.ndarray) -> np.ndarray:
        """Per text, the sum of a value (or vector) of its words."""
        columns = per_word.reshape(len(self.distinct), -1)
        owners, texts = self.owners(), len(self.offsets) - 1
        out = np.stack([np.bincount(owners, weights=column[self.index], minlength=texts) for column in columns.T], 1)
        return out.reshape((texts, *per_word.shape[1:]))


def split_words(texts: pa.Array) -> BatchWords:
    """Split at ASCII white space; a null or blank text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.string()), ""))
    encoded = lists.flatten().dictionary_encode()
    index = encoded.indices.to_numpy(zero_copy_only=False)
    offsets = lists.offsets.to_numpy().astype(np.int64)
    offsets -= offsets[0]
    blank = pc.index(encoded.dictionary, "").as_py()
    if blank >= 0:
        keep = index != blank
        offsets = np.concatenate([[0], np.cumsum(keep)])[offsets]
        index = index[keep]
    return BatchWords(encoded.dictionary, index, offsets)


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker lives on for later tasks of other kinds."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 3 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each hold about ``max_bytes`` at most.

    One longer text makes a slice of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        part = (np.cumsum(sizes) - sizes) // max_bytes
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for start, end in zip(edges, edges[1:], strict=False):
            if end > start:
                yield batch.slice(start, end - start)
        del batch
        release_memory()


def with_columns(batch: pa.RecordBatch, names: list[str], **values) -> pa.RecordBatch:
    """The named columns of a batch followed by new ones."""
    arrays = [batch[n] for n in names] + [v if isinstance(v, pa.Array) else pa.array(v) for v in values.values()]
    return pa.RecordBatch.from_arrays(arrays, [*names, *values])


ARROW_TYPES = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def filled(schema: str, **values) -> pa.RecordBatch:
    """A batch of the given schema ("name type, ..."); columns without values are null."""
    types = {name: ARROW_TYPES[kind] for name, kind in (field.split() for field in schema.split(","))}
    rows = len(next(iter(values.values())))
    arrays = [pa.array(values[n], t) if n in values and not isinstance(values[n], pa.Array) else values.get(n, pa.nulls(rows, t))
              for n, t in types.items()]
    return pa.RecordBatch.from_arrays(arrays, list(types))


def word_hashes(words: pa.StringArray) -> np.ndarray:
    """A 64-bit hash of each word, equal in every process."""
    values = np.array(words.to_pylist(), object)
    return hash_array(values, categorize=False) if len(values) else np.zeros(0, np.uint64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every text's word windows of ``size``, in order, and each text's offsets.

    A text with fewer words has its whole sequence as one; one without words has none.
    """
    words = split_words(texts)
    hashes = word_hashes(words.distinct)[words.index]
    counts = np.diff(words.offsets)
    out = np.zeros(len(hashes), np.uint64)
    for i in range(size):
        shifted = np.zeros(len(hashes), np.uint64)
        shifted[: len(hashes) - i] = hashes[i:]
        # Words behind the end of a short text do not belong to it.
        inside = np.arange(len(hashes)) + i < np.repeat(words.offsets[1:], counts)
        out = mixed(out + np.where(inside, shifted, np.uint64(i))) if i else mixed(shifted)
    place = np.arange(len(hashes)) - np.repeat(words.offsets[:-1], counts)
    whole = place <= np.repeat(np.maximum(counts - size, 0), counts)
    return out[whole], np.concatenate([[0], np.cumsum(whole)])[words.offsets]
