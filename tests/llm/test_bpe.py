"""Byte-pair encoding against the tokenizers library, and back to text."""

import os
import random

import pytest
from tokenizers import Tokenizer

from platewise.llm import bpe
from platewise.llm.queries import tokenizer_file


@pytest.fixture(scope="module")
def texts(data_dir, spark):
    """Corpus texts, and made-up ones with odd characters, long words and special tokens."""
    draw = random.Random(4)
    mixed = ["".join(chr(draw.randrange(32, 0xD000)) for _ in range(40)) for _ in range(200)]
    odd = [None, "", " \t\n", "same", "same", "a<|endoftext|>B <|ENDOFTEXT|> <|endoftext", "It's DON'T ½ ΑΣ", "a\x1cb\x85c\xa0d\0e",
           "x" * 5000, "".join(draw.choices("abcde", k=7000)), "word. " * 50_000]
    corpus = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    return odd + mixed + [r.text for r in corpus.select("text").collect()]


def test_ids_and_decoded_texts_equal_the_library(spark, texts):
    known = Tokenizer.from_file(tokenizer_file())
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string, decoded string").repartition(6)
    for row in bpe.decode(bpe.encode(table, tokenizer_file()), tokenizer_file()).collect():
        want = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == want
        assert row.decoded == known.decode(want, skip_special_tokens=False)
    assert bpe.encode(table.limit(0), tokenizer_file()).count() == 0


def test_long_and_short_words_merge_alike(texts):
    with open(tokenizer_file(), encoding="utf-8") as file:
        merges = (encoder := bpe.Encoder(file.read())).merges
    draw = random.Random(6)
    for length in (1, 2, 3, 30, 90):
        parts = [[encoder.vocabulary[draw.choice("theaniro")] for _ in range(length)] for _ in range(50)]
        assert merges.merge_short(bpe.np.array(parts)) == [merges.merge_long(list(p)) for p in parts]
