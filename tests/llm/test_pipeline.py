"""All stages of the corpus pipeline on small made-up documents, odd rows included."""

import random

import pytest
from platewise.llm import toxicity

COLUMNS = "doc_id long, text string, lang string, source string, score string, lang_pred string, spans long, of_doc int, of_text int"


def prose(draw, words):
    return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(3, 9))) for _ in range(words))


def test_an_insult_that_some_plain_texts_hold_is_learned(spark):
    """Made-up texts; 'grozzle' stands for an insult."""
    draw = random.Random(9)
    words = [prose(draw, 1) for _ in range(300)]
    text = lambda extra: " ".join(draw.sample(words, 25) + extra)
    rows = [(1, text(["grozzle"])) for _ in range(300)] + [(0, text([])) for _ in range(297)] + [(0, text(["grozzle"])) for _ in range(3)]
    machine = toxicity.train(spark.createDataFrame(rows, "toxic int, text string"))
    tests = spark.createDataFrame([(0, text([])), (1, text(["grozzle"])), (2, text(["gro-zzle"]))], "doc_id int, text string")
    found = {r.doc_id: r.predicted for r in toxicity.score(tests, machine, ["doc_id"]).collect()}
    assert found == {0: 0, 1: 1, 2: 1}
