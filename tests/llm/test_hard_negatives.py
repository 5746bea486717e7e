"""Hard negatives against all inner products, on small made-up vectors."""

import math
import random

import numpy as np
import pytest

from platewise.llm import hard_negatives


def brute_force(rows, is_anchor, positives, negatives):
    usable = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, label, v in rows
              if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    dot = lambda a, b: sum(x * y for x, y in zip(a, b, strict=False))
    for a, label, v in usable:
        if not is_anchor(a):
            continue
        ranked = sorted((-dot(v, w), i, other) for i, other, w in usable if i != a)
        for score, p, _ in [r for r in ranked if r[2] == label][:positives]:
            inside = [(s, i) for s, i, other in ranked if other != label and 30 * -score <= 100 * -s <= 90 * -score]
            out |= {(a, p, rank, i, -score, -s) for rank, (s, i) in enumerate(inside[:negatives], 1)}
    return out


@pytest.fixture(scope="module", params=[1, 5])
def partitions(request):
    return request.param


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    centre = [[draw.gauss(0, 0.2) for _ in range(19)] for _ in range(3)]
    made = [(i, i % 3, [float(np.float32(c + draw.gauss(0, 0.2))) for c in centre[draw.randrange(3)]]) for i in range(300)]
    made += [(300 + i, i % 3, [round(x, 1) for x in made[i][2]]) for i in range(30)] * 2  # ties and repeated rows
    return made + [(400, None, [1.0] * 19), (401, 1, None), (402, 1, [None] + [1.0] * 18), (403, 1, [math.nan] * 19),
                   (404, 1, [math.inf] * 19), (405, 1, []), (406, 2, [0.5] * 30), (407, 0, [-300.25, 7000.0]), (410, 9, [0.1] * 19)]


def test_equals_all_inner_products(spark, rows, partitions):
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string").repartition(partitions)
    found = hard_negatives.mine(table, table.vec_id % 10 == 0, positives=3, negatives=4)
    got = [tuple(r) for r in found.collect()]
    want = brute_force(rows, lambda i: i % 10 == 0, 3, 4)
    assert len(got) == len(want) and set(got) == want
    assert hard_negatives.mine(table.limit(0), table.vec_id % 10 == 0).count() == 0


def test_table_lookups_equal_products():
    draw = np.random.default_rng(1)
    a, b = draw.integers(-900, 900, (7, 24)), draw.integers(-5000, 5000, (50, 24))
    assert (hard_negatives.scores(hard_negatives.bit_planes(b), hard_negatives.subset_sums(a)) == b @ a.T).all()
