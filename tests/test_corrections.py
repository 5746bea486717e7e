"""Replaced and repeated files: totals corrected run by run equal a count from scratch."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from platewise.plans.corrections import CorrectedWarehouse
from platewise.plans.warehouse import Warehouse
from tests.landing_fixtures import landing

HEADER = "restaurant_names,food_names,first_name,food_cost\n"
START = dt.datetime(2024, 1, 1, 0, 30)
ADA, BO, BAD = HEADER + "inn,tea,Ada,2.00\ninn,tea,Ada,2.00\nbar,pie,Cy,1.00", HEADER + "inn,pie,Bo,3.00", HEADER + "inn,tea,Ada,oops"
#: Made-up uploads: (file, path, text, hour).
UPLOADS = [
    (1, "raw/a.csv", ADA, 0), (2, "raw/b.csv", ADA, 0),      # b repeats a
    (3, "raw/c.csv", BO, 1),
    (4, "raw/a.csv", BO, 2),                                 # replaces a, so b counts; repeats c
    (5, "raw/b.csv", BAD, 3),                                # is rejected, so it replaces nothing
    (6, "raw/c.csv", HEADER + "inn,tea,Di,5.00", 4),         # replaces c, so the new a counts
    (7, "raw/c.csv", HEADER + "inn,tea,Ed,7.00", 4),         # within the same hour
]


def expected(uploads):
    good = [u for u in uploads if u[2] != BAD]
    last = {path: i for i, path, _, _ in good}
    left = [u for u in good if last[u[1]] == u[0]]
    first = {}
    for i, _, text, _ in left:
        first.setdefault(text, i)
    out = defaultdict(lambda: [0, set(), Decimal(0), 0])
    for i, _, text, _ in good:
        for line in text.splitlines()[1:]:
            restaurant, _, customer, cost = line.split(",")
            row = out[restaurant]
            if i in first.values():
                row[0], row[2] = row[0] + 1, row[2] + Decimal(cost)
                row[1].add(customer)
            else:
                row[3] += 1
    return {r: (n, len(c), amount, other) for r, (n, c, amount, other) in out.items()}


def test_totals_follow_every_upload(spark, scratch):
    wh = Warehouse(spark, scratch)
    corrected = CorrectedWarehouse(wh)
    for hours in (1, 3, 5):
        uploads = [u for u in UPLOADS if u[3] < hours]
        listing, lines = landing(spark, [(i, path, text, START + dt.timedelta(hours=hour, seconds=i)) for i, path, text, hour in uploads])
        wh.run(listing, lines)
        corrected.correct(listing, lines)
        corrected.correct(listing, lines)  # finds nothing new
        got = {r.restaurant_name: (r.visitors_count, r.unique_visitors_count, r.earnings, r.withdrawn_sales) for r in corrected.restaurants().collect()}
        assert got == expected(uploads)
        assert corrected.fact().count() == sum(r[0] for r in got.values())
    reasons = {r.file_id: (r.counts, r.replaced_by, r.repeats) for r in corrected.files().collect()}
    assert reasons == {1: (False, 4, None), 2: (True, None, None), 3: (False, 7, None), 4: (True, None, None), 6: (False, 7, None), 7: (True, None, None)}


def test_a_stopped_correction_is_done_again(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    corrected = CorrectedWarehouse(wh)
    files = lambda count: landing(spark, [(i, path, text, START + dt.timedelta(hours=hour, seconds=i)) for i, path, text, hour in UPLOADS[:count]])
    wh.run(*files(2))
    corrected.correct(*files(2))
    wh.run(*files(4))
    with monkeypatch.context() as patch:  # stops after the totals are written, before the log
        patch.setattr(spark, "createDataFrame", None)
        try:
            corrected.correct(*files(4))
        except TypeError:
            pass
    corrected.correct(*files(4))
    got = {r.restaurant_name: (r.visitors_count, r.unique_visitors_count, r.earnings, r.withdrawn_sales) for r in corrected.restaurants().collect()}
    assert got == expected(UPLOADS[:4])
