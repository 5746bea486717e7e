"""Partners' exports against Python's own CSV reader."""

import csv
import io
import os
import re
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest

from platewise.functions.text import SPACE_SEPARATORS
from platewise.plans.partners import PartnerExports
from platewise.sources import tables
from platewise.sources.landing import SALE_COLUMNS
from platewise.sources.records import join_records

# Made-up exports: a quoted header, line breaks and empty lines in quotes, and each kind of bad record.
FILES = {
    1: '﻿"food_cost";restaurant_names;first_name;food_names;note\n1.005;r;" a ";"x;y";"say ""hi""\n\nbye"\n\n2;r;b;;\n',
    2: "restaurant_names,food_names,first_name,food_cost\nr,f,c,1\nr,f,c,1\n",
    3: "restaurant_names|food_names|first_name|food_cost|tip|Channel\nr|f|c|3|1|web\nr|f|c",
    4: 'restaurant_names,food_names,first_name,food_cost\nr,f,c,4\nr,f,"never closed,5\nr,f,c,6',
    5: "restaurant_names,food_names,first_name\nr,f,c\n",
    6: "restaurant_names,food_names,first_name,food_cost,note,note\nr,f,c,4,a,b\n",
    7: "1,r,f,c\n2,r,f,c\n",
    8: 'restaurant_names\tfood_names\tfirst_name\tfood_cost\nr\tf\t　\t""\nr\tf\t""\t-7.125\nr\tf\tc\toops\n',
    9: 'restaurant_names,food_names,first_name,food_cost\nr,f,c,""\nr,f,"",-7.125\n,f,c,1\n',
}


def lines_of(files):
    return [(i, n, line) for i, text in files.items() for n, line in enumerate(text.split("\n"), 1)]


def plain_load(lines):
    """Raw and clean rows by reading each file with the csv module, which cannot tell an empty quoted field."""
    files = defaultdict(dict)
    for file_id, number, line in lines:
        files[file_id][number] = line
    raw, clean = {}, {}
    for file_id, found in files.items():
        text = "\n".join(found[n] for n in sorted(found)).removeprefix("﻿")
        for delimiter in ",;|\t":
            rows = [r for r in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter) if r]
            names = rows[0] if rows else []
            if set(SALE_COLUMNS) <= set(names) and len(set(names)) == len(names):
                break
        else:
            continue
        good, bad = {}, text.count('"') % 2 == 1
        for number, row in enumerate(rows[1:], 1):
            bad |= len(row) != len(names)
            at = dict(zip(names, row + [""] * len(names), strict=False))
            extra = [n for n in names if n not in SALE_COLUMNS]
            raw[file_id, number] = (*(at[c] for c in SALE_COLUMNS), tuple(extra), tuple(at[n] for n in extra))
            bad |= bool(at["food_cost"]) and not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", at["food_cost"])
            good[file_id, number] = at
        if not bad:
            clean |= good
    return raw, clean


def check(exports, lines):
    raw, clean = plain_load(lines)
    blank = lambda v: "" if v is None else v
    got = {(r.file_id, r.record_no): (*(blank(r[c]) for c in SALE_COLUMNS), tuple(r.extra_names), tuple(map(blank, r.extra_values)))
           for r in exports.raw().collect()}
    assert got == raw
    sales = {(r.file_id, r.record_no): r for r in exports.sales().collect()}
    nulls = {(r.file_id, r.record_no) for r in exports.raw().where(
        "restaurant_names is null or food_names is null or first_name is null or coalesce(food_cost, '') = ''").collect()}
    assert set(sales) == set(clean) - nulls
    for key, row in sales.items():
        cost = Decimal(clean[key]["food_cost"]).quantize(Decimal("0.01"), ROUND_HALF_UP)
        names = [clean[key][c].strip(SPACE_SEPARATORS) for c in SALE_COLUMNS[:3]]
        assert [row.restaurant_name, row.food_name, row.first_name, row.food_cost] == [*names, cost]


def test_every_dialect_and_bad_file(spark, scratch):
    lines = lines_of(FILES)
    exports = PartnerExports(spark, scratch)
    table = spark.createDataFrame(lines * 2, "file_id bigint, line_no int, line string").repartition(7)
    exports.load(table.where("file_id < 4"))
    exports.load(table)  # takes only the files that are new
    check(exports, lines)
    exports.load(table)
    assert exports.files().count() == len(FILES)
    reasons = {r.file_id: (r.raw_reason, r.sales_reason) for r in exports.set_aside().collect()}
    assert set(reasons) == {3, 4, 5, 6, 7, 8} and {i for i, (raw, _) in reasons.items() if raw} == {5, 6, 7}
    assert reasons[4][1] == "record 2: broken quoting" and reasons[8][1] == "record 3: a cost that is no plain number"
    quoted = exports.raw().where("file_id = 9").orderBy("record_no").collect()
    assert [r.food_cost for r in quoted] == ["", "-7.125", "1"] and quoted[2].restaurant_names is None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_landed_exports(spark, scratch, data_dir, folder):
    table = tables.export_lines(spark, os.path.join(data_dir, folder))
    exports = PartnerExports(spark, scratch)
    exports.load(table)
    check(exports, [tuple(r) for r in table.distinct().collect()])


def test_records_do_not_depend_on_the_pieces(spark):
    table = spark.createDataFrame(lines_of(FILES), "file_id bigint, line_no int, line string")
    whole, cut = (Counter(map(tuple, join_records(table, n).collect())) for n in (1000, 2))
    assert whole == cut and len(whole) > len(FILES)
