"""Dialect detection on built files with several delimiters."""

import datetime as dt

from platewise.operators.dialect import sniff_dialect
from platewise.sources import landing
from tests.landing_fixtures import landing as make_landing


def test_sniff_dialects(spark):
    at = dt.datetime(2024, 1, 1, 3)
    listing, lines = make_landing(spark, [
        (1, "raw/comma.csv", 'restaurant_names,food_names,first_name,food_cost\n"a, b",tea,Ada,1.50\nc,pie,Bo,2', at),
        (2, "raw/semi.csv", "name;qty;price\ntea;2;1.5\npie;10;2.25\ncake;3;4", at),
        (3, "raw/tab.csv", "name\tqty\ntea\t2\npie\t3", at),
        (4, "raw/bare.csv", "7|1.5\n8|2.5\n9|3.5", at),
    ])
    got = {r.file_id: r for r in sniff_dialect(landing.candidate_files(listing), landing.file_records(lines))
           .collect()}
    assert (got[1].delimiter, got[1].quote_char, got[1].has_header) == (",", '"', True)
    assert [(c.name, c.type) for c in got[1].columns] == [
        ("restaurant_names", "string"), ("food_names", "string"), ("first_name", "string"), ("food_cost", "decimal")]
    assert (got[2].delimiter, got[2].quote_char, got[2].has_header) == (";", None, True)
    assert [c.type for c in got[2].columns] == ["string", "bigint", "decimal"]
    assert (got[3].delimiter, got[3].has_header) == ("\t", True)
    assert (got[4].delimiter, got[4].has_header) == ("|", False)
