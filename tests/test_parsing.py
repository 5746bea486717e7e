"""CSV line tokenising, order payloads and message records on built rows."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from platewise.functions.csv import field_values, is_well_quoted
from platewise.functions.text import RAW_COST
from platewise.operators import clean, payloads
from platewise.sources import landing
from tests.landing_fixtures import landing as make_landing


def test_tokenise_rfc4180(spark):
    cases = {
        '"bistro, the",x,"8"" flatbread",': ["bistro, the", "x", '8" flatbread', None],
        ",x": [None, "x"],
        'a,"",b': ["a", "", "b"],
        '"abc': None,
        'ab"c,d': None,
        '"a"b,c': None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "line string")
    got = {r.line: r.v for r in df.select("line", F.when(is_well_quoted("line"), field_values("line")).alias("v"))
           .collect()}
    assert got == cases


def test_fields_by_header_name(spark):
    text = "\n".join([
        "﻿note,food_cost,first_name,restaurant_names,food_names",
        'x,1.5,Ada,"r, one",tea',
        ",12,Bo,r2,cake,extra",
        ',$3,Cy,r3,"unclosed',
        ",$3,Cy,r3,pie",
        "",
    ])
    listing, lines = make_landing(spark, [(1, "raw/f.csv", text, dt.datetime(2024, 1, 1))])
    files = landing.candidate_files(listing)
    parsed = {r.line_no: r for r in landing.parse_records(files, landing.file_records(lines)).collect()}
    assert set(parsed) == {2, 3, 4, 5}
    assert (parsed[2].restaurant_names, parsed[2].food_cost, parsed[2].note, parsed[2].malformed) == \
        ("r, one", "1.5", "x", False)
    assert parsed[3].malformed and parsed[3].first_name is None
    assert parsed[4].malformed and parsed[4].food_names is None
    assert parsed[5].malformed and parsed[5].first_name == "Cy"


def test_candidate_paths(spark):
    arrived = dt.datetime(2024, 1, 1, 5, 59, 59)
    listing, _ = make_landing(spark, [
        (1, "raw/a.csv", "h", arrived), (2, "raw/a.csv.part", "h", arrived), (3, "raw/A.CSV", "h", arrived),
        (4, "raw/archive/a.csv", "h", arrived), (5, "raw/with space %.csv", "h", arrived)])
    got = {r.file_id: r.loaded_at for r in landing.candidate_files(listing).collect()}
    assert got == {1: dt.datetime(2024, 1, 1, 6), 5: dt.datetime(2024, 1, 1, 6)}


def test_payload_totals(spark):
    rows = [
        (1, '{"a": 1.25, "b": 2.50}'),
        (2, "{}"),
        (3, '{"a": 1'),
        (4, None),
        (5, '{"a": 1, "a": 2.5}'),
        (6, '{"a": "3.5"}'),
        (7, '{"a": {"x": 1}}'),
        (8, '{"a": 21.390000001, "b": -5.65}'),
        (9, '{"a": null}'),
        (10, "[1, 2]"),
        (11, '{"a": 1.005}'),
        (12, '{"a": "3.5", "a": 1.00}'),
        (13, '{ "a" : 1e2 ,"b":-0.5 }'),
        (14, '{"7": {"x": null}, "7": "3.00", "7": 1.00}'),
        (15, '{"a": 1, "a": "2"}'), (16, '{"a": 1}}'), (17, '{"a": 1}]'), (18, '{"a": 1} x'), (19, '{"a": 1},{"b": 2}'),
    ]
    df = spark.createDataFrame(rows, "payload_id bigint, payload string").withColumn(
        "received_at", F.current_timestamp())
    got = {r.payload_id: (r.valid, r.orders, r.total_order_value, r.display)
           for r in payloads.payload_totals(df).collect()}
    assert got[1] == (True, 2, Decimal("3.75"), "Total order value is: 3.75")
    assert got[2] == (True, 0, Decimal("0.00"), "Total order value is: 0.00")
    assert got[13] == (True, 2, Decimal("99.50"), "Total order value is: 99.50")
    assert got[12] == got[14] == (True, 1, Decimal("1.00"), "Total order value is: 1.00")
    for bad in (3, 4, 6, 7, 9, 10, 15, 16, 17, 18, 19):
        assert got[bad] == (False, None, None, None), bad
    assert got[5] == (True, 1, Decimal("2.50"), "Total order value is: 2.50")
    assert got[8] == (True, 2, Decimal("15.74"), "Total order value is: 15.74")
    assert got[11][2] == Decimal("1.01")
    lines = {(r.payload_id, r.order_id): r.amount for r in payloads.payload_lines(df).collect()}
    assert lines[(5, "a")] == Decimal("2.5")
    assert lines[(8, "a")] == Decimal("21.390000001")
    assert {k[0] for k in lines} == {1, 5, 8, 11, 12, 13, 14}


# Message bodies below are made up for the test.
def _records(spark):
    t = dt.datetime(2026, 1, 5, 12, 0, 0)
    body = ('{"event_id":"e1","restaurant_name":" r1 ","food_name":"tea","first_name":"Ada",'
            '"food_cost":4.125,"ordered_at":"2026-01-05T11:59:58.000Z"}')
    rows = [
        (0, 1, "r1", body, t),
        (0, 1, "r1", body, t),                                   # read twice
        (0, 2, "r1", body, t + dt.timedelta(seconds=30)),       # producer retry
        (1, 7, None, '{"event_id":"e2","restaurant_name":"r2","food_name":"pie","first_name":null,'
                     '"food_cost":"12.50","ordered_at":"2026-01-05T08:00:00.000Z","channel":"kiosk"}',
         t + dt.timedelta(minutes=1)),
        (1, 8, None, '{"event_id":"e3","restaurant_name":"r2","food_name":"pie","first_name":"Bo"', t),
        (1, 9, None, '{"event_id":5,"restaurant_name":"r2","food_name":"pie","first_name":"Bo",'
                     '"food_cost":1,"ordered_at":"2026-01-05T08:00:00.000Z"}', t),
        (1, 10, None, '{"event_id":"e4","restaurant_name":"r2","food_name":"pie","first_name":"Bo",'
                      '"food_cost":"$1","ordered_at":"2026-01-05T08:00:00.000Z"}', t),
        (1, 11, None, None, t),
        (1, 12, None, "[1]", t),
    ]
    return spark.createDataFrame(rows, "partition_id int, msg_offset bigint, msg_key string, msg_value string, "
                                       "produced_at timestamp")


def test_only_names_that_are_read_are_trimmed(spark):
    raw = spark.createDataFrame(
        [(" inn　", "soup", "Ann", "1.005", "a"), ("inn", None, "Ann", "1", "a"), ("inn", "soup", None, "1", "a"), (" ", "", "\t", "-0.004", "a"),
         ("inn", "soup", "Ann", None, "a"), ("inn", "soup", "Ann", "1", None), ("inn", "soup", "Ann", "999999999999999.999", "a")],
        "restaurant_names string, food_names string, first_name string, food_cost string, filename string",
    ).withColumns({"food_cost": F.col("food_cost").cast(RAW_COST), "loaded_at": F.current_timestamp(), "transaction_id": F.lit("t")})
    staged = clean.clean_sales(raw)
    assert sorted((r.restaurant_name, r.food_name, r.first_name, str(r.food_cost)) for r in staged.collect()) == [
        ("", "", "\t", "0.00"), ("inn", "soup", "Ann", "1.01"), ("inn", "soup", "Ann", "1000000000000000.00")]
    assert staged.select("restaurant_name")._jdf.queryExecution().optimizedPlan().toString().count("trim(") == 1
