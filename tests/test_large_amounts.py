"""Costs and amounts with more digits than their type holds are set aside, never lost silently."""

import datetime as dt
import json

from platewise.operators import payloads
from platewise.plans.fresh import FreshBuild
from tests.landing_fixtures import IN_HOUR_BEFORE_1, landing

LARGE = "1234567890123456"  # one digit more than a raw cost has before its point


def test_a_file_with_a_too_large_cost_is_an_error(spark):
    header = "restaurant_names,food_names,first_name,food_cost"
    listing, lines = landing(spark, [
        (1, "raw/a.csv", f"{header}\ninn,soup,Ada,{LARGE}\ninn,soup,Ada,{LARGE[1:]}", IN_HOUR_BEFORE_1)])
    assert [(r.bad_rows, r.status) for r in FreshBuild(listing, lines).manifest.collect()] == [(1, "error")]


def test_a_payload_with_a_too_large_amount_is_not_valid(spark):
    rows = spark.createDataFrame([(1, '{"7": 1%s}' % ("0" * 18)), (2, '{"7": 1%s}' % ("0" * 17))], "payload_id long, payload string")
    found = {r.payload_id: (r.valid, r.total_order_value) for r in payloads.payload_totals(rows).collect()}
    assert found == {1: (False, None), 2: (True, 10**17)}
