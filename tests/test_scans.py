"""Distributed ordered scans against brute force on small built rows."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from platewise.operators.ordering import running_max_before, with_position
from platewise.operators.sketches import merge_visitor_sketches, visitor_sketches


def test_position_matches_row_number(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice(["a", "b", "c", None]), rnd.randint(0, 30), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.desc_nulls_last("v"), F.asc("id")]
    got = {r.id: r.position for r in with_position(df, order, num_ranges=7).collect()}
    want = {r.id: r.p for r in df.withColumn("p", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    grouped = {r.id: r.position for r in with_position(df, order, group_cols=["g"], num_ranges=5).collect()}
    want_g = {r.id: r.p for r in df.withColumn(
        "p", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()}
    assert grouped == want_g


def test_running_max_matches_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "seq int, v int")
    got = {r.seq: r.m for r in running_max_before(df, [F.asc("seq")], "v", "m", num_ranges=6).collect()}
    want, best = {}, None
    for seq, v in rows:
        want[seq] = best
        best = v if best is None else max(best, v)
    assert got == want


def test_sketches_merge_and_accuracy(spark):
    rows = [("r1", f"name{i % 900}", i % 3) for i in range(6000)] + [("r2", "solo", 0), ("r2", None, 1)]
    df = spark.createDataFrame(rows, "restaurant_name string, first_name string, loaded_at int")
    merged = {r.restaurant_name: r for r in merge_visitor_sketches(visitor_sketches(df)).collect()}
    assert abs(merged["r1"].unique_visitors_estimate - 900) <= 45
    assert merged["r1"].visitors_count == 6000
    assert merged["r2"].unique_visitors_estimate == 1.0
    whole = visitor_sketches(df.withColumn("loaded_at", F.lit(0)))
    assert merge_visitor_sketches(whole).where("restaurant_name = 'r1'").first().unique_visitors_estimate == \
        merged["r1"].unique_visitors_estimate
