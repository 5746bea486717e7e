"""Reports over all sales against plain counts on small made-up rows."""

import datetime as dt
import os
from decimal import Decimal

from platewise import jobs
from platewise.operators.customers import returning_customers
from platewise.operators.profile import profile_columns
from platewise.plans.unified import unified_restaurants, unify
from platewise.plans.warehouse import Warehouse
from platewise.sources import tables
from tests.landing_fixtures import two_batches


def test_customers_come_back(spark):
    day = lambda d, n: f"raw/pos_1_202601{d:02d}_{n}.csv"  # 2026-01-05 is a Monday
    rows = [("inn", "Ada", 1, day(13, 1)), ("inn", "Ada", 2, day(6, 2)), ("inn", "Ada", 2, day(11, 3)), ("inn", "Bo", 4, day(5, 4)),
            ("inn", "Cy", 8, day(12, 5)), ("inn", "Di", 16, "raw/none.csv"), ("bar", "Ada", 32, day(26, 6)), ("inn", "Bo", 64, day(31, 7))]
    table = spark.createDataFrame(rows, "restaurant_name string, first_name string, food_cost int, filename string")
    got = {(r.restaurant_name, r.first_week.day, r.weeks_later): (r.customers, r.first_week_customers, r.earnings) for r in returning_customers(table).collect()}
    assert got == {("inn", 5, 0): (2, 2, 8), ("inn", 5, 1): (1, 2, 1), ("inn", 5, 3): (1, 2, 64), ("inn", 12, 0): (1, 1, 8), ("bar", 26, 0): (1, 1, 32)}


def test_profile_of_raw_columns(spark):
    rows = [("b", None, " ", Decimal("12.50"), None), ("a", None, "x", Decimal("12.5"), None), ("b", None, "", Decimal("-0.5"), None),
            ("a", None, "é😀x", Decimal("100"), None), (None, None, None, None, None), ("c", None, "x", Decimal(0), None)]
    schema = "restaurant_names string, food_names string, first_name string, food_cost decimal(30,15), note string"
    table = spark.createDataFrame(rows, schema)
    got = {r.column_name: tuple(r)[1:] for r in profile_columns(table).collect()}
    assert got["restaurant_names"] == (6, 1, 0, 3, "a", 2, 1)
    assert got["first_name"] == (6, 1, 2, 4, "x", 2, 3)
    assert got["food_cost"] == (6, 1, 0, 4, "12.5", 2, 4)
    assert got["note"] == (6, 6, 0, 0, None, 0, None)
    assert {r.row_count for r in profile_columns(table.limit(0)).collect()} == {0}


def test_spellings_count_as_one(spark, scratch):
    schema = "restaurant_name string, first_name string, food_cost decimal(18,2)"
    one = spark.createDataFrame([("Café", "ADA", Decimal(1)), ("Café", "ada　", Decimal(2)), ("", "Bo", Decimal(4))], schema)
    two = spark.createDataFrame([("CAFÉ", "Ada", Decimal(8)), ("cafe", "Strauß", Decimal(16)), ("cafe ", "STRAUSS", Decimal(32))], schema)
    got = {tuple(r) for r in unified_restaurants(*unify({"one": one, "two": two}, scratch)).collect()}
    assert got == {("Café", 2, 3, 1, Decimal(11)), ("", 1, 1, 1, Decimal(4)), ("cafe", 2, 2, 1, Decimal(48))}


def test_reports_read_a_stored_warehouse(spark, scratch):
    """Once the landing area is gone, the reports still run, for all restaurants and for one."""
    wh = Warehouse(spark, scratch)
    for _ in range(2):
        wh.run(*two_batches(spark))
    assert {r.label: r.winner for r in jobs.kpi_panel(spark, scratch, "south-cafe").collect()}["Most Visited"] == "south-cafe"
    assert [tuple(r)[:2] for r in jobs.top_food_per_restaurant(spark, scratch, "east-bar").collect()] == [("east-bar", "tea")]
    assert jobs.favorite_restaurant_per_customer(spark, scratch).count() == 3
    assert jobs.clean_sales(spark, scratch).count() == jobs.fact_sales(spark, scratch).count() == 9


def test_storage_stays_level_over_many_runs(spark, scratch):
    """Tables without new rows take no more room after ten runs than after four."""
    wh, sizes = Warehouse(spark, scratch), []
    listing, lines = two_batches(spark)
    for hour in range(10):
        moved = listing.where("file_id = 4").selectExpr(f"file_id + {hour} * 100 as file_id", f"'raw/{hour}.csv' as path", "header",
                                                        f"arrived_at + interval {hour} hours as arrived_at", "byte_size")
        wh.run(moved, lines.where("file_id = 4").selectExpr(f"file_id + {hour} * 100 as file_id", "line_no", "line"))
        sizes.append(sum(len(files) for name in ("dim_food", "food_sales", "pair_sales", "tokens") for _, _, files in os.walk(f"{scratch}/{name}")))
    assert sizes[9] == sizes[3]
    assert [r.total_orders for r in wh.table("food_sales").collect()] == [10, 10, 10]
