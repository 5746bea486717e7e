"""Interrupted and empty first runs, rows exactly at the mark, and facts without a dimension row."""

import datetime as dt

import pytest

from platewise.operators import star, summaries
from platewise.plans.warehouse import Warehouse
from platewise.streaming import files
from tests.landing_fixtures import IN_HOUR_BEFORE_1, landing

HEADER = "restaurant_names,food_names,first_name,food_cost"
HOUR = dt.timedelta(hours=1)


def hours(spark):
    """An hour with only a header, one to reject and one with two sales."""
    return landing(spark, [
        (1, "raw/a.csv", HEADER, IN_HOUR_BEFORE_1),
        (2, "raw/b.csv", f"{HEADER}\ninn,soup,Ada,abc", IN_HOUR_BEFORE_1 + HOUR),
        (3, "raw/c.csv", f"{HEADER}\ninn,soup,Ada,5.00\ninn,tea,Bo,7.00", IN_HOUR_BEFORE_1 + 2 * HOUR),
    ])


@pytest.mark.parametrize("stop_at", ["load_raw", "stage", "update_star", "rebuild_summaries", "commit"])
def test_a_run_cut_off_before_any_step_adds_no_sale(spark, scratch, monkeypatch, stop_at):
    listing, lines = hours(spark)

    def cut_off(*args):
        raise RuntimeError("cut off")

    with monkeypatch.context() as broken, pytest.raises(RuntimeError):
        broken.setattr(Warehouse, stop_at, cut_off)
        Warehouse(spark, scratch).run(listing, lines)
    again = Warehouse(spark, scratch)
    again.run(listing, lines)
    totals = again.batch_totals().collect()
    assert [(r.fact_rows, float(r.cost_total)) for r in totals] == [(2, 12.0)]
    assert [r.batch_id for r in again.manifest().orderBy("file_id").collect()] == [1, 2, 3]


def test_a_first_run_without_sales_leaves_the_next_one_intact(spark, scratch):
    listing, lines = hours(spark)
    Warehouse(spark, scratch).run(listing.where("file_id = 1"), lines)
    later = Warehouse(spark, scratch)
    later.run(listing, lines)
    assert later.restaurant_report().collect()[0].visitors_count == 2


def test_rows_at_the_mark_are_not_new(spark):
    rows = spark.createDataFrame([(1, dt.datetime(2024, 1, 1)), (2, dt.datetime(2024, 1, 2))], "id int, loaded_at timestamp")
    assert [r.id for r in star.new_rows(rows, dt.datetime(2024, 1, 1)).collect()] == [2]


def test_sales_without_a_dimension_row_stay_without_a_name(spark):
    reduced = spark.createDataFrame([("r", "c", "f", 3, 9)], "restaurant_id string, customer_id string, food_id string, orders long, revenue long")
    dims = [spark.createDataFrame([], f"id string, {name} string") for name in ("restaurant_name", "first_name", "food_name")]
    row = summaries.name_reduced(reduced, *dims).collect()[0]
    assert (row.restaurant_name, row.first_name, row.food_name, row.orders) == (None, None, None, 3)


def test_an_hour_that_arrives_in_pieces_is_one_batch(spark, scratch):
    listing, lines = landing(spark, [
        (1, "raw/a.csv", f"{HEADER}\ninn,soup,Ada,5.00", IN_HOUR_BEFORE_1),
        (2, "raw/b.csv", f"{HEADER}\ninn,soup,Ada,abc", IN_HOUR_BEFORE_1 + dt.timedelta(minutes=9)),
        (3, "raw/c.csv", f"{HEADER}\ninn,tea,Bo,7.00", IN_HOUR_BEFORE_1 + HOUR),
    ])
    warehouse = Warehouse(spark, f"{scratch}/warehouse")
    for file_id in (1, 2, 3):
        listing.where(f"file_id = {file_id}").write.mode("append").parquet(f"{scratch}/listing")
        stream = files.listing_stream(spark, f"{scratch}/listing")
        files.ingest_new_files(stream, lines, warehouse, f"{scratch}/checkpoint").awaitTermination()
    closed = [(r.file_id, r.batch_id, r.status) for r in warehouse.manifest().orderBy("file_id").collect()]
    assert closed == [(1, 1, "error"), (2, 1, "error")]
    warehouse.run(warehouse.arrivals(), lines)
    assert warehouse.batch_totals().first().fact_rows == 1
