"""Real CSV files in a landing folder, read in batch and as a stream."""

import os
import tempfile
from decimal import Decimal

from platewise.plans.fresh import FreshBuild
from platewise.plans.warehouse import Warehouse
from platewise.sources import landed
from platewise.sources.csv_files import landing_from_files, read_files, read_landing_folder
from platewise.streaming.files import csv_folder_stream, ingest_csv_folder, load_csv_hours
from tests.landing_fixtures import A_CSV, B_CSV, C_CSV, D_CSV, two_batches


def _write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text + "\n")


def test_folder_reads_like_the_landing_tables(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    _write(root, "raw/a file%.csv", A_CSV)
    _write(root, "raw/b.csv", B_CSV)
    _write(root, "raw/c.csv", C_CSV)
    _write(root, "raw/a.csv.part", A_CSV)
    _write(root, "raw/archive/old.csv", A_CSV)
    _write(root, "raw/e.csv", "restaurant_names,food_names,first_name,food_cost\r\nwest,tea,Di,1.00\r\n")
    listing, lines = read_landing_folder(spark, root)
    paths = sorted(r.path for r in listing.collect())
    assert paths == ["raw/a file%.csv", "raw/a.csv.part", "raw/archive/old.csv", "raw/b.csv", "raw/c.csv",
                     "raw/e.csv"]
    build = FreshBuild(listing, lines)
    assert build.candidates.count() == 4
    assert build.raw.count() == 10
    earnings = {r.restaurant_name: r.earnings for r in build.restaurant_earnings.collect()}
    assert earnings == {"north-grill": Decimal("18.50"), "south-cafe": Decimal("8.13"), "west": Decimal("1.00")}


def _arrive(folder, name, text, minute):
    _write(folder, name, text)
    at = 1_704_067_200 + 60 * minute  # 2024-01-01 00:00
    os.utime(os.path.join(folder, name), (at, at))


def test_folder_stream_loads_an_hour_once_it_is_over(spark, scratch):
    root = tempfile.mkdtemp(prefix="landing-")
    wh = Warehouse(spark, f"{scratch}/wh")

    def run():
        ingest_csv_folder(csv_folder_stream(spark, root, files_per_trigger=1), root, wh, f"{scratch}/checkpoint").awaitTermination()

    _arrive(root, "raw/a.csv", A_CSV, 10)
    _arrive(root, "raw/b.csv", B_CSV, 20)
    run()
    assert wh.fact() is None  # more files of the hour may come
    _arrive(root, "raw/d.csv", D_CSV, 70)
    _arrive(root, "raw/bad.csv", "restaurant_names,food_names,first_name,food_cost\nwest,tea,Di,oops", 80)
    run()
    assert wh.fact().count() == 6
    load_csv_hours(wh)
    run()
    # The good file shares the bad one's hour, so both are set aside, though they came in two micro-batches.
    assert {r.filename: r.status for r in wh.manifest().collect()} == {
        "raw/a.csv": "archived", "raw/b.csv": "archived", "raw/d.csv": "error", "raw/bad.csv": "error"}
    assert wh.fact().count() == 6


def test_one_large_file_is_read_in_pieces(spark):
    """Records with line breaks in quotes, cut at any byte, get the same numbers."""
    root = tempfile.mkdtemp(prefix="landing-")
    rows = [f'inn,"tea\n\nno. {i}",Ada é,{i}.00' for i in range(500)]
    _write(root, "raw/a+b c.csv", "restaurant_names,food_names,first_name,food_cost\n" + "\n".join(rows))

    def read():
        files = read_files(spark, root)
        listing, lines = landing_from_files(files, root)
        assert [r.path for r in listing.collect()] == ["raw/a+b c.csv"]
        return files.select("file_block_start").distinct().count(), sorted((r.line_no, r.line) for r in lines.collect())

    whole = read()
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        pieces = read()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert whole[0] == 1 and pieces[0] > 3
    assert pieces[1] == whole[1] == [(2 + 3 * i, row) for i, row in enumerate(rows)]


def test_a_run_reads_only_the_due_hours(spark, scratch):
    listing, lines = two_batches(spark)
    landed.store(listing, lines, f"{scratch}/lines")
    stored = spark.read.parquet(f"{scratch}/lines")
    first = landed.of_hours(stored, listing.where("file_id < 4"))
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(load_hour" in plan and first.count() == 9
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.run(listing.where("file_id < 4"), stored)
    wh.run(listing, stored)
    assert wh.fact().count() == 9


def test_jobs_accept_a_csv_landing_folder(spark):
    from platewise import jobs

    root = tempfile.mkdtemp(prefix="landing-")
    _write(root, "raw/a.csv", A_CSV)
    _write(root, "raw/b.csv", B_CSV)
    top = {r.restaurant_name: r.food_name for r in jobs.most_popular_dish_fresh_build(spark, root).collect()}
    assert top == {"north-grill": "soup", "south-cafe": "tea"}
