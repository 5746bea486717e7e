"""The two hand-checkable batches through the fresh build and the hourly job."""

import datetime as dt
from decimal import Decimal

from platewise.operators import rankings as R
from platewise.plans.fresh import FreshBuild
from platewise.plans.warehouse import Warehouse
from tests.landing_fixtures import BATCH1, BATCH2, two_batches


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_batch_one_cleaning(spark):
    listing, lines = two_batches(spark)
    build = FreshBuild(listing.where("file_id < 4"), lines.where("file_id < 4"))
    assert build.raw.count() == 9
    assert build.staged.count() == 6
    assert build.dim_source.count() == 2
    earnings = dict(rows(build.restaurant_earnings, "restaurant_name", "earnings"))
    assert earnings == {"north-grill": Decimal("18.50"), "south-cafe": Decimal("8.13")}
    # The padded restaurant name joins its unpadded spelling.
    assert {r.restaurant_name for r in build.staged.collect()} == {"north-grill", "south-cafe"}


def test_two_batches_summaries_and_rankings(spark):
    listing, lines = two_batches(spark)
    b = FreshBuild(listing, lines)
    assert b.fact.count() == 9
    assert b.dim_source.count() == 3
    visits = {r[0]: (r[1], r[2]) for r in rows(b.restaurant_visits, "restaurant_name",
                                                 "unique_visitors_count", "visitors_count")}
    assert visits == {"east-bar": (1, 1), "north-grill": (2, 4), "south-cafe": (3, 4)}
    earnings = dict(rows(b.restaurant_earnings, "restaurant_name", "earnings"))
    assert earnings == {"east-bar": Decimal("1.50"), "north-grill": Decimal("20.50"),
                        "south-cafe": Decimal("12.13")}
    w1 = dict(rows(R.top_food_per_restaurant(b.food_sales), "restaurant_name", "food_name"))
    assert w1 == {"east-bar": "tea", "north-grill": "soup", "south-cafe": "cake"}
    w2 = dict(rows(R.top_revenue_food_per_restaurant(b.food_sales), "restaurant_name", "food_name"))
    assert w2 == {"east-bar": "tea", "north-grill": "steak", "south-cafe": "cake"}
    w3 = dict(rows(R.top_customer_per_restaurant(b.customer_visits), "restaurant_name", "first_name"))
    assert w3 == {"east-bar": "Bo", "north-grill": "Ada", "south-cafe": "Cy"}
    w4 = rows(R.favorite_restaurant_per_customer(b.customer_visits), "first_name", "restaurant_name", "visit_count")
    assert w4 == [("Ada", "north-grill", 3), ("Bo", "north-grill", 1), ("Cy", "south-cafe", 2)]
    assert R.most_visited_restaurant(b.restaurant_visits).first()[:] == ("north-grill", 4)
    assert R.most_unique_visitors(b.restaurant_visits).first()[:] == ("south-cafe", 3)
    assert R.top_earning_restaurant(b.restaurant_earnings).first()[:] == ("north-grill", Decimal("20.50"))
    assert R.top_selling_food(b.food_sales).first()[:] == ("tea", 4)
    assert R.top_revenue_food(b.food_sales).first()[:] == ("steak", Decimal("12.50"))
    assert R.most_frequent_customer(b.customer_visits).first()[:] == ("Ada", 4)
    assert R.customer_with_most_restaurants(b.customer_visits).first()[:2] == ("Bo", 3)
    customers = dict(rows(b.dim_customer, "first_name", "loaded_at"))
    assert customers == {"Ada": BATCH2, "Bo": BATCH2, "Cy": BATCH1}


def test_hourly_job_batch_by_batch_matches_fresh_build(spark, scratch):
    listing, lines = two_batches(spark)
    wh = Warehouse(spark, scratch)
    first = wh.run(listing, lines, until=BATCH1)
    assert first.accepted == [1]
    assert wh.fact().count() == 6
    wh.run(listing, lines, until=BATCH2)
    assert wh.fact().count() == 9
    again = wh.run(listing, lines)
    assert again.accepted == [] and again.rejected == []
    assert wh.fact().count() == 9
    customers = dict(rows(wh.table("dim_customer"), "first_name", "loaded_at"))
    assert customers == {"Ada": BATCH2, "Bo": BATCH2, "Cy": BATCH1}
    fresh = FreshBuild(listing, lines)
    assert rows(wh.table("customer_visits"), *fresh.customer_visits.columns) == \
        rows(fresh.customer_visits, *fresh.customer_visits.columns)
    statuses = {r.file_id: r.status for r in wh.manifest().collect()}
    assert statuses == {1: "archived", 2: "archived", 3: "archived", 4: "archived"}
    for name in ("restaurant_visits", "restaurant_earnings", "food_sales"):
        built = getattr(fresh, name)
        assert rows(wh.table(name), *built.columns) == rows(built, *built.columns)
    approx = {r.restaurant_name: r.unique_visitors_estimate for r in wh.approx_unique_visitors().collect()}
    assert approx == {"east-bar": 1.0, "north-grill": 2.0, "south-cafe": 3.0}


def test_retry_after_failure_adds_no_rows(spark, scratch):
    listing, lines = two_batches(spark)
    wh = Warehouse(spark, scratch)
    wh.run(listing, lines, until=BATCH1)
    plan = wh.plan(listing, lines)
    wh.record(plan, plan.accepted, "started")
    wh.load_raw(plan, listing, lines)
    wh.stage(plan)
    wh.update_star(plan)
    # The failed run never committed: readers still see batch one only.
    assert wh.fact().count() == 6
    assert {r.status for r in wh.manifest().where("file_id = 4").collect()} == {"started"}
    wh.run(listing, lines)
    wh.run(listing, lines)
    assert wh.fact().count() == 9


def test_redelivered_file_counts_again(spark, scratch):
    from tests.landing_fixtures import D_CSV, landing

    listing, lines = two_batches(spark)
    extra_listing, extra_lines = landing(spark, [(5, "raw/d_resend.csv", D_CSV, dt.datetime(2024, 1, 1, 1, 30))])
    b = FreshBuild(listing.unionByName(extra_listing), lines.unionByName(extra_lines))
    assert b.fact.count() == 12


def test_bad_cost_rejects_whole_batch(spark, scratch):
    from tests.landing_fixtures import landing

    bad = "restaurant_names,food_names,first_name,food_cost\nsouth-cafe,tea,Ed,oops"
    good = "restaurant_names,food_names,first_name,food_cost\nsouth-cafe,tea,Fay,1.00"
    listing, lines = landing(spark, [(10, "raw/good.csv", good, dt.datetime(2024, 2, 1, 10, 5)),
                                     (11, "raw/bad.csv", bad, dt.datetime(2024, 2, 1, 10, 6))])
    wh = Warehouse(spark, scratch)
    plan = wh.run(listing, lines)
    assert plan.accepted == [] and plan.rejected == [1]
    assert {r.status for r in wh.manifest().collect()} == {"error"}
    assert wh.fact() is None


def test_file_without_cost_column_alone_is_rejected(spark):
    from tests.landing_fixtures import C_CSV, landing

    listing, lines = landing(spark, [(20, "raw/c.csv", C_CSV, dt.datetime(2024, 3, 1, 8, 0))])
    b = FreshBuild(listing, lines)
    assert [r.status for r in b.manifest.collect()] == ["error"]
    assert b.raw.count() == 0


def test_names_of_spaces_and_case(spark):
    from tests.landing_fixtures import landing

    text = "\n".join([
        "restaurant_names,food_names,first_name,food_cost",
        "x-bar,tea,  　,0",
        "x-bar,tea,Ada,-1.005",
        "x-bar,tea,ada,2\t",
    ])
    listing, lines = landing(spark, [(30, "raw/s.csv", text, dt.datetime(2024, 3, 1, 8, 0))])
    b = FreshBuild(listing, lines)
    parsed = {r.line_no: r.malformed for r in b.parsed.collect()}
    assert parsed == {2: False, 3: False, 4: True}


def test_unknown_restaurant_filter_gives_no_rows(spark):
    from platewise.operators.reports import filter_restaurant, kpi_panel

    listing, lines = two_batches(spark)
    b = FreshBuild(listing, lines)
    assert filter_restaurant(b.customer_visits, "nowhere").count() == 0
    panel = kpi_panel(b.restaurant_visits, b.restaurant_earnings, b.food_sales, b.customer_visits, "north-grill")
    got = {r.label: (r.winner, r.display) for r in panel.collect()}
    assert got["Most Visited"] == ("north-grill", "4")
    assert got["Top Earnings"] == ("north-grill", "$20.50")
    assert got["Most Profitable Food"] == ("steak", "$12.50")
    assert kpi_panel(b.restaurant_visits, b.restaurant_earnings, b.food_sales, b.customer_visits,
                     "nowhere").count() == 0
