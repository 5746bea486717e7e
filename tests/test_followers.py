"""Trends, estimates and pages that follow the warehouse, against fresh counts; late files included."""

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from platewise.operators import reports
from platewise.plans.feed import SummaryFeed
from platewise.plans.fresh import FreshBuild
from platewise.plans.pages import Dashboard
from platewise.plans.warehouse import Warehouse
from tests.compare import spark_rows
from tests.landing_fixtures import landing

HEADER = "restaurant_names,food_names,first_name,food_cost\n"
START = dt.datetime(2024, 1, 3, 0, 30)
#: Made-up exports (path, lines), one an hour; the third is late, and the last names no date.
EXPORTS = [
    ("raw/pos_1_20240101_11.csv", ["inn,tea,Ada,1.00", "inn,pie,Bo,2.00", "bar,tea,Ada,1.00"]),
    ("raw/pos_1_20240102_12345678.csv", ["inn,tea,Ada,4.00", "inn,tea,Cy,4.00", "inn,tea,Cy,4.00"]),
    ("raw/pos_2_20240101_13.csv", ["inn,tea,Ada,8.00", "inn,tea,Di,8.00", "pub,tea,Ed,1.00"]),
    ("raw/pos_20240230_x.csv", ["inn,tea,Flo,16.00", "bar,tea,Ada,0.00"]),
]


def files(spark, count):
    return landing(spark, [(i, path, HEADER + "\n".join(lines), START + dt.timedelta(hours=i)) for i, (path, lines) in enumerate(EXPORTS[:count])])


def plain_feed():
    """Every value's state after each export, counted anew."""
    out, before = {}, {}
    for n in range(1, len(EXPORTS) + 1):
        now, guests = defaultdict(Decimal), defaultdict(set)
        for line in (line for _, lines in EXPORTS[:n] for line in lines):
            restaurant, food, customer, cost = line.split(",")
            guests[restaurant].add(customer)
            for item, counted, summed in ((None, "visitors_count", "earnings"), (food, "total_orders", "total_revenue"), (customer, "visit_count", "total_spent")):
                now[counted, restaurant, item] += 1
                now[summed, restaurant, item] += Decimal(cost)
        now |= {("unique_visitors_count", r, None): Decimal(len(g)) for r, g in guests.items()}
        out |= {(n, *key): (before.get(key), value) for key, value in now.items() if before.get(key) != value}
        before = now
    return out


def plain_trend(count):
    out = defaultdict(lambda: [0, set(), Decimal(0), None])
    for i, (path, lines) in enumerate(EXPORTS[:count]):
        day = dt.date(2024, 1, int(path.split("_")[2][6:])) if "_2024010" in path else None
        for line in lines:
            restaurant, _, customer, cost = line.split(",")
            row = out[restaurant, day]
            row[0] += 1
            row[1].add(customer)
            row[2] += Decimal(cost)
            row[3] = START + dt.timedelta(hours=i, minutes=30)
    return {key: (n, len(c), amount, at) for key, (n, c, amount, at) in out.items()}


def test_feed_shows_finished_runs_only(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    wh.run(*files(spark, len(EXPORTS)))
    feed = SummaryFeed(wh)
    with monkeypatch.context() as stopped:
        stopped.setattr(feed, "_finish", lambda *_: None)
        feed.publish()
        assert feed.table().count() == 0
    feed.publish()
    assert {(r.loaded_at.hour, r.measure, r.restaurant_name, r.item): (r.old_value, r.new_value) for r in feed.table().collect()} == plain_feed()


@pytest.fixture(scope="module")
def landed(spark, data_dir):
    from platewise.session import new_work_dir
    from platewise.sources import tables

    source = tables.landing_source(spark, os.path.join(data_dir, "sf0.001"))
    wh = Warehouse(spark, new_work_dir(spark, "followed"))
    wh.run(*source)
    return wh, FreshBuild(*source).shared()


def test_pages_equal_the_reports(landed):
    wh, fresh = landed
    dashboard = Dashboard(wh)
    dashboard.refresh()
    pages = dashboard.pages().persist()
    panel = reports.kpi_panel_all_selections(fresh.restaurant_visits, fresh.restaurant_earnings, fresh.food_sales, fresh.customer_visits,
                                             reports.restaurant_list(fresh.restaurant_visits))
    assert spark_rows(pages.where("restaurant_name is null").select("selection", "section", "item", "measure")) == \
        spark_rows(panel.select("selection", "label", "winner", "measure"))
    assert pages.groupBy("selection", "section", "restaurant_name", "item").count().where("count > 1").count() == 0
    own = pages.where("section = 'Favorite Resto Per Customer' and selection is not null")
    assert own.where("selection <> restaurant_name").count() == 0 and own.count() == fresh.customer_visits.count()
    assert spark_rows(dashboard.page()) == spark_rows(pages.where("selection is null"))
