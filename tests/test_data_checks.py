"""Checks of a stored warehouse find errors that are planted in its tables."""

from pyspark.sql import functions as F

from platewise.jobs import CHECKED_TABLES
from platewise.operators import reports
from platewise.plans.warehouse import Warehouse
from tests.landing_fixtures import two_batches


def test_planted_errors_are_found(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.run(*two_batches(spark))
    tables = {name: wh.table(name) for name in CHECKED_TABLES}

    def failing(fact=None, **changed):
        found = reports.data_quality_report(fact if fact is not None else wh.fact(), **{
            {"restaurant_visits": "visits", "restaurant_earnings": "earnings"}.get(n, n): changed.get(n, t) for n, t in tables.items()})
        return {r.check_name: r.failing for r in found.collect() if r.failing}

    assert failing() == {}
    first = wh.fact().orderBy("transaction_id").limit(1)
    assert failing(wh.fact().union(first))["duplicate_transaction_id"] == 1
    assert failing(dim_food=tables["dim_food"].where("food_name <> 'tea'")) == {"orphan_food": 4}
    assert failing(dim_customer=tables["dim_customer"].where("first_name <> 'Ada'")) == {"orphan_customer": 4}
    assert failing(restaurant_visits=tables["restaurant_visits"].limit(2))["visits_mismatch"] > 0
    more = tables["restaurant_earnings"].withColumn("earnings", F.col("earnings") + F.lit(1).cast("decimal(4,2)"))
    assert failing(restaurant_earnings=more) == {"earnings_mismatch": 600}
