"""The hourly job run in steps over real landed data equals the fresh build."""

import os

from platewise.plans.fresh import FreshBuild
from platewise.plans.warehouse import Warehouse
from platewise.sources import tables
from tests.compare import spark_rows


def test_stepwise_runs_equal_fresh_build(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    listing, lines = tables.landing_files(spark, root), tables.landing_rows(spark, root)
    fresh = FreshBuild(listing, lines)
    times = sorted(r[0] for r in fresh.candidates.select("loaded_at").distinct().collect())
    wh = Warehouse(spark, scratch)
    for until in (times[len(times) // 3], times[(2 * len(times)) // 3], None):
        wh.run(listing, lines, until=until)
    for name in ("dim_restaurant", "dim_customer", "dim_food", "dim_source"):
        assert spark_rows(wh.table(name)) == spark_rows(getattr(fresh, name)), name
    for name in ("restaurant_visits", "restaurant_earnings", "food_sales", "customer_visits"):
        built = getattr(fresh, name)
        assert spark_rows(wh.table(name).select(*built.columns)) == spark_rows(built), name
    assert spark_rows(wh.manifest().select(*fresh.manifest.columns)) == spark_rows(fresh.manifest)
    assert spark_rows(wh.table("raw_sales").select("filename").distinct()) == spark_rows(
        fresh.manifest.where("status = 'archived'").where(f"batch_id = {wh.current_version()}")
        .select("filename").distinct())
