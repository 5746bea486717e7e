"""Every page that a dashboard can show, stored ready to read.

A page belongs to a selection: one restaurant, or none for all.  All pages are
built at once from the warehouse's stored summaries.  They lie in buckets of
selections, so showing one reads one small part of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM
from platewise.operators import rankings, reports
from platewise.plans.warehouse import Warehouse

BUCKETS = 64
PAGES = ("selection string, section string, restaurant_name string, item string, measure decimal(28,2), version bigint, "
         "slot int, bucket int")
VERSIONS = "version bigint, slot int"
COLUMNS = ["selection", "section", "restaurant_name", "item", "measure"]


def build_pages(visits: DataFrame, earnings: DataFrame, food_sales: DataFrame, customer_visits: DataFrame) -> DataFrame:
    """All sections of all pages, from the four summaries.

    Rankings within a restaurant are the same on its own page as on the one for
    all; a customer's favorite is not, since a restaurant's page knows no other.
    """
    def entries(rows: DataFrame, section: str, item: str | None, measure: str) -> DataFrame:
        return rows.select(F.lit(section).alias("section"), "restaurant_name", (F.col(item) if item else F.lit(None).cast("string")).alias("item"),
                           F.col(measure).cast(MONEY_SUM).alias("measure"))

    shared = [
        entries(visits, "Total Visits Per Resto", None, "visitors_count"),
        entries(visits, "Total Unique Visitors Per Resto", None, "unique_visitors_count"),
        entries(earnings, "Total Earnings Per Resto", None, "earnings"),
        entries(rankings.top_food_per_restaurant(food_sales), "Top Selling Food Per Resto", "food_name", "total_orders"),
        entries(rankings.top_revenue_food_per_restaurant(food_sales), "Most Profitable Food Per Resto", "food_name", "total_revenue"),
        entries(rankings.top_customer_per_restaurant(customer_visits), "Most Frequent Customer Per Resto", "first_name", "visit_count"),
    ]
    both = F.explode(F.array(F.lit(None).cast("string"), F.col("restaurant_name"))).alias("selection")
    favorite, name = "Favorite Resto Per Customer", "first_name"
    everywhere = entries(rankings.favorite_restaurant_per_customer(customer_visits), favorite, name, "visit_count")
    panel = reports.kpi_panel_all_selections(visits, earnings, food_sales, customer_visits, reports.restaurant_list(visits))
    parts = [
        *(rows.select(both, "*") for rows in shared),
        everywhere.select(F.lit(None).cast("string").alias("selection"), "*"),
        entries(customer_visits, favorite, name, "visit_count").select(F.col("restaurant_name").alias("selection"), "*"),
        panel.select("selection", F.col("label").alias("section"), F.lit(None).cast("string").alias("restaurant_name"), F.col("winner").alias("item"), "measure"),
    ]
    pages = parts[0]
    for part in parts[1:]:
        pages = pages.unionByName(part)
    return pages.select(*COLUMNS)


def _bucket(selection: F.Column) -> F.Column:
    return F.pmod(F.xxhash64(selection), F.lit(BUCKETS)).cast("int")


class Dashboard:
    """The stored pages of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def refresh(self) -> None:
        """Build the pages of the warehouse's newest version from its summaries."""
        wh = self.warehouse
        version, slot = wh._newest()
        if version is not None:
            pages = build_pages(*(wh.table(name) for name in ("restaurant_visits", "restaurant_earnings", "food_sales", "customer_visits")))
            stored = pages.withColumns({"version": F.lit(version).cast("long"), "slot": F.lit(slot), "bucket": _bucket(F.col("selection"))})
            wh._overwrite(stored, "dashboard_pages", "slot", "bucket")
            wh.spark.createDataFrame([(version, slot)], VERSIONS).write.mode("append").parquet(wh.path("page_versions"))

    def pages(self) -> DataFrame:
        """All pages, as last built."""
        return self._stored().select(*COLUMNS)

    def page(self, restaurant: str | None = None) -> DataFrame:
        """One selection's page; only its bucket is read."""
        selection = F.lit(restaurant).cast("string")
        return self._stored().where((F.col("bucket") == _bucket(selection)) & F.col("selection").eqNullSafe(selection)).select(*COLUMNS)

    def _stored(self) -> DataFrame:
        """The pages of the newest version that has any."""
        wh = self.warehouse
        built = wh._read_log("page_versions", VERSIONS).agg(F.max(F.struct("version", "slot"))).first()[0]
        version, slot = (built.version, built.slot) if built else (None, None)
        return wh._read_log("dashboard_pages", PAGES).where((F.col("slot") == F.lit(slot)) & (F.col("version") == F.lit(version)))
