"""Reports from a stored warehouse instead of landed files.

Its attributes are those of a fresh build, so every report runs on either; here
they are read from the tables that the hourly job has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platewise.plans.fresh import FreshBuild
from platewise.plans.warehouse import Warehouse


class StoredBuild(FreshBuild):
    """The newest committed tables of a warehouse."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.restaurant = warehouse, None

    @classmethod
    def find(cls, spark: SparkSession, root: str) -> StoredBuild | None:
        """The warehouse below ``root``, if there is one."""
        warehouse = Warehouse(spark, root)
        return None if warehouse._stored("commits") is None else cls(warehouse)

    def shared(self, what: str = "pairs", restaurant: str | None = None) -> StoredBuild:
        return self

    @property
    def manifest(self) -> DataFrame:
        return self.warehouse.manifest()

    @property
    def raw(self) -> DataFrame:
        return self.warehouse.of_batches("raw_sales")

    @property
    def staged(self) -> DataFrame:
        return self.warehouse.of_batches("stg_sales")

    @property
    def fact(self) -> DataFrame:
        return self.warehouse.fact()


for _name in ("dim_restaurant", "dim_customer", "dim_food", "dim_source", "restaurant_visits", "restaurant_earnings", "food_sales", "customer_visits"):
    setattr(StoredBuild, _name, property(lambda self, name=_name: self.warehouse.table(name)))
