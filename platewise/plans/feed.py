"""A feed of the summary values that each batch changed.

A value is one measure of one summary row.  The feed is its own memory: a value's
state is its last entry, so a run reads only its new batches' sales and the last
entries of the values that these touch.  ``changed_values`` below the warehouse's root has one
partition for each run; those of runs that did not finish are not read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM
from platewise.plans.trends import STEPS, Follower

CHANGES = ("measure string, restaurant_name string, item string, old_value decimal(28,2), new_value decimal(28,2), "
           "loaded_at timestamp, version bigint, part string")
COLUMNS = ["loaded_at", "measure", "restaurant_name", "item", "old_value", "new_value"]
TABLE = "changed_values"
#: Column of a value's item, and the names of its number of sales and their sum.
MEASURES = {None: ["visitors_count", "earnings"], "food_name": ["total_orders", "total_revenue"], "first_name": ["visit_count", "total_spent"]}


def changes(staged: DataFrame, before: DataFrame, item: str | None, measures: list[str]) -> DataFrame:
    """Values that are new or differ after each batch, from its sales and the feed's earlier entries.

    ``item`` is the column that a value belongs to besides its restaurant, and
    ``measures`` name the number of sales and their sum.  A value's sales meet once,
    for their sums per batch and for the running sums over batches.
    """
    owner = ["restaurant_name", "item"]
    named = staged.select("loaded_at", "restaurant_name", (F.col(item) if item else F.lit(None).cast("string")).alias("item"), "food_cost")
    steps = (named.repartition(*owner) if item else named).groupBy("loaded_at", *owner).agg(
        *(value.cast(MONEY_SUM).alias(name) for value, name in zip((F.count("*"), F.sum("food_cost")), measures, strict=True)))
    return _changed(steps, before, measures)


def _changed(steps: DataFrame, before: DataFrame, measures: list[str]) -> DataFrame:
    """The same from what each batch adds to the measures, one column for each."""
    owner = ["restaurant_name", "item"]
    value = F.struct(*owner)  # unlike a lone column, a struct with a null in it equals another
    touched = steps.select(value.alias("value")).distinct()
    last = before.where(F.col("measure").isin(measures)).withColumn("value", value).join(touched, "value", "left_semi").groupBy(*owner).agg(
        *(F.max_by(F.when(F.col("measure") == m, F.col("new_value")), F.when(F.col("measure") == m, F.col("loaded_at"))).alias(m) for m in measures))
    order = Window.partitionBy(*owner).orderBy(F.asc_nulls_first("loaded_at"))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    states = last.withColumn("loaded_at", F.lit(None).cast("timestamp")).unionByName(steps) if not before.isEmpty() else steps
    states = states.select("loaded_at", *owner, *(F.sum(m).over(so_far).cast(MONEY_SUM).alias(m) for m in measures))
    states = states.select("*", *(F.lag(m).over(order).alias(f"old_{m}") for m in measures)).where("loaded_at is not null")
    values = F.explode(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(f"old_{m}").alias("old_value"), F.col(m).alias("new_value")) for m in measures)))
    return states.select("loaded_at", *owner, values.alias("v")).select("loaded_at", "v.measure", *owner, "v.old_value", "v.new_value").where(
        "old_value is null or old_value <> new_value")


class SummaryFeed(Follower):
    """The changes of a warehouse's summaries, batch by batch."""

    log = "changed_value_steps"

    def publish(self) -> None:
        """Append what the batches since the last run changed."""
        wh, (done, slot) = self.warehouse, self._done()
        version = wh.current_version()
        if version is None or version == done:
            return
        new = wh.commits().where(F.col("version") > done).select("loaded_at", F.col("batch_id").alias("version")).distinct()
        before = self._entries()
        staged = wh._stored("stg_sales").join(F.broadcast(new), ["loaded_at", "version"], "left_semi")
        parts = [changes(staged, before, item, measures) for item, measures in MEASURES.items()]
        self._write(reduce(DataFrame.unionByName, parts), version, "sums")
        # A customer's first visit is a visitor more.
        first = wh._read_log(TABLE, CHANGES).where((F.col("version") == version) & (F.col("part") == "sums")).where(
            "measure = 'visit_count' and old_value is null").groupBy("loaded_at", "restaurant_name").agg(
            F.count("*").cast(MONEY_SUM).alias("unique_visitors_count")).withColumn("item", F.lit(None).cast("string"))
        self._write(_changed(first, before, ["unique_visitors_count"]), version, "visitors")
        self._finish(version, slot)

    def _write(self, found: DataFrame, version: int, part: str) -> None:
        stored = found.withColumns({"version": F.lit(version).cast("long"), "part": F.lit(part)})
        self.warehouse._overwrite(stored, TABLE, "version", "part", together=True)

    def _entries(self) -> DataFrame:
        """Entries of finished runs."""
        finished = self.warehouse._read_log(self.log, STEPS).select("version").distinct()
        return self.warehouse._read_log(TABLE, CHANGES).join(F.broadcast(finished), "version", "left_semi")

    def table(self) -> DataFrame:
        return self._entries().select(*COLUMNS)
