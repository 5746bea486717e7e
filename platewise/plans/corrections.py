"""Keep the warehouse right when files come again.

A file can replace an earlier one under its path, or repeat an earlier one under a
new path.  After each run of the hourly job, the files whose standing changed are
found from the file table alone; only their fact rows are read, and added to or
taken from the stored totals.  Below the warehouse's root:

* ``file_contents``: each archived file once, with a fingerprint of its content;
* ``file_standing``: for each run, the files whose standing changed: whether their
  sales count, and otherwise the file that replaced them or that they repeat;
* ``counted_pairs``: sales that count per restaurant and customer, in version slots;
* ``withdrawn_sales``: the number of other sales per restaurant, in version slots;
* ``corrections``: the log of finished corrections.

A correction that stopped half-way left no log row and is done again from the
state before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM, key_text, packed_key
from platewise.operators.ingest import ARCHIVED, content_prints
from platewise.plans.warehouse import KEPT_VERSIONS, Warehouse
from platewise.sources import landed, landing

CONTENTS = "file_id bigint, path string, arrived_at timestamp, loaded_at timestamp, content string, version bigint"
STANDING = "file_id bigint, loaded_at timestamp, counts boolean, replaced_by bigint, repeats bigint, version bigint"
PAIRS = ("restaurant_id string, customer_id string, sales bigint, amount decimal(28,2), withdrawn bigint, "
         "version bigint, slot int")
LOG = "version bigint, slot int"


def standing(files: DataFrame) -> DataFrame:
    """Which files count, from (file_id, path, arrived_at, content).

    Of files with one path the last counts; of those left with equal content the
    first.  ``replaced_by`` names a path's last file, ``repeats`` a content's first.
    """
    order = F.struct("arrived_at", "file_id")
    last = F.max(order).over(Window.partitionBy("path"))["file_id"]
    placed = files.withColumn("replaced_by", F.when(last != F.col("file_id"), last))
    # Replaced files take no part in the search for repeats.
    left = F.when(F.col("replaced_by").isNull(), order)
    first = F.min(left).over(Window.partitionBy("content"))["file_id"]
    return (placed.withColumn("repeats", F.when(F.col("replaced_by").isNull() & (first != F.col("file_id")), first))
            .withColumn("counts", F.col("replaced_by").isNull() & F.col("repeats").isNull()))


class CorrectedWarehouse:
    """A warehouse's sales without those of replaced and repeated files."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse, self.spark = warehouse, warehouse.spark

    def _log(self) -> tuple[int | None, int]:
        newest = self.warehouse._read_log("corrections", LOG).agg(F.max(F.struct("version", "slot"))).first()[0]
        return (newest.version, newest.slot) if newest else (None, -1)

    def _standing(self, version: int | None) -> DataFrame:
        """The latest standing of every file, up to a version."""
        known = self.warehouse._read_log("file_standing", STANDING).where(F.col("version") <= F.lit(version))
        row = F.struct("loaded_at", "counts", "replaced_by", "repeats")
        return known.groupBy("file_id").agg(F.max_by(row, "version").alias("row")).select("file_id", "row.*")

    def _pairs(self, version: int | None, slot: int) -> DataFrame:
        stored = self.warehouse._read_log("counted_pairs", PAIRS)
        return stored.where((F.col("slot") == slot) & (F.col("version") == F.lit(version))).drop("version", "slot")

    def _add_contents(self, listing: DataFrame, lines: DataFrame, version: int) -> DataFrame:
        """Fingerprint the files that were archived since; returns all."""
        wh = self.warehouse
        known = wh._read_log("file_contents", CONTENTS).where(F.col("version") < version)
        archived = wh.manifest().where(F.col("status") == ARCHIVED).select("file_id", "loaded_at")
        new = (listing.dropDuplicates(["file_id"]).join(archived, "file_id")
               .join(known.select("file_id"), "file_id", "left_anti"))
        if landed.HOUR in lines.columns:
            lines = landed.of_hours(lines, new)
        content = F.sha2(F.to_json(F.struct("header", "lines", "_h1", "_h2")), 256)
        new = landing.for_every_task(new, listing.count())
        prints = content_prints(new, lines).select("file_id", "path", "arrived_at", "loaded_at", content.alias("content"))
        wh._overwrite(prints.withColumn("version", F.lit(version)), "file_contents", "version")
        return wh._read_log("file_contents", CONTENTS).where(F.col("version") <= version)

    def correct(self, listing: DataFrame, lines: DataFrame) -> None:
        """Bring the totals up to the warehouse's newest version; without one, nothing is done."""
        wh = self.warehouse
        version, (done, slot) = wh.current_version(), self._log()
        if version is None or version == done:
            return
        now = standing(self._add_contents(listing, lines, version))
        before = self._standing(done).select("file_id", F.col("counts").alias("counted"),
                                             F.struct("replaced_by", "repeats").alias("reason"))
        changed = (now.join(before, "file_id", "left")
                   .where(F.col("counted").isNull() | ~F.struct("replaced_by", "repeats").eqNullSafe(F.col("reason"))))
        columns = ["file_id", "loaded_at", "counts", "replaced_by", "repeats"]
        wh._overwrite(changed.select(*columns, "counted", F.lit(version).cast("long").alias("version")), "file_standing", "version")
        stored = self.spark.read.parquet(wh.path("file_standing")).where(F.col("version") == version)
        # Files that only changed their reason leave the totals as they are.
        moved = stored.where("counted is null or counted <> counts").select("file_id", "loaded_at", "counts", "counted")
        step = F.col("counts").cast("int") - F.coalesce(F.col("counted").cast("int"), F.lit(0))
        held = (~F.col("counts")).cast("int") - F.coalesce((~F.col("counted")).cast("int"), F.lit(0))
        moved = landing.for_every_task(moved, stored.count())
        pair = [packed_key(c).alias(c) for c in ("restaurant_id", "customer_id")]
        delta = wh.stored_fact().join(moved, ["file_id", "loaded_at"]).groupBy(*pair).agg(
            F.sum(step).alias("sales"), F.sum(F.col("food_cost") * step).cast(MONEY_SUM).alias("amount"), F.sum(held).alias("withdrawn"))
        delta = delta.withColumns({c: key_text(c) for c in ("restaurant_id", "customer_id")})
        total = self._pairs(done, slot).unionByName(delta).groupBy("restaurant_id", "customer_id").agg(
            F.sum("sales").alias("sales"), F.sum("amount").cast(MONEY_SUM).alias("amount"), F.sum("withdrawn").alias("withdrawn"))
        slot = (slot + 1) % KEPT_VERSIONS
        wh._overwrite(total.withColumn("version", F.lit(version).cast("long")).withColumn("slot", F.lit(slot)), "counted_pairs", "slot")
        self.spark.createDataFrame([(version, slot)], LOG).write.mode("append").parquet(wh.path("corrections"))

    # Results -------------------------------------------------------------------
    def fact(self) -> DataFrame:
        """Fact rows of the files that count."""
        out = self._standing(self._log()[0]).where("not counts")
        return self.warehouse.stored_fact().join(out, "file_id", "left_anti")

    def files(self) -> DataFrame:
        """Every archived file, whether it counts, and the file that replaced it or that it repeats."""
        return self._standing(self._log()[0])

    def restaurants(self) -> DataFrame:
        """Visits, distinct visitors and earnings per restaurant from sales that count, and the number of others."""
        version, slot = self._log()
        names = self.warehouse.table("dim_restaurant", version)
        if names is None:
            return self.spark.createDataFrame([], "restaurant_name string, visitors_count bigint, unique_visitors_count bigint, "
                                                  "earnings decimal(28,2), withdrawn_sales bigint")
        sums = self._pairs(version, slot).groupBy("restaurant_id").agg(
            F.sum("sales").alias("visitors_count"), F.count(F.when(F.col("sales") > 0, 1)).alias("unique_visitors_count"),
            F.sum("amount").cast(MONEY_SUM).alias("earnings"), F.sum("withdrawn").alias("withdrawn_sales"))
        return sums.join(names.withColumnRenamed("id", "restaurant_id"), "restaurant_id").select(
            "restaurant_name", "visitors_count", "unique_visitors_count", "earnings", "withdrawn_sales")
