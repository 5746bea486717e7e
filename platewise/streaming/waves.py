"""Hourly sales windows from the message log, emitted in daily waves.

A wave is one UTC day of the log.  Records are stored as they come; a day closes
when the log has reached a later one, and then every window in which the day
brought new events is emitted once, with its totals so far.  Below ``root``:

* ``wave_events``: valid records, by wave and micro-batch;
* ``window_waves``: the emitted windows, one partition for each wave;
* ``closed_waves``: the log of finished waves.

Micro-batches and waves replace only their own partitions, and a wave's log row
comes last.  A stop at any point neither loses nor repeats a row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM
from platewise.operators import messages
from platewise.session import apply_runtime_conf
from platewise.streaming.messages import EVENT_COLUMNS, WINDOW_KEY

EVENTS = ("event_id string, partition_id int, msg_offset bigint, produced_at timestamp, restaurant_name string, food_name string, "
          "first_name string, food_cost decimal(30,15), ordered_at timestamp, copies bigint, wave date, batch bigint")
WINDOWS = ("restaurant_name string, window_start timestamp, window_end timestamp, orders bigint, revenue decimal(28,2), wave date")
COLUMNS = ["wave", "restaurant_name", "window_start", "window_end", "orders", "revenue"]


class WindowWaves:
    """The stored events and emitted windows below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        apply_runtime_conf(spark)
        self.spark, self.root = spark, root.rstrip("/")

    def _read(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise

    def _overwrite(self, rows: DataFrame, name: str, *partitions: str) -> None:
        (rows.hint("rebalance", *partitions).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partitions).parquet(f"{self.root}/{name}"))

    def last_closed(self) -> dt.date | None:
        return self._read("closed_waves", "wave date").agg(F.max("wave")).first()[0]

    def emitted(self) -> DataFrame:
        """Every window that a finished wave changed, with its totals up to then."""
        closed = self._read("closed_waves", "wave date").distinct()
        return self._read("window_waves", WINDOWS).join(closed, "wave", "left_semi").select(*COLUMNS)

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Store a micro-batch's events, and close the days before its newest.

        A record read only after its day was closed belongs to the next wave.
        """
        closed = self.last_closed()
        day = F.to_date("produced_at")
        if closed is not None:
            day = F.greatest(day, F.lit(closed + dt.timedelta(days=1)))
        events = messages.first_records(messages.parse_records(messages.message_records(batch))).select(*EVENT_COLUMNS)
        self._overwrite(events.withColumn("wave", day).withColumn("batch", F.lit(batch_id)), "wave_events", "wave", "batch")
        newest = batch.agg(F.max(F.to_date("produced_at"))).first()[0]
        if newest is not None:
            self.close(newest)

    def close(self, before: dt.date | None = None) -> None:
        """Emit the windows of all open days, or of those before a day."""
        stored, closed = self._read("wave_events", EVENTS), self.last_closed()
        due = stored if closed is None else stored.where(F.col("wave") > F.lit(closed))
        due = due if before is None else due.where(F.col("wave") < F.lit(before))
        waves = [r.wave for r in due.select("wave").distinct().orderBy("wave").collect()]  # one for each day
        if not waves:
            return
        # An event belongs to its first record; copies in later waves change nothing.
        first = F.min_by(F.struct("wave", *EVENT_COLUMNS[1:]), F.struct("wave", *messages.FIRST_RECORD))
        events = due.groupBy("event_id").agg(first.alias("first")).select("event_id", "first.*")
        if closed is not None:
            events = events.join(stored.where(F.col("wave") <= F.lit(closed)).select("event_id"), "event_id", "left_anti")
        gained = self._per_wave(events)
        before_wave = self._read("window_waves", WINDOWS).where(F.col("wave") < F.lit(waves[0])).join(
            gained.select(*WINDOW_KEY).distinct(), WINDOW_KEY, "left_semi")
        known = before_wave.groupBy(*WINDOW_KEY, "window_end").agg(F.max_by(F.struct("orders", "revenue"), "wave").alias("last")).select(
            *WINDOW_KEY, "window_end", "last.*", F.lit(None).cast("date").alias("wave"))
        so_far = Window.partitionBy(*WINDOW_KEY).orderBy(F.asc_nulls_first("wave")).rowsBetween(Window.unboundedPreceding, 0)
        totals = known.unionByName(gained).select(
            *WINDOW_KEY, "window_end", F.sum("orders").over(so_far).alias("orders"),
            F.sum("revenue").over(so_far).cast(MONEY_SUM).alias("revenue"), "wave").where("wave is not null")
        self._overwrite(totals, "window_waves", "wave")
        self.spark.createDataFrame([(w,) for w in waves], "wave date").write.mode("append").parquet(f"{self.root}/closed_waves")

    def _per_wave(self, events: DataFrame) -> DataFrame:
        """Orders and revenue that each wave adds to its windows."""
        start = F.date_trunc("hour", "ordered_at")
        return messages.clean_events(events, keep=("wave",)).groupBy("restaurant_name", start.alias("window_start"), "wave").agg(
            F.count("*").alias("orders"), F.sum("food_cost").cast(MONEY_SUM).alias("revenue")).withColumn(
            "window_end", F.col("window_start") + F.expr("INTERVAL 1 HOUR"))


def stream_windows(records: DataFrame, waves: WindowWaves, checkpoint: str, available_now: bool = True,
                   interval: str = "1 hour"):
    """Start the stream from log records into the waves; the newest day stays open until ``waves.close()``."""
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            waves.append(batch, batch_id)

    writer = records.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
