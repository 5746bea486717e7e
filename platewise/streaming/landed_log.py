"""The sales message log dumped into hourly landing batches.

The log is read once, as a stream; everything else starts from the landed batches.
A record lands once, in the hour it was produced.  Each micro-batch writes its own
partitions below those hours, so a replay replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.functions.text import MONEY_SUM
from platewise.operators import messages
from platewise.session import apply_runtime_conf
from platewise.streaming.messages import MESSAGE_SCHEMA

LANDED = MESSAGE_SCHEMA + ", landed_hour timestamp, batch bigint"


class LandedLog:
    """Landing batches below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        apply_runtime_conf(spark)
        self.spark, self.path = spark, f"{root.rstrip('/')}/landed_messages"

    def records(self) -> DataFrame:
        """All landed records with their hour and micro-batch."""
        try:
            return self.spark.read.schema(LANDED).parquet(self.path)
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc):
                return self.spark.createDataFrame([], LANDED)
            raise

    def append(self, batch: DataFrame, batch_id: int) -> None:
        """Land a micro-batch's records, without those that an earlier one landed."""
        new = batch.dropDuplicates(messages.RECORD_KEY).withColumn("landed_hour", F.date_trunc("hour", "produced_at"))
        hours = [r.landed_hour for r in new.select("landed_hour").distinct().collect()]  # bounded by the time a micro-batch spans
        earlier = self.records().where(F.col("landed_hour").isin(hours) & (F.col("batch") != batch_id)).select(*messages.RECORD_KEY)
        rows = new.join(earlier, messages.RECORD_KEY, "left_anti").withColumn("batch", F.lit(batch_id))
        (rows.hint("rebalance", "landed_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("landed_hour", "batch").parquet(self.path))

    def sales(self) -> DataFrame:
        """Clean sales, once per event, with the hour and partition of the event's first record."""
        first = messages.first_records(messages.parse_records(messages.message_records(self.records().drop("landed_hour", "batch"))))
        landed = first.withColumn("landed_hour", F.date_trunc("hour", "produced_at"))
        return messages.clean_events(landed, keep=("landed_hour", "partition_id"))

    def report(self) -> DataFrame:
        """Per landing batch and log partition: its offsets, records, bytes and sales."""
        key = ["landed_hour", "partition_id"]
        landed = self.records().groupBy(*key).agg(
            F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"), F.count("*").alias("records"),
            F.count(F.when(F.col("msg_value").isNull(), 1)).alias("deletion_markers"),
            F.coalesce(F.sum(F.octet_length("msg_value")), F.lit(0)).cast("long").alias("value_bytes"))
        sold = self.sales().groupBy(*key).agg(F.count("*").alias("sales"), F.sum("food_cost").alias("revenue"))
        return landed.join(sold, key, "left").select(
            *landed.columns, F.coalesce("sales", F.lit(0)).cast("long").alias("sales"), F.coalesce("revenue", F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def stream_into(records: DataFrame, log: LandedLog, checkpoint: str, available_now: bool = True, interval: str = "1 minute"):
    """Start the stream from the message log into the landing batches."""
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            log.append(batch, batch_id)

    writer = records.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
