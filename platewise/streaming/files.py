"""New landing files as a stream that drives the hourly warehouse job.

The stream carries listing rows (file_id, path, header, arrived_at,
byte_size) as they are published, one folder drop per listing.  Its
checkpoint records which drops were consumed, so a restarted stream reads
only new ones; the warehouse manifest records which files were loaded, so a
re-delivered listing row is never loaded twice.  The warehouse also keeps
every listing row that arrived, since one hour's files can come in several
micro-batches: an hour is loaded, from all of its files, once the listing has
reached a later hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from platewise.plans.warehouse import LISTING_SCHEMA, Warehouse
from platewise.sources import landed
from platewise.sources.csv_files import FILE_COLUMNS, landing_from_files, text_options

LANDED_LINES = "landed_lines"


def listing_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None) -> DataFrame:
    """Listing rows published as Parquet files into ``folder``."""
    reader = spark.readStream.schema(LISTING_SCHEMA).option("pathGlobFilter", "*.parquet")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def ingest_new_files(listing: DataFrame, lines: DataFrame, warehouse: Warehouse, checkpoint: str,
                     available_now: bool = True, interval: str = "1 hour"):
    """Start the stream; each micro-batch loads the hours that it completes.

    The newest hour stays open; ``warehouse.run(warehouse.arrivals(), lines)``
    loads it when no more of its files can come.

    ``available_now`` processes everything published and stops (a scheduled
    catch-up run); otherwise the query triggers every ``interval``.
    """
    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        warehouse.record_arrivals(batch)
        arrivals = warehouse.arrivals()
        warehouse.run(arrivals, lines, until=arrivals.agg(F.date_trunc("hour", F.max("arrived_at"))).first()[0])

    writer = listing.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def csv_folder_stream(spark: SparkSession, root: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of new files below a landing folder as a stream."""
    reader = text_options(spark.readStream)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.load(root).select(*FILE_COLUMNS)


def load_csv_hours(warehouse: Warehouse, until: dt.datetime | None = None) -> None:
    """Load the hours whose files the stream has stored, the open one too unless ``until`` excludes it."""
    warehouse.run(warehouse.arrivals(), warehouse.spark.read.parquet(warehouse.path(LANDED_LINES)), until=until)


def ingest_csv_folder(files: DataFrame, root: str, warehouse: Warehouse, checkpoint: str,
                      available_now: bool = True, interval: str = "1 hour"):
    """Start the stream of new CSV files into the warehouse job.

    The stream's checkpoint keeps the processed file list, so a restart reads only
    new files; only ``raw/*.csv`` files are loaded.  Their lines are stored by the
    hour that loads them, since one hour's files can come in several micro-batches.
    An hour is loaded once a file of a later hour arrives; :func:`load_csv_hours`
    loads the newest when no more of its files can come.
    """
    def run_batch(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        listing, lines = landing_from_files(batch, root)
        landed.store(listing, lines, warehouse.path(LANDED_LINES))
        warehouse.record_arrivals(listing)
        load_csv_hours(warehouse, warehouse.arrivals().agg(F.date_trunc("hour", F.max("arrived_at"))).first()[0])

    writer = files.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
