"""The hourly warehouse job: validate, load, clean, upsert, summarise, commit.

Tables live below one root folder (the catalog), passed in by the caller:

* ``manifest``  append-only log of file statuses: ``started`` when a batch
  begins (with its batch time), then ``archived`` or ``error``;
* ``arrivals``  append-only log of listing rows that a stream brought;
* ``commits``   append-only log of committed batches and table versions;
* ``raw_sales``, ``stg_sales``: one ``version`` partition per batch;
* ``visitor_sketches``: one ``version`` partition per run;
* ``dim_*``, the sales per pair of names and the four summaries: one version
  per commit, in a ring of ``KEPT_VERSIONS`` slots.  A new version replaces
  the oldest, so storage follows the tables' size and not the number of runs,
  and readers of the versions before it are not disturbed;
* ``fact_sales``: partitioned by ``loaded_at``, one partition per batch;
* ``tokens``: the tokenised lines of a run's due files, written once and read
  by its validation and raw load, in the slot of the run.

Writes replace only their own partitions (dynamic partition overwrite), and
readers see only committed versions, so a batch that fails half-way is
redone with its original batch time and replaces its partial output: a
retry never adds sales and never loses a batch.  Files are retired (marked
``archived``) only after the batch commits.

A run takes every due batch at once and processes them set-wise, which
equals running them one after another: dimensions keep the latest batch a
name occurs in, and summaries are rebuilt from the whole committed fact.
"""

from __future__ import annotations

import datetime as dt
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from platewise.operators import clean, ingest, sketches, star, summaries
from platewise.operators.ingest import ARCHIVED, ERROR, STARTED
from platewise.session import apply_runtime_conf, materialize, shared_dir
from platewise.sources import landed, landing

NAME_DIMENSIONS = {"dim_restaurant": "restaurant_name", "dim_customer": "first_name", "dim_food": "food_name"}
#: Summaries of the pairs of names, and whether it adds up sales per food or sales per customer.
SUMMARIES = {
    "restaurant_earnings": (summaries.restaurant_earnings, True),
    "food_sales": (summaries.food_sales, True),
    "customer_visits": (summaries.customer_visits, False),
}
MANIFEST_SCHEMA = ("file_id bigint, filename string, batch_id bigint, loaded_at timestamp, row_count bigint, "
                   "bad_rows bigint, status string, recorded_at timestamp")
LISTING_SCHEMA = "file_id bigint, path string, header string, arrived_at timestamp, byte_size bigint"
COMMITS_SCHEMA = "batch_id bigint, loaded_at timestamp, version bigint, slot int, committed_at timestamp"
FACT_SCHEMA = ("transaction_id string, restaurant_id string, customer_id string, food_id string, "
               "food_cost decimal(18,2), file_id bigint, loaded_at timestamp")
KEPT_VERSIONS = 3


@dataclass
class BatchPlan:
    """The due batches of one run and their validated files."""

    files: DataFrame           # manifest rows of the due files, checkpointed
    accepted: list[int]        # accepted batch ids, ascending
    rejected: list[int]
    base_version: int | None   # committed version the run builds on
    slot: int = 0              # of the version that the run writes
    tokens: DataFrame | None = None  # tokenised lines of the due files

    @property
    def version(self) -> int | None:
        return self.accepted[-1] if self.accepted else None


class Warehouse:
    """The sales warehouse below ``root`` and the job that maintains it."""

    def __init__(self, spark: SparkSession, root: str):
        apply_runtime_conf(spark)
        shared_dir(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas = {}  # of the tables written by this object

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Logs --------------------------------------------------------------------
    def _read_log(self, name: str, schema: str | StructType) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(self.path(name))
        except Exception as exc:
            if any(sign in str(exc) for sign in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
                return self.spark.createDataFrame([], schema)
            raise

    def manifest_log(self) -> DataFrame:
        return self._read_log("manifest", MANIFEST_SCHEMA)

    def manifest(self) -> DataFrame:
        """The latest recorded status of every file (a file-level table)."""
        final = F.when(F.col("status") == STARTED, F.lit(0)).otherwise(F.lit(1))
        w = Window.partitionBy("file_id").orderBy(F.desc("recorded_at"), F.desc(final))
        return (self.manifest_log().withColumn("_n", F.row_number().over(w)).where("_n = 1")
                .drop("_n", "recorded_at"))

    def commits(self) -> DataFrame:
        return self._read_log("commits", COMMITS_SCHEMA)

    def record_arrivals(self, listing: DataFrame) -> None:
        """Keep listing rows until their hour is loaded; a repeated row does no harm."""
        listing.write.mode("append").parquet(self.path("arrivals"))

    def arrivals(self) -> DataFrame:
        return self._read_log("arrivals", LISTING_SCHEMA)

    def current_version(self) -> int | None:
        return self._newest()[0]

    def _newest(self) -> tuple[int | None, int]:
        """The newest committed version and its slot."""
        newest = self.commits().agg(F.max(F.struct("version", "slot"))).first()[0]
        return (newest.version, newest.slot) if newest else (None, -1)

    # Readers -----------------------------------------------------------------
    def table(self, name: str, version: int | None = None) -> DataFrame | None:
        """A versioned table at the given (default: current) version; without rows if that is no longer kept."""
        v = self.current_version() if version is None else version
        stored = None if v is None else self._stored(name)
        if stored is None:
            return None
        if "slot" not in stored.columns:  # kept for every batch
            return stored.where(F.col("version") == v).drop("version")
        slots = [r.slot for r in self.commits().where(F.col("version") == v).select("slot").distinct().collect()]
        kept = stored.where(F.col("slot").isin(slots)) if slots else stored  # not committed yet: the run's own
        return kept.where(F.col("version") == v).drop("version", "slot")

    def of_batches(self, name: str) -> DataFrame:
        """Rows that a table keeps for every batch, of committed batches only."""
        done = self.commits().select(F.col("batch_id").alias("version")).distinct()
        return self._stored(name).join(done, "version", "left_semi").drop("version", "file_id", "extra")

    def _stored(self, name: str) -> DataFrame | None:
        """A stored table; None if it never got a row and its columns are not known here."""
        if name in self._schemas:
            return self._read_log(name, self._schemas[name])
        try:
            return self.spark.read.parquet(self.path(name))
        except Exception as exc:
            if any(sign in str(exc) for sign in ("PATH_NOT_FOUND", "does not exist", "UNABLE_TO_INFER_SCHEMA")):
                return None
            raise

    def fact(self) -> DataFrame | None:
        """Fact rows of committed batches only."""
        return None if self.current_version() is None else self.stored_fact().select(*star.FACT_COLUMNS)

    def stored_fact(self) -> DataFrame:
        """The same with each sale's file."""
        fact = self._read_log("fact_sales", FACT_SCHEMA)
        return fact.join(self.commits().select("loaded_at"), "loaded_at", "left_semi")

    # Planning ----------------------------------------------------------------
    def plan(self, listing: DataFrame, lines: DataFrame, until: dt.datetime | None = None,
             run_at: dt.datetime | None = None) -> BatchPlan:
        """Validate the files of every due batch not yet archived or rejected.

        ``until`` is the time of the run: batches timed after it are not due.
        Files left ``started`` by an interrupted run keep their batch time.
        A file whose hour has already been loaded (it arrived after that
        hour's run, or two runs fell in one hour) joins a batch timed at this
        run (``run_at``, default now), kept strictly after every recorded
        batch so batch times never repeat.
        """
        candidates = landing.candidate_files(listing)
        if until is not None:
            candidates = candidates.where(F.col("loaded_at") <= F.lit(until))
        state = self.manifest()
        closed = state.where(F.col("status").isin(ARCHIVED, ERROR))
        done = closed.select("file_id")
        started = state.where(F.col("status") == STARTED).select("file_id", F.col("loaded_at").alias("_recorded"))
        due = (candidates.join(done, "file_id", "left_anti").join(started, "file_id", "left")
               .withColumn("loaded_at", F.coalesce("_recorded", "loaded_at")))
        last = closed.agg(F.max("loaded_at")).first()[0]
        if last is not None:
            now = run_at or dt.datetime.now()
            later = max(now, last + dt.timedelta(microseconds=1))
            due = due.withColumn("loaded_at", F.when(
                F.col("_recorded").isNull() & (F.col("loaded_at") <= F.lit(last)), F.lit(later)
            ).otherwise(F.col("loaded_at")))
        due = materialize(due.drop("_recorded"))
        count = due.count()
        if not count:
            empty = self.spark.createDataFrame([], MANIFEST_SCHEMA).drop("recorded_at")
            return BatchPlan(empty, [], [], self.current_version())
        base, slot = self._newest()
        slot = (slot + 1) % KEPT_VERSIONS
        if landed.HOUR in lines.columns:
            lines = landed.of_hours(lines, due)
        # The due lines are tokenised once and written for this run; both
        # validation and the raw load read them back.  They lie together by
        # batch, and so do the tables that are written from them.
        run = time.time_ns()
        self._overwrite(landing.batch_records(lines, due, count).withColumn("run", F.lit(run)).withColumn("slot", F.lit(slot)), "tokens", "slot")
        tokens = self._stored("tokens").where((F.col("slot") == slot) & (F.col("run") == run)).drop("slot", "run")
        parsed = landing.parse_records(landing.for_every_task(due, count), tokens)
        manifest = ingest.load_manifest(ingest.validate_files(due, parsed))
        files = materialize(self._with_recorded_ids(manifest, state))
        per_batch = files.groupBy("batch_id").agg(F.max((F.col("status") == ERROR).cast("int")).alias("bad"))
        rows = per_batch.orderBy("batch_id").collect()
        return BatchPlan(files, [r.batch_id for r in rows if not r.bad], [r.batch_id for r in rows if r.bad], base, slot, tokens)

    def _with_recorded_ids(self, manifest: DataFrame, state: DataFrame) -> DataFrame:
        """Number the planned batches: an interrupted batch keeps its id, so that
        its retry replaces what it stored; others continue after every recorded id."""
        recorded = state.where(F.col("status") == STARTED).select("file_id", F.col("batch_id").alias("_kept"))
        batches = (manifest.join(recorded, "file_id", "left").groupBy("batch_id").agg(F.max("_kept").alias("kept"))
                   .orderBy("batch_id").collect())  # one row for each hour that is due
        following = (state.agg(F.max("batch_id")).first()[0] or 0) + 1
        ids = []
        for batch in batches:
            ids.append((batch.batch_id, batch.kept or following))
            following += batch.kept is None
        planned = self.spark.createDataFrame(ids, "batch_id long, _id long")
        id_type = manifest.schema["batch_id"].dataType
        return (manifest.join(F.broadcast(planned), "batch_id").withColumn("batch_id", F.col("_id").cast(id_type))
                .select(*manifest.columns))

    # Steps -------------------------------------------------------------------
    def record(self, plan: BatchPlan, batch_ids: list[int], status: str | None = None) -> None:
        """Append file statuses for the batches (default: their planned status)."""
        if not batch_ids:
            return
        rows = plan.files.where(F.col("batch_id").isin(batch_ids))
        if status is not None:
            rows = rows.withColumn("status", F.lit(status))
        rows = rows.withColumn("recorded_at", F.current_timestamp())
        rows.select(*[c.split()[0] for c in MANIFEST_SCHEMA.split(", ")]).write.mode("append").parquet(
            self.path("manifest"))

    def _overwrite(self, df: DataFrame, name: str, *partitions: str, together: bool = False) -> None:
        """Replace the partitions present in ``df``, leaving the others.

        Rows are rebalanced on the partition column first, so each batch or
        version is written as a few files (AQE splits an oversized one)
        instead of one small file per task and partition.  Rows that lie
        ``together`` already, or all go to one slot, are written as they lie.
        Zstandard halves the room that random and hashed ids take.
        """
        self._schemas[name] = df.schema
        spread = [p for p in partitions if p != "slot"]
        if spread and not together:
            df = df.hint("rebalance", *spread)
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", "zstd")
         .partitionBy(*partitions).parquet(self.path(name)))

    def _store_version(self, df: DataFrame, name: str, plan: BatchPlan) -> None:
        """Write a versioned table's new version over the oldest one kept."""
        self._overwrite(df.withColumn("version", F.lit(plan.version)).withColumn("slot", F.lit(plan.slot)), name, "slot")

    def load_raw(self, plan: BatchPlan, listing: DataFrame, lines: DataFrame) -> None:
        """Write each accepted batch's raw rows as that batch's raw version."""
        count = plan.files.count()
        accepted = landing.for_every_task(plan.files.where(F.col("batch_id").isin(plan.accepted)), count)
        files = landing.candidate_files(listing).drop("loaded_at").join(
            accepted.select("file_id", "loaded_at"), "file_id")
        parsed = landing.parse_records(landing.for_every_task(files, count), plan.tokens)
        batches = accepted.select("loaded_at", F.col("batch_id").alias("version")).distinct()
        raw = ingest.load_raw(accepted, parsed, keep=("file_id", "extra")).join(F.broadcast(batches), "loaded_at")
        self._overwrite(raw, "raw_sales", "version", together=True)

    def stage(self, plan: BatchPlan) -> None:
        """Clean the batches' raw rows, read back so their ids are fixed."""
        raw = self._stored("raw_sales").where(F.col("version").isin(plan.accepted))
        self._overwrite(clean.clean_sales(raw, keep=("file_id", "version")), "stg_sales", "version", together=True)

    def update_star(self, plan: BatchPlan) -> None:
        """Upsert the dimensions and write the batches' fact partitions."""
        staged = (self._stored("stg_sales")
                  .where(F.col("version").isin(plan.accepted)).drop("version"))
        current = plan.base_version
        for name, col in NAME_DIMENSIONS.items():
            existing = self.table(name, current) if current is not None else None
            dim = star.upsert_name_dimension(existing, staged, col)
            self._store_version(dim, name, plan)
        existing = self.table("dim_source", current) if current is not None else None
        self._store_version(star.upsert_source_dimension(existing, staged), "dim_source", plan)
        self._overwrite(star.fact_rows(staged, keep=("file_id",)), "fact_sales", "loaded_at", together=True)

    def rebuild_summaries(self, plan: BatchPlan) -> None:
        """Rebuild the four summaries for the new version.

        The committed fact is kept reduced to sales per restaurant and food and
        per restaurant and customer (the ``pair_sales`` table, versioned like the
        dimensions); a run adds only its own batches to the previous version, so
        its cost follows the batch and the pairs, not the whole fact.  The summaries equal
        a full rebuild from the fact left-joined to the dimensions.
        """
        fact = self.spark.read.schema(FACT_SCHEMA).parquet(self.path("fact_sales"))
        batches = plan.files.where(F.col("batch_id").isin(plan.accepted)).select("loaded_at").distinct()
        delta = summaries.reduce_fact(fact.join(F.broadcast(batches), "loaded_at", "left_semi"))
        current = plan.base_version
        previous = self.table("pair_sales", current) if current is not None else None
        reduced = delta if previous is None else summaries.merge_reduced(previous, delta)
        self._store_version(reduced, "pair_sales", plan)
        dims = [self.table(name, plan.version) for name in NAME_DIMENSIONS]
        named = summaries.name_reduced(self.table("pair_sales", plan.version), *dims)
        for name, (build, by_food) in SUMMARIES.items():
            summary = build(named.where(F.col("by_food") == by_food))
            self._store_version(summary, name, plan)
        self._store_version(summaries.visits_of_customers(self.table("customer_visits", plan.version)), "restaurant_visits", plan)
        staged = (self._stored("stg_sales")
                  .where(F.col("version").isin(plan.accepted)).drop("version"))
        states = sketches.visitor_sketches(staged).withColumn("version", F.lit(plan.version))
        self._overwrite(states, "visitor_sketches", "version", together=True)

    def commit(self, plan: BatchPlan) -> None:
        """Make the batches visible, then retire their files."""
        batches = (plan.files.where(F.col("batch_id").isin(plan.accepted))
                   .select("batch_id", "loaded_at").distinct()
                   .withColumn("version", F.lit(plan.version).cast("long")).withColumn("slot", F.lit(plan.slot))
                   .withColumn("committed_at", F.current_timestamp()))
        batches.write.mode("append").parquet(self.path("commits"))
        self.record(plan, plan.accepted)

    # The job -----------------------------------------------------------------
    def run(self, listing: DataFrame, lines: DataFrame, until: dt.datetime | None = None,
            run_at: dt.datetime | None = None) -> BatchPlan:
        """Process every due batch; with nothing due it writes nothing."""
        plan = self.plan(listing, lines, until, run_at)
        self.record(plan, plan.rejected)
        if plan.accepted:
            self.record(plan, plan.accepted, STARTED)
            self.load_raw(plan, listing, lines)
            self.stage(plan)
            self.update_star(plan)
            self.rebuild_summaries(plan)
            self.commit(plan)
        return plan

    # Results -----------------------------------------------------------------
    def restaurant_report(self) -> DataFrame:
        """Visits, distinct visitors and earnings per restaurant."""
        visits = self.table("restaurant_visits")
        earnings = self.table("restaurant_earnings")
        if visits is None:
            return self.spark.createDataFrame(
                [], "restaurant_name string, unique_visitors_count bigint, visitors_count bigint, "
                    "earnings decimal(28,2)")
        e = earnings.select(F.col("restaurant_name").alias("_r"), "earnings")
        return visits.join(e, visits["restaurant_name"].eqNullSafe(e["_r"]), "left").select(
            "restaurant_name", "unique_visitors_count", "visitors_count", "earnings")

    def approx_unique_visitors(self) -> DataFrame:
        """Estimated distinct visitors per restaurant, merged from the stored
        per-batch sketches of committed batches."""
        states = self.spark.read.parquet(self.path("visitor_sketches"))
        committed = states.join(self.commits().select("loaded_at", "version"), ["loaded_at", "version"], "left_semi")
        return sketches.merge_visitor_sketches(committed)

    def batch_totals(self) -> DataFrame:
        """Fact rows and cost total per committed batch."""
        fact = self.fact()
        if fact is None:
            return self.spark.createDataFrame([], "loaded_at timestamp, fact_rows bigint, cost_total decimal(28,2)")
        return fact.groupBy("loaded_at").agg(
            F.count(F.lit(1)).alias("fact_rows"), F.sum("food_cost").cast("decimal(28,2)").alias("cost_total"))
