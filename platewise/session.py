"""Session settings the library relies on, and where it may write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every platewise job expects.  Timestamps are reported in UTC, AQE
# re-plans joins and shuffle sizes at run time (its broadcast conversion is the
# size check for joins against tables that grow with the data), and duplicate
# keys in JSON objects keep their last value.  A union does not report its
# inputs' partitioning: with that reporting on, joining two unions of inputs
# with different partition counts fails to plan ("Can't zip RDDs").
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.unionOutputPartitioning": "false",
}


def build_session(master: str | None = None, app_name: str = "platewise",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_conf(spark)
    return spark


def apply_runtime_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the library relies on."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming checkpoints below it, so a
    lost executor never takes state with it.  Only a local session without
    the setting gets a private temporary folder.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        base = tempfile.mkdtemp(prefix="platewise-")
        spark.sparkContext.setCheckpointDir(base)
    return base


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder below the shared folder for one run."""
    base = shared_dir(spark).rstrip("/")
    path = f"{base}/platewise/{label}-{uuid.uuid4().hex[:12]}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and cut its lineage.

    Use it where several consumers read one intermediate result, or where a
    result must not be recomputed differently (sampled ranges, random ids).
    The rows are cached only while the checkpoint is written, so the plan is
    computed once; afterwards they are read back from the reliable copy.
    """
    shared_dir(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
