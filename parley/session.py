"""Session settings the jobs rely on, and the shared scratch location they write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job expects. Times are computed as UTC wall clock, and adaptive execution
# re-plans joins and aggregations from measured shuffle sizes (runtime broadcast of a small
# side, coalescing of small partitions, splitting of skewed ones).
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Start dates, shifted wall-clock times and epoch conversions are defined in UTC; a session
    in another zone would move ``to_date`` and casts to ``timestamp_ntz``.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def apply_job_conf(spark: SparkSession) -> None:
    """Apply :data:`JOB_CONF` to a session the caller owns."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write intermediate tables, gold stores or stream progress put them here, so
    that every executor sees them and lost executors can be replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A local session is a one-machine cluster: a fresh folder of its own is shared by all
        # of its tasks. It is set on the session so later jobs of the run use the same one.
        root = tempfile.mkdtemp(prefix="parley-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for job outputs and progress"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def build_session(master: str | None = "local[*]", app: str = "parley", shuffle_partitions: int | None = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A session for command-line runs and tests: UI off, UTC, adaptive execution on.

    Pass ``master=None`` and ``shuffle_partitions=None`` under ``spark-submit`` to keep the
    cluster's own settings.
    """
    builder = SparkSession.builder.appName(app).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in JOB_CONF.items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
