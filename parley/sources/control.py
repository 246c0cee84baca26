"""The append-only control table recording how far each gold target has been loaded.

Rows are ``(target, source, baseline_version, recorded_at)``. A target's baseline is the
largest version recorded for it, not the newest row. Rows are only ever appended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

CONTROL_SCHEMA = "target STRING, source STRING, baseline_version BIGINT, recorded_at TIMESTAMP"

# Special versions: a full load of an empty silver table records -1 (every batch is new to
# it); a re-ingest records -2, after which the target has no baseline until a full load.
EMPTY_LOAD = -1
RESET = -2


def read_control(spark: SparkSession, path: str) -> DataFrame:
    """The control table at ``path``; an empty frame when nothing has been recorded yet."""
    try:
        return spark.read.schema(CONTROL_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], CONTROL_SCHEMA)


def standing_rows(control: DataFrame) -> DataFrame:
    """The recorded loads that still count: those after their target's latest reset, if it had one."""
    resets = control.where(F.col("baseline_version") < EMPTY_LOAD).groupBy(F.col("target").alias("_target")).agg(
        F.max("recorded_at").alias("_reset_at"))
    rows = control.where(F.col("baseline_version") >= EMPTY_LOAD)
    rows = rows.join(resets, F.col("target") == F.col("_target"), "left")
    return rows.where("_reset_at is null or recorded_at > _reset_at").drop("_target", "_reset_at")


def baselines_by_target(control: DataFrame) -> DataFrame:
    """One row per target: its largest baseline, the source and time of that row, and loads."""
    control = standing_rows(control)
    chosen = F.max_by(
        F.struct("source", "recorded_at"), F.struct("baseline_version", "recorded_at")
    )
    return control.groupBy("target").agg(
        F.max("baseline_version").alias("baseline_version"),
        chosen.alias("_row"),
        F.count(F.lit(1)).alias("loads"),
    ).select(
        "target", F.col("_row.source").alias("source"), "baseline_version",
        F.col("_row.recorded_at").alias("recorded_at"), "loads",
    )


def current_baseline(control: DataFrame, target: str) -> int | None:
    """The largest version recorded for ``target``, or None when it must be fully loaded.

    Rows recorded before the target's latest reset marker (see :func:`record_reset`) no longer
    count; with no row after it the target has no baseline.
    """
    row = standing_rows(control.where(F.col("target") == target)).agg(F.max("baseline_version")).first()
    return None if row is None or row[0] is None else int(row[0])


def record_baseline(spark: SparkSession, path: str, target: str, source: str, version: int) -> bool:
    """Append ``(target, source, version, now)`` unless the target already has ``version`` or more.

    Returns True when a row was appended. Recording the same version twice adds one row only.
    """
    current = current_baseline(read_control(spark, path), target)
    if current is not None and current >= version:
        return False
    row = spark.createDataFrame([(target, source, int(version))],
                                "target STRING, source STRING, baseline_version BIGINT")
    row.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)
    return True


def record_reset(spark: SparkSession, path: str, target: str, source: str) -> None:
    """Record that ``target`` must be fully reloaded: a baseline of -1 after a re-ingest.

    Re-ingest restarts silver batch ids at 0, so older baselines no longer mean anything. The
    marker row has version -2; :func:`current_baseline` ignores every row recorded before the
    latest marker, so the next incremental load demands a full load. Earlier rows are kept.
    """
    row = spark.createDataFrame([(target, source, RESET)],
                                "target STRING, source STRING, baseline_version BIGINT")
    row.withColumn("recorded_at", F.current_timestamp()).write.mode("append").parquet(path)


def compact_control(spark: SparkSession, path: str, new_path: str) -> int:
    """Write the control table's rows to a fresh folder as one file; returns the row count.

    Each recorded load appends one small file; after many loads, readers can be pointed at the
    compacted copy. The old folder is left in place for operations to retire; ``new_path``
    must not exist yet. The table holds one row per load, so one file is enough.
    """
    rows = read_control(spark, path)
    rows.coalesce(1).write.mode("errorifexists").parquet(new_path)
    return spark.read.schema(CONTROL_SCHEMA).parquet(new_path).count()
