"""Repair stored gold after faulty loads: find the conversations that differ from silver and rebuild those.

Gold rows can be missing (a batch was skipped), doubled (a load ran twice) or wrong (documents were read by an
older rule). All stored rows are compared with the rows that a full load would write, but only partitions
that hold a damaged conversation are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.operators.gold import COPY_COLUMN, GOLD_COLUMNS, copies_side_by_side, loadable_rows
from parley.plans.loads import GoldTarget, latest_version
from parley.session import ensure_utc, scratch_path
from parley.sources.control import record_baseline
from parley.sources.gold_store import BATCH_COLUMN, PART_COLUMN, finish_rewrite, read_stored, replace_stored, rewrite_parts


def damaged_conversations(stored: DataFrame, right: DataFrame) -> DataFrame:
    """Conversations whose stored gold rows differ from the right ones, with the rows missing and those too many.

    Rows are compared in all gold columns, NULL equal to NULL, and by their number of copies.
    """
    missing = F.col("_right_copies") - F.col("_stored_copies")
    per_id = copies_side_by_side(stored, right, "_stored_copies", "_right_copies").groupBy("id").agg(
        F.sum("_stored_copies").alias("stored_rows"), F.sum("_right_copies").alias("right_rows"),
        F.sum(F.greatest(missing, F.lit(0))).alias("missing_rows"),
        F.sum(F.greatest(-missing, F.lit(0))).alias("surplus_rows"))
    return per_id.where((F.col("missing_rows") > 0) | (F.col("surplus_rows") > 0))


def _parts(rows: DataFrame) -> set[int]:
    """The partitions of stored gold rows: one for each batch, and one for all that was compacted."""
    return {row[0] for row in rows.select(PART_COLUMN).distinct().collect()}


def repair_gold(spark: SparkSession, transcripts: DataFrame, users: DataFrame, target: GoldTarget,
                hours: int = -4) -> DataFrame:
    """Make stored gold equal to a full load of silver, and return :func:`damaged_conversations` as it found them.

    Rows of undamaged conversations stay as they are. Silver's newest version becomes gold's baseline.
    A repair that stopped half-way is completed by the next load or repair.
    """
    ensure_utc(spark)
    finish_rewrite(spark, target.gold_path)
    upper = latest_version(transcripts)
    batch = F.col("_batch_id").cast("bigint")
    # Stored once, so that the documents are parsed once for the comparison and the repair.
    right_path, report_path = scratch_path(spark, "right-gold"), scratch_path(spark, "damaged-gold")
    loadable_rows(transcripts.where(F.col("_batch_id") <= upper), users, hours).select(
        *GOLD_COLUMNS, COPY_COLUMN, batch.alias(BATCH_COLUMN), batch.alias(PART_COLUMN)).write.parquet(right_path)
    right, stored = spark.read.parquet(right_path), read_stored(spark, target.gold_path)
    damaged_conversations(stored, right).write.parquet(report_path)
    report = spark.read.parquet(report_path)

    damaged = report.select("id")
    fresh = right.join(damaged, "id", "left_semi")
    touched = _parts(stored.join(damaged, "id", "left_semi")) | _parts(fresh)
    if touched:
        sound = stored.join(damaged, "id", "left_anti")
        repaired = sound.where(F.col(PART_COLUMN).isin(*touched)).unionByName(fresh)
        if _parts(repaired) == touched:
            rewrite_parts(repaired, target.gold_path)
        else:  # A partition that loses all its rows cannot be replaced by new ones.
            replace_stored(sound.unionByName(fresh), target.gold_path)
    record_baseline(spark, target.control_path, target.target, target.source, upper)
    return report
