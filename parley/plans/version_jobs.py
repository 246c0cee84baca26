"""Jobs over silver versions, the change feed and the load baselines.

Silver is append-only and versioned by ``_batch_id``, so a change feed between two versions is
a partition-pruned range read in which every row is an insert committed at its batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.plans.loads import DEFAULT_TARGET
from parley.sources import silver
from parley.sources.control import baselines_by_target, standing_rows

CHANGE_COLUMNS = ["id", "conversationstarttime", "bot_conversationtranscriptidname",
                  "bot_conversationtranscriptid", "content"]


def latest_version_row(transcripts: DataFrame) -> DataFrame:
    """One row: the newest version and its row count (-1 and 0 for an empty table)."""
    per_batch = transcripts.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("n"))
    top = per_batch.agg(F.max("_batch_id").alias("v"), F.max_by("n", "_batch_id").alias("n"))
    return top.select(F.coalesce("v", F.lit(-1)).cast("bigint").alias("latest_version"),
                      F.coalesce("n", F.lit(0)).cast("bigint").alias("rows_at_latest"))


def change_feed(transcripts: DataFrame, low: int, high: int | None = None) -> DataFrame:
    """Rows committed in versions ``low..high`` (inclusive) with change type, version and time."""
    batch = F.col("_batch_id")
    rows = transcripts.where(batch >= low) if high is None else transcripts.where(batch.between(low, high))
    return rows.select(
        *CHANGE_COLUMNS,
        F.lit("insert").alias("_change_type"),
        batch.cast("bigint").alias("_commit_version"),
        F.col("_ingested_at").alias("_commit_timestamp"),
    )


# What makes a row the last one of a transcript in its batch, and what counts as a change of it.
STATE_ORDER = ["versionnumber", "_ingested_at", "isdelete", "content", "conversationstarttime",
               "bot_conversationtranscriptid", "bot_conversationtranscriptidname"]
STATE_VALUES = ["conversationstarttime", "bot_conversationtranscriptidname", "bot_conversationtranscriptid", "content"]


def transcript_changes(transcripts: DataFrame, after: int | None = None) -> DataFrame:
    """What each batch did to the transcripts: inserts, updates with old and new values, and deletions.

    A transcript's state in a batch is its last row there; it is compared with its state in the latest
    earlier batch that has it. ``isdelete`` marks a transcript as gone. Rows that change nothing give no
    change. ``after`` leaves out the changes of that version and earlier ones.

    Copies within a batch are settled before the rows are shuffled, so the window over one transcript holds
    a row per batch at most.
    """
    state = F.max_by(F.struct(*STATE_VALUES, F.coalesce("isdelete", F.lit(False)).alias("gone"), "_ingested_at"), F.struct(*STATE_ORDER))
    states = transcripts.groupBy("id", "_batch_id").agg(state.alias("now"))
    before = F.lag("now").over(Window.partitionBy("id").orderBy("_batch_id"))
    compared = states.withColumn("before", before)
    if after is not None:
        compared = compared.where(F.col("_batch_id") > after)

    there, was_there = ~F.col("now.gone"), F.coalesce(~F.col("before.gone"), F.lit(False))
    same = F.struct(*(F.col(f"now.{c}") for c in STATE_VALUES)).eqNullSafe(F.struct(*(F.col(f"before.{c}") for c in STATE_VALUES)))

    def change(kind: str, side: str):
        return F.struct(F.lit(kind).alias("_change_type"), *(F.col(f"{side}.{c}").alias(c) for c in STATE_VALUES))

    changes = (
        F.when(there & ~was_there, F.array(change("insert", "now")))
        .when(there & was_there & ~same, F.array(change("update_preimage", "before"), change("update_postimage", "now")))
        .when(~there & was_there, F.array(change("delete", "before")))
    )
    return compared.select(
        "id", F.col("_batch_id").cast("bigint").alias("_commit_version"), F.col("now._ingested_at").alias("_commit_timestamp"),
        F.inline(changes),
    ).select(*CHANGE_COLUMNS, "_change_type", "_commit_version", "_commit_timestamp")


def inserts_only(changes: DataFrame) -> DataFrame:
    """Keep the inserted rows of a change feed; updates and deletes are ignored."""
    return changes.where(F.col("_change_type") == F.lit("insert"))


def latest_source_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest silver transcript version and how many rows it holds."""
    return latest_version_row(silver.transcripts(spark, tables_dir))


def changes_since_version(spark: SparkSession, tables_dir: str, low: int = 56, high: int = 70) -> DataFrame:
    """The transcript change feed between versions 56 and 70."""
    return change_feed(silver.transcripts(spark, tables_dir), low, high)


def baseline_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each gold target has been loaded, from the baseline control table."""
    return baselines_by_target(silver.baselines(spark, tables_dir))


def _target_baselines(control: DataFrame) -> DataFrame:
    return standing_rows(control).groupBy("target").agg(F.max("baseline_version").alias("baseline"))


def change_counts(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Size of the next increment for ``target``: changes, inserts, transcripts, with content.

    The baseline and latest version are scalars fixed first (as the incremental load fixes
    them); the increment is then a range filter on the version.
    """
    from parley.plans.loads import latest_version
    from parley.sources.control import current_baseline

    t = silver.transcripts(spark, tables_dir)
    baseline = current_baseline(silver.baselines(spark, tables_dir), target)
    baseline = -1 if baseline is None else baseline
    latest = latest_version(t)
    inc = change_feed(t, baseline + 1, latest)
    return inc.agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("_change_type") == "insert").alias("inserts"),
        F.count_distinct("id").alias("transcripts"),
        F.count(F.col("content")).alias("with_content"),
    ).select(F.lit(baseline).cast("bigint").alias("baseline"), F.lit(latest).cast("bigint").alias("latest"),
             "changes", "inserts", "transcripts", "with_content")


def increment_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target: whether an incremental load has work (newer version with rows)."""
    from parley.plans.loads import latest_version

    t = silver.transcripts(spark, tables_dir)
    latest = latest_version(t)
    targets = _target_baselines(silver.baselines(spark, tables_dir))
    per_batch = t.groupBy("_batch_id").agg(F.count(F.lit(1)).alias("n"))
    # Both sides are aggregates (one row per target, one per batch); the range join pairs
    # each target with the batches after its baseline.
    newer = targets.join(F.broadcast(per_batch), F.col("_batch_id") > F.col("baseline"), "left")
    new_rows = newer.groupBy("target", "baseline").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("new_rows"))
    return new_rows.select(
        "target", F.col("baseline").cast("bigint"), F.lit(latest).cast("bigint").alias("latest"),
        F.col("new_rows").cast("bigint"),
        ((F.lit(latest) > F.col("baseline")) & (F.col("new_rows") > 0)).alias("pending"),
    )


# DuckDB statements of what some of these jobs return, over the tables registered as views
# under their names. Tests compare the jobs with them.

LATEST_SOURCE_VERSION_SQL = """
SELECT coalesce(max(_batch_id), -1) AS latest_version,
       count(*) FILTER (WHERE _batch_id = (SELECT max(_batch_id) FROM conversationtranscript)) AS rows_at_latest
FROM conversationtranscript
"""

CHANGES_SINCE_VERSION_SQL = """
SELECT id, conversationstarttime, bot_conversationtranscriptidname, bot_conversationtranscriptid, content,
       'insert' AS _change_type, _batch_id AS _commit_version, _ingested_at AS _commit_timestamp
FROM conversationtranscript
WHERE _batch_id BETWEEN 56 AND 70
"""

BASELINE_LOOKUP_SQL = """
SELECT target, source, baseline_version, recorded_at, loads FROM (
  SELECT *, row_number() OVER (PARTITION BY target ORDER BY baseline_version DESC, recorded_at DESC) AS rn,
         count(*) OVER (PARTITION BY target) AS loads
  FROM load_baselines
) WHERE rn = 1
"""

CHANGE_COUNTS_SQL = """
WITH b AS (SELECT coalesce(max(baseline_version), -1) AS baseline FROM load_baselines
           WHERE target = 'gold.chat.conversations'),
l AS (SELECT coalesce(max(_batch_id), -1) AS latest FROM conversationtranscript)
SELECT (SELECT baseline FROM b) AS baseline, (SELECT latest FROM l) AS latest, count(*) AS changes,
       count(*) AS inserts, count(DISTINCT id) AS transcripts, count(content) AS with_content
FROM conversationtranscript
WHERE _batch_id > (SELECT baseline FROM b) AND _batch_id <= (SELECT latest FROM l)
"""

INCREMENT_PENDING_SQL = """
WITH l AS (SELECT max(_batch_id) AS latest FROM conversationtranscript),
b AS (SELECT target, max(baseline_version) AS baseline FROM load_baselines GROUP BY target)
SELECT target, baseline, (SELECT latest FROM l) AS latest,
       (SELECT count(*) FROM conversationtranscript c
        WHERE c._batch_id > b.baseline AND c._batch_id <= (SELECT latest FROM l)) AS new_rows,
       (SELECT latest FROM l) > baseline
         AND (SELECT count(*) FROM conversationtranscript c
              WHERE c._batch_id > b.baseline AND c._batch_id <= (SELECT latest FROM l)) > 0 AS pending
FROM b
"""
