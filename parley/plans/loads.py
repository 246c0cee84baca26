"""Gold loads: full rebuild, incremental append safe to replay, and a merge keyed by transcript.

Versions are silver ``_batch_id`` values. A load fixes its upper version ``L`` before reading,
reads only rows up to ``L``, writes idempotently, and only then records ``L`` in the control
table. A crash between the write and the record makes the next run repeat the same write.
Run one writer per target at a time, stages one after another.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parley.operators.gold import (
    COPY_COLUMN,
    GOLD_COLUMNS,
    GOLD_SCHEMA,
    USER_COLUMNS,
    gold_rows,
    gold_rows_as_loaded,
    loadable_rows,
    sender_lookup,
    user_dimension,
)
from parley.operators.transcripts import latest_versions
from parley.session import ensure_utc
from parley.sources.control import current_baseline, read_control, record_baseline, record_reset
from parley.sources.gold_store import (
    PART_COLUMN,
    current_folder,
    finish_rewrite,
    overwrite_batches,
    publish,
    read_stored,
    replace_gold,
    rewrite_parts,
)

DEFAULT_TARGET = "gold.chat.conversations"
DEFAULT_SOURCE = "silver.crm.conversationtranscript"


class FullLoadRequired(RuntimeError):
    """An incremental load found no baseline for its target: run a full load first."""


@dataclass(frozen=True)
class GoldTarget:
    """Where a gold table and its load baselines live."""

    gold_path: str
    control_path: str
    target: str = DEFAULT_TARGET
    source: str = DEFAULT_SOURCE


@dataclass
class Increment:
    """The work of one incremental load: versions ``baseline < v <= latest`` and their rows."""

    baseline: int
    latest: int
    rows: DataFrame | None
    written: dict | None = None

    @property
    def pending(self) -> bool:
        return self.rows is not None


def latest_version(transcripts: DataFrame) -> int:
    """The newest silver version (largest ``_batch_id``); -1 for an empty table."""
    value = transcripts.agg(F.max("_batch_id")).first()[0]
    return -1 if value is None else int(value)


def full_load(spark: SparkSession, transcripts: DataFrame, users: DataFrame, target: GoldTarget,
              hours: int = -4, metrics: dict | None = None) -> int:
    """Rebuild gold from every silver transcript row and record the loaded version.

    Returns the version loaded (-1 for an empty silver table: every later batch is new).
    ``metrics``, when given, receives the row counts observed during the write.
    """
    ensure_utc(spark)
    upper = latest_version(transcripts)
    rows = loadable_rows(transcripts.where(F.col("_batch_id") <= upper), users, hours)
    observation = Observation("gold_full_load")
    replace_gold(rows, target.gold_path, observation)
    if metrics is not None:
        metrics.update(observation.get)
    record_baseline(spark, target.control_path, target.target, target.source, upper)
    return upper


def restore_as_loaded(spark: SparkSession, transcripts: DataFrame, users: DataFrame, target: GoldTarget,
                      hours: int = -4) -> int:
    """Rebuild lost gold as one scheduled load per batch had left it, and record the newest version.

    A full load would name every sender by today's directory; this names each one as the directory
    stood when the message was loaded.
    """
    ensure_utc(spark)
    upper = latest_version(transcripts)
    replace_gold(gold_rows_as_loaded(transcripts.where(F.col("_batch_id") <= upper), users, hours), target.gold_path)
    record_baseline(spark, target.control_path, target.target, target.source, upper)
    return upper


def plan_increment(spark: SparkSession, transcripts: DataFrame, target: GoldTarget) -> Increment:
    """Fix the version range of the next incremental load and whether it has any row.

    Raises :class:`FullLoadRequired` when the target has no baseline.
    """
    baseline = current_baseline(read_control(spark, target.control_path), target.target)
    if baseline is None:
        raise FullLoadRequired(
            f"no baseline recorded for {target.target}; run a full load before incremental loads"
        )
    upper = latest_version(transcripts)
    if upper <= baseline:
        return Increment(baseline, upper, None)
    rows = transcripts.where(
        (F.col("_batch_id") > F.lit(baseline)) & (F.col("_batch_id") <= F.lit(upper))
    )
    if rows.isEmpty():
        return Increment(baseline, upper, None)
    return Increment(baseline, upper, rows)


def write_increment(spark: SparkSession, increment: Increment, users: DataFrame,
                    target: GoldTarget, hours: int = -4) -> None:
    """Write the increment's gold rows, replacing only the batch partitions it covers."""
    ensure_utc(spark)
    if increment.rows is None:
        return
    observation = Observation("gold_increment")
    overwrite_batches(loadable_rows(increment.rows, users, hours), target.gold_path, observation)
    increment.written = dict(observation.get)


def incremental_load(spark: SparkSession, transcripts: DataFrame, users: DataFrame,
                     target: GoldTarget, hours: int = -4) -> Increment:
    """Append the messages of silver rows newer than the baseline, then advance the baseline.

    With no newer version or no row, nothing is written and the baseline stays put.
    """
    increment = plan_increment(spark, transcripts, target)
    if not increment.pending:
        return increment
    write_increment(spark, increment, users, target, hours)
    record_baseline(spark, target.control_path, target.target, target.source, increment.latest)
    return increment


def increment_rows(spark: SparkSession, increment: Increment, target: GoldTarget) -> DataFrame:
    """The stored gold rows of an increment's batch range."""
    gold = read_stored(spark, target.gold_path)
    if increment.rows is None:
        return gold.where(F.lit(False)).select(*GOLD_COLUMNS)
    part = F.col(PART_COLUMN)
    return gold.where((part > increment.baseline) & (part <= increment.latest)).select(*GOLD_COLUMNS)


def reset_target(spark: SparkSession, target: GoldTarget) -> None:
    """Force the next load of ``target`` to be a full one (after silver was re-ingested)."""
    record_reset(spark, target.control_path, target.target, target.source)


# --- Gold keyed by transcript ------------------------------------------------------------------

ID_BUCKET = "_id_bucket"
KEYED_SCHEMA = f"{GOLD_SCHEMA}, {ID_BUCKET} INT"
MERGES_SCHEMA = "folder STRING, staging STRING, upto BIGINT, staged_at TIMESTAMP"


def _id_bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("id")), F.lit(buckets)).cast("int")


def _current_rows(transcripts: DataFrame) -> DataFrame:
    """Latest version per transcript id, shaped like silver rows for the gold build."""
    cols = ["content", "conversationstarttime", "bot_conversationtranscriptidname",
            "bot_conversationtranscriptid", "_batch_id"]
    return latest_versions(transcripts, cols)


def keyed_full_load(spark: SparkSession, transcripts: DataFrame, users: DataFrame,
                    target: GoldTarget, hours: int = -4, buckets: int = 64) -> int:
    """Build gold from the latest version of each transcript, partitioned by id hash bucket.

    Each transcript id's rows live in one bucket partition, so a later merge rewrites only the
    buckets holding changed ids.
    """
    ensure_utc(spark)
    upper = latest_version(transcripts)
    current = _current_rows(transcripts.where(F.col("_batch_id") <= upper))
    rows = gold_rows(current, users, hours).withColumn(ID_BUCKET, _id_bucket(buckets))
    publish(rows, target.gold_path, ID_BUCKET)
    record_baseline(spark, target.control_path, target.target, target.source, upper)
    return upper


def read_keyed_gold(spark: SparkSession, path: str) -> DataFrame:
    """Keyed gold rows (bucket markers left by merges are skipped)."""
    return (spark.read.schema(KEYED_SCHEMA).parquet(current_folder(spark, path))
            .where(F.col("id").isNotNull()))


def _swap_in(spark: SparkSession, staging: str, folder: str) -> None:
    """Replace the buckets of the table in ``folder`` that ``staging`` holds."""
    (spark.read.schema(KEYED_SCHEMA).parquet(staging).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(ID_BUCKET).parquet(folder))


def _finish_merge(spark: SparkSession, target: GoldTarget, merges: str) -> None:
    """Complete a merge that stopped after its buckets were staged.

    The stored buckets may be half replaced by then, so the staged ones are the only whole copy.
    Merges into a table that a full load has since replaced are left alone.
    """
    baseline = current_baseline(read_control(spark, target.control_path), target.target)
    try:
        staged = spark.read.schema(MERGES_SCHEMA).parquet(merges)
    except AnalysisException:
        return
    folder = current_folder(spark, target.gold_path)
    last = staged.where(F.col("folder") == folder).agg(F.max_by(F.struct("upto", "staging"), "staged_at")).first()[0]
    if baseline is None or last is None or last["upto"] <= baseline:
        return
    _swap_in(spark, last["staging"], folder)
    record_baseline(spark, target.control_path, target.target, target.source, last["upto"])


def upsert_by_transcript(spark: SparkSession, transcripts: DataFrame, users: DataFrame,
                         target: GoldTarget, staging_root: str, hours: int = -4,
                         buckets: int = 64) -> Increment:
    """Merge an increment into keyed gold: changed transcripts' rows are replaced, not appended.

    For every id with silver rows in ``baseline < _batch_id <= latest``, its gold rows are
    deleted and the rows of its latest version (over all silver rows) inserted. Only the id
    buckets holding changed ids are rewritten: the merged buckets are first written to a new
    folder below ``staging_root``, then swapped in with dynamic partition overwrite. A merge that
    stopped during the swap is completed from that folder before the next one starts, so a replay
    leaves the same table.
    """
    ensure_utc(spark)
    merges = f"{staging_root.rstrip('/')}/merges"
    _finish_merge(spark, target, merges)
    increment = plan_increment(spark, transcripts, target)
    if not increment.pending:
        return increment
    changed = increment.rows.select("id").distinct()
    current = _current_rows(
        transcripts.where(F.col("_batch_id") <= increment.latest).join(changed, "id", "left_semi")
    )
    fresh = gold_rows(current, users, hours).withColumn(ID_BUCKET, _id_bucket(buckets))
    touched = changed.select(_id_bucket(buckets).alias(ID_BUCKET)).distinct()
    stored = read_keyed_gold(spark, target.gold_path).join(touched, ID_BUCKET, "left_semi")
    kept = stored.join(changed, "id", "left_anti")
    # One marker row (NULL id) per touched bucket, so that a bucket whose ids all lost their
    # messages is still rewritten (dynamic overwrite replaces only partitions it writes).
    markers = touched.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in fresh.schema.fields if f.name != ID_BUCKET],
        ID_BUCKET,
    )
    merged = kept.unionByName(fresh).unionByName(markers)
    staging = f"{staging_root.rstrip('/')}/{uuid.uuid4().hex}"
    merged.write.mode("errorifexists").partitionBy(ID_BUCKET).parquet(staging)
    folder = current_folder(spark, target.gold_path)
    (spark.createDataFrame([(folder, staging, increment.latest)], "folder STRING, staging STRING, upto BIGINT")
     .withColumn("staged_at", F.current_timestamp()).write.mode("append").parquet(merges))
    _swap_in(spark, staging, folder)
    record_baseline(spark, target.control_path, target.target, target.source, increment.latest)
    return increment


def directory_by_object_id(users: DataFrame) -> DataFrame:
    """The current directory with one row per directory object id.

    Each user's current row (largest ``(_batch_id, versionnumber)``), then per non-NULL
    object id the row with the largest ``(_batch_id, versionnumber, id)``, so a sender
    resolves to exactly one user.
    """
    from parley.operators.users import current_directory

    current = current_directory(users).where(F.col("azureactivedirectoryobjectid").isNotNull())
    chosen = F.max_by(F.struct("id", "fullname", "internalemailaddress"),
                      F.struct("_batch_id", "versionnumber", "id"))
    return current.groupBy("azureactivedirectoryobjectid").agg(chosen.alias("u")).select(
        F.col("u.id").alias("id"), "azureactivedirectoryobjectid",
        F.col("u.fullname").alias("fullname"), F.col("u.internalemailaddress").alias("internalemailaddress"))


def refresh_senders(spark: SparkSession, users: DataFrame, target: GoldTarget) -> int:
    """Bring the sender names in stored gold up to date with the current directory.

    Names are fixed when rows are loaded. This looks up every stored message again, without reading silver's
    documents, and rewrites only the batches in which a sender's entry changed (all that were compacted count
    as one). Each message is left once per transcript row, since the current directory holds one entry per
    object id. Returns the number of partitions rewritten; the baseline stays.
    """
    ensure_utc(spark)
    finish_rewrite(spark, target.gold_path)
    stored = read_stored(spark, target.gold_path)
    directory = user_dimension(directory_by_object_id(users))

    before = [F.col(c).alias(f"_{c}") for c in USER_COLUMNS]
    needed = ["id", "part_index", "from_aadObjectId", "from_role", "bot_conversationtranscriptidname", COPY_COLUMN, PART_COLUMN]
    again = sender_lookup(stored.select(*needed, *before), directory)
    differs = F.col(COPY_COLUMN) > 1
    for column in USER_COLUMNS:
        differs = differs | ~F.col(column).eqNullSafe(F.col(f"_{column}"))
    changed = [row[PART_COLUMN] for row in again.where(differs).select(PART_COLUMN).distinct().collect()]
    if changed:
        messages = stored.where(F.col(PART_COLUMN).isin(changed) & (F.col(COPY_COLUMN) == 1))
        rewrite_parts(sender_lookup(messages.drop(*USER_COLUMNS, "from", "from_icon"), directory), target.gold_path)
    return len(changed)
