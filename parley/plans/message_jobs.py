"""Jobs over a folder of silver tables that expose each stage of the message pipeline.

Every job takes ``(spark, tables_dir)``, reads the whole tables it needs and returns a
DataFrame. Jobs that must store something (gold, a quarantine table) write below the shared
checkpoint folder of the session and return what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.functions.documents import document_activities, quarantine_reason
from parley.functions.times import shift_hours, start_date
from parley.operators import activities as acts
from parley.operators import gold as gold_ops
from parley.operators import transcripts as tr
from parley.plans.loads import GoldTarget, full_load, restore_as_loaded
from parley.session import ensure_utc, scratch_path
from parley.sources import silver
from parley.sources.gold_store import BATCH_COLUMN, read_gold

HOURS = -4


def transcript_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of every transcript row with its UTC calendar start date."""
    ensure_utc(spark)
    return tr.transcript_headers(silver.transcripts(spark, tables_dir))


def transcript_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five transcript rows for inspection."""
    return tr.sample_rows(silver.transcripts(spark, tables_dir).select("id", "content", "_batch_id"), 5)


def newest_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recently started conversations, newest first."""
    return tr.newest_started(silver.transcripts(spark, tables_dir), 100)


def transcript_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of each transcript: its latest exported version and number of copies."""
    return tr.latest_versions(silver.transcripts(spark, tables_dir))


def content_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every transcript row's document with double encoding undone."""
    docs = acts.with_documents(silver.transcripts(spark, tables_dir))
    return docs.select("id", "_batch_id", "was_wrapped", "document")


def content_parse_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each transcript row parsed with the fixed schema: activity and message counts."""
    return acts.activity_counts(
        silver.transcripts(spark, tables_dir), ["id", "bot_conversationtranscriptid", "_batch_id"]
    )


def activity_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per activity of every transcript row, with position and raw fields."""
    return acts.activity_rows(silver.transcripts(spark, tables_dir))


def message_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per agent: activities kept as chat messages and those dropped, by why."""
    t = silver.transcripts(spark, tables_dir)
    parts = acts.exploded_parts(t, ["bot_conversationtranscriptid"])
    kind = F.col("part.type")
    return parts.groupBy("bot_conversationtranscriptid").agg(
        F.count_if(kind == F.lit(acts.MESSAGE_TYPE)).alias("kept"),
        F.count_if(kind.isNotNull() & (kind != F.lit(acts.MESSAGE_TYPE))).alias("dropped_other_type"),
        F.count_if(kind.isNull()).alias("dropped_no_type"),
    )


def message_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel, text, epoch timestamp and sender fields of every message."""
    return acts.raw_message_fields(silver.transcripts(spark, tables_dir))


def message_time_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifted start and message times with the unshifted start date, per message."""
    ensure_utc(spark)
    msgs = acts.messages(silver.transcripts(spark, tables_dir), HOURS)
    return msgs.select(
        "id", "part_index", "conversation_starttime", "conversation_startdate",
        "conversation_part_starttime",
    )


def user_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory users with a directory id, renamed to the gold user columns."""
    return gold_ops.user_dimension(silver.users(spark, tables_dir))


def sender_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its sender resolved against the directory, name and icon."""
    ensure_utc(spark)
    t = silver.transcripts(spark, tables_dir)
    resolved = gold_ops.sender_lookup(
        acts.messages(t, HOURS), gold_ops.user_dimension(silver.users(spark, tables_dir))
    )
    return resolved.select(
        "id", "part_index", "from_aadObjectId", "from_role", "userid", "userentraid",
        "userfullname", "useremailaddress", "from", "from_icon",
    )


def gold_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gold rows of every transcript row (not stored)."""
    ensure_utc(spark)
    return gold_ops.gold_rows(
        silver.transcripts(spark, tables_dir), silver.users(spark, tables_dir), HOURS
    )


def gold_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild a gold table from all silver rows, record its baseline, return the stored rows."""
    ensure_utc(spark)
    workspace = scratch_path(spark, "gold-full-load")
    target = GoldTarget(f"{workspace}/gold", f"{workspace}/control")
    full_load(spark, silver.transcripts(spark, tables_dir), silver.users(spark, tables_dir), target, HOURS)
    return read_gold(spark, target.gold_path)


def gold_restore_as_loaded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as one load per export batch had left it, with the batch that loaded each row."""
    workspace = scratch_path(spark, "gold-restore")
    target = GoldTarget(f"{workspace}/gold", f"{workspace}/control")
    restore_as_loaded(spark, silver.transcripts(spark, tables_dir), silver.users(spark, tables_dir), target, HOURS)
    return read_gold(spark, target.gold_path, with_batch=True).withColumnRenamed(BATCH_COLUMN, "loaded_batch")


def gold_message_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold collapsed to one row per message, with the number of copies."""
    ensure_utc(spark)
    return gold_ops.deduplicated_gold(
        silver.transcripts(spark, tables_dir), silver.users(spark, tables_dir), HOURS
    )


def content_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript rows that yield no message, with the reason; stored in their own table."""
    rows = quarantined_rows(silver.transcripts(spark, tables_dir))
    path = f"{scratch_path(spark, 'quarantine')}/transcripts"
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def quarantined_rows(transcripts: DataFrame) -> DataFrame:
    """Transcript rows that give no gold message, with the first matching reason."""
    docs = acts.with_documents(transcripts)
    parsed = docs.select(
        "id", "_batch_id", "_source_file", "was_wrapped", "content", "document",
        document_activities(F.col("document")).alias("activities"),
    )
    a = F.col("activities")
    n_msg = F.size(F.filter(a, lambda x: x.getField("type") == F.lit(acts.MESSAGE_TYPE)))
    reason = quarantine_reason(
        F.col("content"), F.col("document"),
        F.when(a.isNotNull(), F.size(a)), F.when(a.isNotNull(), n_msg),
    )
    return parsed.select(
        "id", "_batch_id", "_source_file", reason.alias("reason"), "was_wrapped", "content"
    ).where(F.col("reason").isNotNull())


def start_date_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcripts whose UTC start date differs from the date of their shifted start."""
    ensure_utc(spark)
    t = silver.transcripts(spark, tables_dir).where(F.col("conversationstarttime").isNotNull())
    first = t.groupBy("id").agg(F.min("conversationstarttime").alias("start"))
    out = first.select(
        "id",
        start_date(F.col("start")).alias("conversation_startdate"),
        F.to_date(shift_hours(F.col("start"), HOURS)).alias("shifted_date"),
    )
    return out.where(F.col("conversation_startdate") != F.col("shifted_date"))


def bad_part_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose timestamp cannot become a time, counted by reason and agent."""
    from parley.functions.documents import epoch_seconds
    from parley.functions.times import timestamp_problem

    t = silver.transcripts(spark, tables_dir)
    parts = acts.message_parts(acts.exploded_parts(t, ["bot_conversationtranscriptid"]))
    text = F.col("part.timestamp")
    reason = timestamp_problem(text, epoch_seconds(text))
    return (
        parts.select("bot_conversationtranscriptid", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
        .groupBy("bot_conversationtranscriptid", "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )



def content_field_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key path present in the transcript documents, how often and with which kinds."""
    from parley.operators.document_profile import field_paths

    return field_paths(silver.transcripts(spark, tables_dir))


def content_schema_inference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document schema inferred from one row and from all rows."""
    from parley.operators.document_profile import inferred_schemas

    return inferred_schemas(silver.transcripts(spark, tables_dir))


def gold_sender_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored gold after its senders were looked up again in the current directory."""
    from parley.plans.loads import refresh_senders

    ensure_utc(spark)
    workspace = scratch_path(spark, "gold-sender-refresh")
    target = GoldTarget(f"{workspace}/gold", f"{workspace}/control")
    t = silver.transcripts(spark, tables_dir)
    u = silver.users(spark, tables_dir)
    full_load(spark, t, u, target, HOURS)
    refresh_senders(spark, u, target)
    return read_gold(spark, target.gold_path).select(
        "id", "part_index", "conversation_part_starttime", "from_role", "from_aadObjectId",
        "userid", "userfullname", "useremailaddress", "from", "from_icon")
