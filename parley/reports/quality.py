"""Data-quality and lineage views over silver: counts, duplicates, lateness, renames, senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.text import lower_ascii
from parley.operators import activities as acts
from parley.operators import gold as gold_ops
from parley.operators import users as user_ops
from parley.reports.common import HOURS
from parley.session import ensure_utc
from parley.sources import silver


def entity_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids and batches held by each silver entity table."""
    def counts(df: DataFrame, entity: str) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("id").alias("distinct_ids"),
            F.count_distinct("_batch_id").alias("batches"),
        ).select(F.lit(entity).alias("entity"), "rows", "distinct_ids", "batches")

    return counts(silver.transcripts(spark, tables_dir), silver.TRANSCRIPTS).unionByName(
        counts(silver.users(spark, tables_dir), silver.USERS))


def load_audit(landed: DataFrame, transcripts: DataFrame) -> DataFrame:
    """How many records of each landed file reached silver, and how many messages they give in gold.

    ``landed`` holds ``file_path`` and ``landed_records``, ``transcripts`` the silver rows with their
    ``_source_file``. ``missing_records`` landed in a file after it was ingested; ``silent_rows`` are
    silver rows without any message. A message counts once however many directory rows match it.
    """
    n_messages = F.size(F.filter("activities", lambda a: a.getField("type") == acts.MESSAGE_TYPE))
    rows = acts.parsed_activities(transcripts, ["_source_file"]).select(
        "_source_file", F.when(F.col("activities").isNull(), 0).otherwise(n_messages).alias("_messages"))
    loaded = rows.groupBy("_source_file").agg(
        F.count(F.lit(1)).alias("silver_rows"), F.count_if(F.col("_messages") == 0).alias("silent_rows"),
        F.sum("_messages").alias("messages"))
    joined = landed.join(loaded, F.col("file_path") == F.col("_source_file"), "left").na.fill(
        0, ["silver_rows", "silent_rows", "messages"])
    return joined.select("file_path", "landed_records", "silver_rows",
                         (F.col("landed_records") - F.col("silver_rows")).alias("missing_records"),
                         "silent_rows", "messages")


def latest_ingested_rows(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each entity's ``k`` most recently ingested rows (ties by id, then source file)."""
    order = [F.col("_ingested_at").desc(), F.col("id").asc(), F.col("_source_file").asc()]

    def top(df: DataFrame, entity: str) -> DataFrame:
        # A bounded top-k per table (TakeOrderedAndProject); the rank window sees k rows.
        rows = df.select("id", "_ingested_at", "_source_file").orderBy(*order).limit(k)
        return rows.select(F.lit(entity).alias("entity"),
                           F.row_number().over(Window.orderBy(*order)).alias("rank"),
                           "id", "_ingested_at", "_source_file")

    return top(silver.transcripts(spark, tables_dir), silver.TRANSCRIPTS).unionByName(
        top(silver.users(spark, tables_dir), silver.USERS))


def silver_file_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per entity and source file: rows, distinct ids, batch and ingest-time span."""
    cols = ["id", "_source_file", "_batch_id", "_ingested_at"]
    both = (silver.transcripts(spark, tables_dir).select(F.lit(silver.TRANSCRIPTS).alias("entity"), *cols)
            .unionByName(silver.users(spark, tables_dir).select(F.lit(silver.USERS).alias("entity"), *cols)))
    return both.groupBy("entity", "_source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.min("_batch_id").alias("first_batch"),
        F.max("_batch_id").alias("last_batch"),
        F.min("_ingested_at").alias("first_ingested_at"),
        F.max("_ingested_at").alias("last_ingested_at"),
    )


def duplicate_transcript_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript ids that reached silver more than once, and how their copies differ.

    Ids with copies are found from narrow columns first; only their rows are then grouped by
    the whole row to count exact repeats. A SHA-256 digest stands for each document there, so that no
    document is moved or kept in memory.
    """
    t = silver.transcripts(spark, tables_dir).withColumn("content", F.unhex(F.sha2("content", 256)))
    per_id = t.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("_batch_id").alias("batches"),
        F.min("_batch_id").alias("first_batch"),
        F.max("_batch_id").alias("last_batch"),
    ).where(F.col("copies") > 1)
    dup_rows = t.join(per_id.select("id"), "id", "left_semi")
    whole = dup_rows.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("n"))
    per_content = whole.groupBy("id").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_distinct("content").alias("_contents"),
        F.max(F.col("content").isNull().cast("int")).alias("_has_null"),
    )
    return per_id.join(per_content, "id").select(
        "id", "copies", "batches",
        (F.col("_contents") + F.col("_has_null")).cast("bigint").alias("distinct_contents"),
        (F.col("copies") - F.col("distinct_rows")).alias("exact_repeats"),
        "first_batch", "last_batch",
    )


def lag_days(start, ingested):
    """Whole days from the UTC start date to the UTC ingest date, minus one."""
    return F.datediff(F.to_date(ingested), F.to_date(start)) - 1


def late_transcripts(spark: SparkSession, tables_dir: str, min_days: int = 2) -> DataFrame:
    """Transcript rows that arrived ``min_days`` or more days late (repeats kept)."""
    ensure_utc(spark)
    t = silver.transcripts(spark, tables_dir).where(F.col("conversationstarttime").isNotNull())
    lag = lag_days(F.col("conversationstarttime"), F.col("_ingested_at"))
    return t.select("id", "_batch_id", "conversationstarttime", "_ingested_at",
                    lag.cast("int").alias("lag_days")).where(F.col("lag_days") >= min_days)


def ingest_lag_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export batch: rows, transcripts, and how late they arrived after their start."""
    ensure_utc(spark)
    t = silver.transcripts(spark, tables_dir)
    hours = (F.unix_micros("_ingested_at") - F.unix_micros("conversationstarttime")) / F.lit(3.6e9)
    lag = lag_days(F.col("conversationstarttime"), F.col("_ingested_at"))
    return t.groupBy("_batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("transcripts"),
        F.max(hours).alias("max_lag_hours"),
        F.avg(hours).alias("avg_lag_hours"),
        F.count_if(lag >= 2).alias("late_rows"),
    )


def agent_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display names each agent id used, with when and how often, exposing renamed agents."""
    t = silver.transcripts(spark, tables_dir)
    pairs = t.groupBy("bot_conversationtranscriptid", "bot_conversationtranscriptidname").agg(
        F.min("conversationstarttime").alias("first_start"),
        F.max("conversationstarttime").alias("last_start"),
        F.count_distinct("id").alias("transcripts"),
    )
    # The window holds one agent's (few) names; a NULL name is not counted as a name.
    names = F.count("bot_conversationtranscriptidname").over(Window.partitionBy("bot_conversationtranscriptid"))
    return pairs.withColumn("names_for_agent", names)


def user_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slowly changing history of each user's display name, valid from/to export batch."""
    return user_ops.name_history(silver.users(spark, tables_dir))


def directory_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directory ids listed by several user rows, each multiplying that user's gold rows."""
    return user_ops.directory_duplicates(silver.users(spark, tables_dir))


def unresolved_sender_counts(msgs: DataFrame, users: DataFrame) -> DataFrame:
    """Directory ids on user messages that match no directory row, with a case-only check."""
    dimension = gold_ops.user_dimension(users).select("userentraid").distinct()
    keyed = msgs.where((F.col("from_role") == 1) & F.col("from_aadObjectId").isNotNull())
    unmatched = keyed.join(dimension, keyed["from_aadObjectId"] == dimension["userentraid"], "left_anti")
    per_id = unmatched.groupBy("from_aadObjectId").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("id").alias("conversations"),
        F.max("conversation_part_starttime").alias("last_seen"),
    )
    folded = dimension.select(lower_ascii(F.col("userentraid")).alias("_folded")).distinct()
    matched = per_id.join(folded, lower_ascii(per_id["from_aadObjectId"]) == folded["_folded"], "left")
    return matched.select(
        "from_aadObjectId", "messages", "conversations",
        F.col("_folded").isNotNull().alias("case_only_match"), "last_seen",
    )


def unresolved_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unresolved directory ids on user messages over every transcript row."""
    ensure_utc(spark)
    msgs = acts.messages(silver.transcripts(spark, tables_dir), HOURS)
    return unresolved_sender_counts(msgs, silver.users(spark, tables_dir))


# DuckDB statements of what some of these jobs return, over the tables registered as views
# under their names. Tests compare the jobs with them.

ENTITY_ROW_COUNTS_SQL = """
SELECT 'conversationtranscript' AS entity, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       count(DISTINCT _batch_id) AS batches
FROM conversationtranscript
UNION ALL
SELECT 'systemuser', count(*), count(DISTINCT id), count(DISTINCT _batch_id) FROM systemuser
"""

DIRECTORY_DUPLICATES_SQL = """
SELECT azureactivedirectoryobjectid, count(*) AS rows, count(DISTINCT id) AS user_ids,
       count(DISTINCT fullname) AS names,
       count(DISTINCT regexp_replace(fullname, '^\\s+|\\s+$', '', 'g')) AS trimmed_names
FROM systemuser
WHERE azureactivedirectoryobjectid IS NOT NULL
GROUP BY azureactivedirectoryobjectid
HAVING count(*) > 1
"""

LATE_TRANSCRIPTS_SQL = """
SELECT * FROM (
  SELECT id, _batch_id, conversationstarttime, _ingested_at,
         CAST(date_diff('day', CAST(conversationstarttime AT TIME ZONE 'UTC' AS DATE),
                        CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE)) - 1 AS INTEGER) AS lag_days
  FROM conversationtranscript
  WHERE conversationstarttime IS NOT NULL
) WHERE lag_days >= 2
"""

INGEST_LAG_BY_BATCH_SQL = """
SELECT _batch_id, count(*) AS rows, count(DISTINCT id) AS transcripts,
       max((epoch_us(_ingested_at) - epoch_us(conversationstarttime)) / 3.6e9) AS max_lag_hours,
       avg((epoch_us(_ingested_at) - epoch_us(conversationstarttime)) / 3.6e9) AS avg_lag_hours,
       count(*) FILTER (WHERE date_diff('day', CAST(conversationstarttime AT TIME ZONE 'UTC' AS DATE),
                                        CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE)) - 1 >= 2) AS late_rows
FROM conversationtranscript
GROUP BY _batch_id
"""

AGENT_NAME_HISTORY_SQL = """
SELECT *, count(bot_conversationtranscriptidname) OVER (PARTITION BY bot_conversationtranscriptid) AS names_for_agent
FROM (
  SELECT bot_conversationtranscriptid, bot_conversationtranscriptidname,
         min(conversationstarttime) AS first_start, max(conversationstarttime) AS last_start,
         count(DISTINCT id) AS transcripts
  FROM conversationtranscript
  GROUP BY bot_conversationtranscriptid, bot_conversationtranscriptidname
)
"""

SILVER_FILE_LINEAGE_SQL = """
SELECT entity, _source_file, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
       min(_batch_id) AS first_batch, max(_batch_id) AS last_batch,
       min(_ingested_at) AS first_ingested_at, max(_ingested_at) AS last_ingested_at
FROM (
  SELECT 'conversationtranscript' AS entity, id, _source_file, _batch_id, _ingested_at FROM conversationtranscript
  UNION ALL
  SELECT 'systemuser', id, _source_file, _batch_id, _ingested_at FROM systemuser
)
GROUP BY entity, _source_file
"""
