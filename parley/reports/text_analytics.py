"""Text and behaviour analytics: sessions, frequent questions, term counts, topics.

Grouping is by the natural keys (user, agent, term); where one key can hold a large share of
all rows (a heavy user, a busy agent, a common word), counts are combined map-side first and
rankings go through a spread top-k, so no single task sorts a hot group in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.functions.documents import ACTIVITY_FIELDS, document_activities, unwrap_document
from parley.functions.text import normalize_question, terms
from parley.operators.activities import MESSAGE_TYPE, messages
from parley.operators.transcripts import latest_versions
from parley.reports.common import HOURS, current_messages, dedup_view, top_k_per_group
from parley.session import ensure_utc
from parley.sources import silver

SESSION_GAP_SECONDS = 1800
# What an agent logs when it has matched a question with what it knows, and the score of that match.
RECOGNITION = "IntentRecognition"
RECOGNITION_FIELDS = f"{ACTIVITY_FIELDS}, valueType: STRING, value: STRUCT<score: DOUBLE>"


def sessionize(rows: DataFrame, user: str, time: str, gap_seconds: int = SESSION_GAP_SECONDS,
               bucket_seconds: int = 3600) -> DataFrame:
    """Assign each user's rows to sessions split by more than ``gap_seconds`` of silence.

    Adds ``session_no`` (from 1 per user, in time order). No task sorts a heavy user's whole
    timeline:

    1. rows are numbered into local sessions within ``(user, time bucket)`` windows;
    2. per ``(user, bucket)`` the first and last time and the local session count are kept,
       and a window over each user's *buckets* (at most the number of buckets in the time
       span, however many rows the user has) decides whether the bucket's first local
       session continues the previous bucket's last one, and how many sessions start before
       the bucket;
    3. each row's number is that offset plus its local number, minus one when merged.
    """
    secs = F.unix_seconds(F.col(time).cast("timestamp"))
    tagged = rows.withColumn("_secs", secs).withColumn("_bucket", F.floor(F.col("_secs") / bucket_seconds))
    local_w = Window.partitionBy(user, "_bucket").orderBy("_secs", "id", "part_index")
    gap = F.col("_secs") - F.lag("_secs").over(local_w)
    start = F.when(gap.isNull() | (gap > gap_seconds), 1).otherwise(0)
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = (tagged.withColumn("_start", start)
             .withColumn("_local", F.sum("_start").over(running)).drop("_start"))
    buckets = local.groupBy(user, "_bucket").agg(
        F.min("_secs").alias("_first"), F.max("_secs").alias("_last"), F.max("_local").alias("_count"))
    chain_w = Window.partitionBy(user).orderBy("_bucket")
    prev_last = F.lag("_last").over(chain_w)
    merged = F.when(prev_last.isNotNull() & (F.col("_first") - prev_last <= gap_seconds), 1).otherwise(0)
    with_merge = buckets.withColumn("_merged", merged).withColumn("_new", F.col("_count") - F.col("_merged"))
    before = F.coalesce(
        F.sum("_new").over(chain_w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = with_merge.withColumn("_offset", before).select(user, "_bucket", "_offset", "_merged")
    numbered = local.join(offsets, [user, "_bucket"])
    session_no = (F.col("_offset") + F.col("_local") - F.col("_merged")).cast("int")
    return numbered.withColumn("session_no", session_no).drop("_secs", "_bucket", "_local", "_offset", "_merged")


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved user's messages across agents grouped into 30-minute-gap sessions."""
    columns = ["from_role", "userid", "conversation_part_starttime", "bot_conversationtranscriptId"]
    dedup = dedup_view(spark, tables_dir, columns).where(
        (F.col("from_role") == 1) & F.col("userid").isNotNull()
        & F.col("conversation_part_starttime").isNotNull())
    numbered = sessionize(dedup, "userid", "conversation_part_starttime")
    return numbered.groupBy("userid", "session_no").agg(
        F.min("conversation_part_starttime").alias("session_start"),
        F.max("conversation_part_starttime").alias("session_end"),
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("id").alias("conversations"),
        F.count_distinct("bot_conversationtranscriptId").alias("agents"),
    )


def frequent_questions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Per agent, the ``k`` most frequent user questions after normalising case and spacing."""
    msgs = current_messages(spark, tables_dir).where(
        (F.col("from_role") == 1) & F.col("text").isNotNull())
    normalized = msgs.select(
        F.col("bot_conversationtranscriptId").alias("bot_conversationtranscriptid"), "id",
        normalize_question(F.col("text")).alias("normalized"),
    ).where(F.col("normalized") != "")
    counts = normalized.groupBy("bot_conversationtranscriptid", "normalized").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("id").alias("conversations"))
    ranked = top_k_per_group(counts, ["bot_conversationtranscriptid"],
                             [F.col("messages").desc(), F.col("normalized").asc()], k)
    return ranked.select("bot_conversationtranscriptid", F.col("rank").cast("int"), "normalized",
                         "messages", "conversations")


def scored_questions(transcripts: DataFrame) -> DataFrame:
    """``(bot_conversationtranscriptid, id, text, score)`` of each user message whose recognition was scored.

    The score stands in the first recognition trace after the message, if no other message comes
    before it. Only messages and such traces are looked at, so each question's trace is the next element.
    """
    activities = document_activities(unwrap_document(F.col("content")), RECOGNITION_FIELDS)
    marks = F.filter(activities, lambda a: (a["type"] == MESSAGE_TYPE) | ((a["type"] == "trace") & (a["valueType"] == RECOGNITION)))

    def with_next(found):
        return F.transform(found, lambda a, i: F.struct(
            a["type"].alias("type"), a["from"]["role"].alias("role"), a["text"].alias("text"),
            F.get(found, i + 1).alias("next")))

    # Bound to a name by the lambda, so that the document is parsed once for all elements.
    questions = F.filter(F.flatten(F.transform(F.array(marks), with_next)), lambda q: (
        (q["type"] == MESSAGE_TYPE) & (q["role"] == 1) & q["text"].isNotNull()
        & (q["next"]["type"] == "trace") & q["next"]["value"]["score"].isNotNull()))
    # A plain explode would add a filter below it that parses every document a second time.
    found = transcripts.select("bot_conversationtranscriptid", "id", F.explode_outer(questions).alias("q"))
    return found.where(F.col("q").isNotNull()).select(
        "bot_conversationtranscriptid", "id", F.col("q.text").alias("text"), F.col("q.next.value.score").alias("score"))


def question_recognition_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well agents recognised each user question, after normalising case and spacing.

    Low scores show what an agent does not understand. Each transcript counts once, in its latest version.
    """
    current = latest_versions(silver.transcripts(spark, tables_dir), ["content", "bot_conversationtranscriptid"])
    questions = scored_questions(current).withColumn("normalized", normalize_question(F.col("text")))
    return questions.where(F.col("normalized") != "").groupBy("bot_conversationtranscriptid", "normalized").agg(
        F.count(F.lit(1)).alias("questions"), F.count_distinct("id").alias("conversations"),
        F.avg("score").alias("avg_score"), F.min("score").alias("min_score"))


def message_term_counts(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most used words in user messages, with message and conversation reach."""
    ensure_utc(spark)
    # A digest tells a transcript's versions apart, so that documents are neither moved nor sorted.
    t = silver.transcripts(spark, tables_dir).withColumn("_digest", F.unhex(F.sha2("content", 256)))
    version = ["_batch_id", "versionnumber", "_ingested_at", "_digest"]
    copies = t.groupBy("id", *version).agg(F.count(F.lit(1)).alias("copies"))
    current = copies.groupBy("id").agg(F.max(F.struct(*version, "copies")).alias("current"))
    current = current.select("id", F.xxhash64(*(f"current.{c}" for c in version)).alias("version"), "current.copies")
    msgs = messages(t, HOURS, extra=version).where((F.col("from_role") == 1) & F.col("text").isNotNull())
    words = msgs.select("id", F.xxhash64(*version).alias("version"), "part_index", F.explode(terms(F.col("text"))).alias("term"))
    # Per (term, conversation) first: every occurrence and the distinct messages holding it.
    per_version = words.groupBy("term", "id", "version").agg(
        F.count(F.lit(1)).alias("occ"), F.count_distinct("part_index").alias("msgs"))
    # Equal rows of the current version count once.
    per_conv = per_version.join(current, ["id", "version"]).withColumn("occ", F.expr("occ div copies"))
    per_term = per_conv.groupBy("term").agg(
        F.sum("occ").cast("bigint").alias("occurrences"),
        F.sum("msgs").cast("bigint").alias("messages"),
        F.count(F.lit(1)).alias("conversations"),
    )
    return per_term.orderBy(F.col("occurrences").desc(), F.col("term").asc()).limit(k)
