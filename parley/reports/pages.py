"""The two report pages and their drill-downs: summary, agent drill-through, conversation detail.

The summary and drill-through read gold as the full load builds it (every transcript row,
sender resolved, shifted by -4 hours). Filters on agent and channel are optional parameters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.operators import gold as gold_ops
from parley.reports.common import HOURS, dedup_view, ranked_top
from parley.session import ensure_utc
from parley.sources import silver


def summarize_conversations(gold: DataFrame, start: dt.date, end: dt.date,
                            agent: str | None = None, channel: str | None = None,
                            agent_id: str | None = None) -> DataFrame:
    """Conversations, messages and distinct users per start date, agent name and channel.

    Optional filters narrow the page to one agent, by name or by id, and to one channel.

    Rows whose ``conversation_startdate`` lies in ``[start, end]``; a NULL channel forms its
    own group. ``distinct_users`` counts distinct non-NULL directory ids, case-sensitively.
    """
    rows = gold.where(F.col("conversation_startdate").between(F.lit(start), F.lit(end)))
    if agent is not None:
        rows = rows.where(F.col("bot_conversationtranscriptidname") == agent)
    if agent_id is not None:
        rows = rows.where(F.col("bot_conversationtranscriptId") == agent_id)
    if channel is not None:
        rows = rows.where(F.col("channelId") == channel)
    role = F.col("from_role")
    return rows.groupBy("conversation_startdate", "bot_conversationtranscriptidname", "channelId").agg(
        F.count_distinct("id").alias("conversations"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(role == 0).alias("bot_messages"),
        F.count_if(role == 1).alias("user_messages"),
        F.count_distinct("from_aadObjectId").alias("distinct_users"),
    )


def agent_conversations(gold: DataFrame) -> DataFrame:
    """One row per transcript id of the given gold rows: span, message counts and user name."""
    return gold.groupBy("id").agg(
        F.min("conversation_starttime").alias("conversation_starttime"),
        F.min("conversation_part_starttime").alias("first_message_at"),
        F.max("conversation_part_starttime").alias("last_message_at"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("from_role") == 1).alias("user_messages"),
        F.min("userfullname").alias("user_name"),
    )


def drill_through(gold: DataFrame, agent_id: str, start: dt.date | None = None, end: dt.date | None = None,
                  channel: str | None = None) -> DataFrame:
    """The conversations of one agent (by id), optionally within a start-date period and channel."""
    rows = gold.where(F.col("bot_conversationtranscriptId") == agent_id)
    if start is not None:
        rows = rows.where(F.col("conversation_startdate") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("conversation_startdate") <= F.lit(end))
    if channel is not None:
        rows = rows.where(F.col("channelId") == channel)
    return agent_conversations(rows)


def conversation_page(gold: DataFrame, conversation_id: str) -> DataFrame:
    """The detail page of one conversation id, in reading order."""
    return conversation_exchange(gold.where(F.col("id") == conversation_id))


def conversation_exchange(gold: DataFrame) -> DataFrame:
    """The rows of one conversation in reading order, numbered from 1 as ``seq``.

    Order: message time (NULL last), position in the document, sender, text (NULL first).
    The input is one conversation, so the numbering window holds only its messages.
    """
    order = Window.orderBy(
        F.col("conversation_part_starttime").asc_nulls_last(), F.col("part_index").asc(),
        F.col("from").asc_nulls_first(), F.col("text").asc_nulls_first(),
    )
    return gold.select(
        F.row_number().over(order).alias("seq"), "conversation_part_starttime", "from",
        "from_icon", "text", "part_index",
    )


def _gold(spark: SparkSession, tables_dir: str, transcripts: DataFrame | None = None) -> DataFrame:
    ensure_utc(spark)
    t = transcripts if transcripts is not None else silver.transcripts(spark, tables_dir)
    return gold_ops.gold_rows(t, silver.users(spark, tables_dir), HOURS)


def conversation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary page for 2026-01-15 .. 2026-03-15, all agents and channels."""
    return summarize_conversations(_gold(spark, tables_dir), dt.date(2026, 1, 15), dt.date(2026, 3, 15))


def busiest_agent(transcripts: DataFrame) -> DataFrame:
    """The agent id holding the most transcript rows (ties: smallest id), as a one-row frame."""
    counts = transcripts.groupBy("bot_conversationtranscriptid").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("bot_conversationtranscriptid").asc_nulls_last()).limit(1)


def conversation_summary_filtered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summary page for 2026-01-15 .. 2026-03-15, narrowed to the busiest agent's Teams messages."""
    t = silver.transcripts(spark, tables_dir)
    busiest = busiest_agent(t.where(F.col("bot_conversationtranscriptid").isNotNull())).first()
    start, end = dt.date(2026, 1, 15), dt.date(2026, 3, 15)
    if busiest is None:
        return summarize_conversations(_gold(spark, tables_dir), start, end, channel="msteams").where(F.lit(False))
    return summarize_conversations(_gold(spark, tables_dir), start, end, channel="msteams",
                                   agent_id=busiest["bot_conversationtranscriptid"])


def agent_drill_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-through page for the busiest agent: each of its conversations with span and counts."""
    t = silver.transcripts(spark, tables_dir)
    # One row, so broadcasting it is safe; the semi join keeps the agent's transcripts before parsing.
    agent = F.broadcast(busiest_agent(t).select(F.col("bot_conversationtranscriptid").alias("_agent")))
    mine = t.join(agent, t["bot_conversationtranscriptid"].eqNullSafe(agent["_agent"]), "left_semi")
    return agent_conversations(_gold(spark, tables_dir, mine))


def conversation_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail page for the conversation with the most gold rows (ties: smallest id)."""
    gold = _gold(spark, tables_dir)
    counts = gold.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("id").asc()).limit(1).select("id")
    # The chosen id (one row) filters the raw transcripts, so only its documents are parsed again.
    mine = silver.transcripts(spark, tables_dir).join(F.broadcast(top), "id", "left_semi")
    return conversation_exchange(_gold(spark, tables_dir, mine))


def newest_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 most recent chat messages (one row per message), newest first."""
    dedup = dedup_view(spark, tables_dir, ["conversation_part_starttime", "from", "text"])
    order = [F.col("conversation_part_starttime").desc_nulls_last(), F.col("id").asc(),
             F.col("part_index").asc()]
    top = ranked_top(dedup, order, 50)
    return top.select("rank", "id", "part_index", "conversation_part_starttime", "from", "text")
