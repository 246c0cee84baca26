"""A stored summary of the messages of each day, agent and channel, and reports that need nothing else.

Distinct people and conversations are kept as sketches, which merge: any days, agents and channels can be
counted together later, and whoever occurs in several of them counts once. An estimate is exact for small
numbers and off by one or two percent for large ones. Loads only add to the summary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from parley.operators.activities import messages
from parley.session import ensure_utc, scratch_path
from parley.sources import silver

# Sketches have up to 2 ** 12 registers: a standard error of about 1.6 percent, in 4 KB at most.
SKETCH_BITS = 12
UP_TO = "_up_to_batch"
SUMMARY_SCHEMA = ("conversation_startdate DATE, bot_conversationtranscriptid STRING, channelId STRING, messages BIGINT, "
                  f"users BINARY, conversations BINARY, {UP_TO} BIGINT")
WINDOW_DAYS = 28


def summarize(transcripts: DataFrame) -> DataFrame:
    """Messages, people and conversations per start date, agent id and channel; messages without a date are left out."""
    agent = F.col("bot_conversationtranscriptId").alias("bot_conversationtranscriptid")
    writer = F.when(F.col("from_role") == 1, F.col("from_aadObjectId"))
    return messages(transcripts).where(F.col("conversation_startdate").isNotNull()).groupBy(
        "conversation_startdate", agent, "channelId").agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg(writer, SKETCH_BITS).alias("users"),
        F.hll_sketch_agg("id", SKETCH_BITS).alias("conversations"))


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored summary, one row per day, agent, channel and load; empty before the first load."""
    try:
        return spark.read.schema(SUMMARY_SCHEMA).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], SUMMARY_SCHEMA)


def add_to_summary(spark: SparkSession, transcripts: DataFrame, path: str) -> int:
    """Add the batches that the summary lacks, without reading earlier ones; returns the newest batch it holds.

    A load that stopped is simply run again. One writer at a time.
    """
    ensure_utc(spark)
    known = read_summary(spark, path).agg(F.max(UP_TO)).first()[0]
    known = -1 if known is None else known
    newer = transcripts.where(F.col("_batch_id") > known)
    newest = newer.agg(F.max("_batch_id")).first()[0]
    if newest is None:
        return known
    # A load without messages leaves nothing; its batches are then looked at again.
    rows = summarize(newer.where(F.col("_batch_id") <= newest)).withColumn(UP_TO, F.lit(newest).cast("bigint"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(UP_TO).parquet(path)
    return newest


def _merged(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.sum("messages").alias("messages"), F.hll_union_agg("users").alias("users"), F.hll_union_agg("conversations").alias("conversations"))


def period_totals(summary: DataFrame, start: dt.date, end: dt.date, agent_id: str | None = None, channel: str | None = None) -> DataFrame:
    """Messages, and estimates of people and conversations, per agent id from ``start`` to ``end``."""
    rows = summary.where(F.col("conversation_startdate").between(F.lit(start), F.lit(end)))
    if agent_id is not None:
        rows = rows.where(F.col("bot_conversationtranscriptid") == agent_id)
    if channel is not None:
        rows = rows.where(F.col("channelId") == channel)
    return _merged(rows, "bot_conversationtranscriptid").select(
        "bot_conversationtranscriptid", F.hll_sketch_estimate("users").cast("double").alias("active_users"),
        F.hll_sketch_estimate("conversations").cast("double").alias("conversations"), "messages")


def rolling_activity(summary: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Per agent id and each of its days: people, conversations and messages of that day and the ``days - 1`` before it.

    Every day's row is merged into the windows that contain it; only days on which the agent has a message get a row.
    """
    day = "conversation_startdate"
    per_day = _merged(summary, "bot_conversationtranscriptid", day)
    windows = per_day.withColumn("_ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    windows = windows.withColumn(day, F.date_add(day, F.col("_ahead")))
    merged = windows.groupBy("bot_conversationtranscriptid", day).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("active_users"),
        F.hll_sketch_estimate(F.hll_union_agg("conversations")).cast("double").alias("conversations"),
        F.sum("messages").alias("messages"), F.min("_ahead").alias("_nearest"))
    return merged.where("_nearest = 0").drop("_nearest")


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People and conversations of each agent in the last 28 days, for every day, from a summary stored in two loads."""
    path = f"{scratch_path(spark, 'activity-summary')}/days"
    transcripts = silver.transcripts(spark, tables_dir)
    half = transcripts.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _batch_id)")).first()[0]
    if half is not None:
        add_to_summary(spark, transcripts.where(F.col("_batch_id") <= half), path)
    add_to_summary(spark, transcripts, path)
    return rolling_activity(read_summary(spark, path))


# DuckDB statement of the exact counts.
ROLLING_ACTIVITY_SQL = """
WITH days AS (SELECT DISTINCT bot_conversationtranscriptid AS agent, conversation_startdate AS day FROM messages)
SELECT agent, day, count(DISTINCT CASE WHEN from_role = 1 THEN from_aadObjectId END), count(DISTINCT id), count(*)
FROM days JOIN messages m
  ON agent IS NOT DISTINCT FROM m.bot_conversationtranscriptid AND m.conversation_startdate BETWEEN day - 27 AND day
GROUP BY ALL
"""
