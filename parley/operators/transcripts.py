"""Transforms over the silver transcript table: headers, current versions, samples, ordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.times import start_date


def transcript_headers(transcripts: DataFrame) -> DataFrame:
    """The header fields the gold build carries, one row per transcript row (repeats kept).

    ``conversation_starttime`` is the unshifted instant; ``conversation_startdate`` its UTC
    calendar date (NULL start gives NULL date).
    """
    return transcripts.select(
        "id",
        F.col("conversationstarttime").alias("conversation_starttime"),
        start_date(F.col("conversationstarttime")).alias("conversation_startdate"),
        "bot_conversationtranscriptidname",
        "bot_conversationtranscriptid",
        "content",
    )


def latest_versions(transcripts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Current state of each transcript id: its latest exported version, plus ``copies``.

    The chosen row has the largest ``_batch_id``, then the largest ``versionnumber`` (NULL
    lowest), then the largest ``_ingested_at``; rows still tied are interchangeable. Computed
    with ``max_by`` so each map task pre-aggregates its rows before the shuffle on ``id``.
    """
    if columns is None:
        columns = [
            "content",
            "conversationstarttime",
            "bot_conversationtranscriptidname",
            "bot_conversationtranscriptid",
            "versionnumber",
            "_batch_id",
        ]
    order_key = F.struct(
        F.col("_batch_id"), F.col("versionnumber"), F.col("_ingested_at")
    )
    chosen = F.max_by(F.struct(*[F.col(c) for c in columns]), order_key)
    return (
        transcripts.groupBy("id")
        .agg(chosen.alias("_row"), F.count(F.lit(1)).alias("copies"))
        .select("id", *[F.col(f"_row.{c}").alias(c) for c in columns], "copies")
    )


def sample_rows(df: DataFrame, n: int = 5) -> DataFrame:
    """A few rows for inspection; which rows is open, none returned more often than it occurs."""
    return df.limit(n)


def newest_started(transcripts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recently started conversations, newest first.

    One candidate per id: its largest start, and the agent name of its row with the largest
    ``_batch_id`` (ties: smallest name, a missing name last). Ranked by start descending,
    NULL last, then id.
    """
    per_id = transcripts.groupBy("id").agg(
        F.max("conversationstarttime").alias("start"),
        F.min_by(
            F.col("bot_conversationtranscriptidname"),
            F.struct(-F.col("_batch_id"), F.col("bot_conversationtranscriptidname").isNull(),
                     F.col("bot_conversationtranscriptidname")),
        ).alias("agent"),
    )
    order = [F.col("start").desc_nulls_last(), F.col("id").asc()]
    # Top-k: Catalyst plans this as TakeOrderedAndProject (per-partition heaps, no full sort).
    top = per_id.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "id", "start", "agent"
    )
