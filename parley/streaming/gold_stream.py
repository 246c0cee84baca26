"""Stream-fed gold and counters over the silver transcript table.

The silver table is read with the file source as it grows (one micro-batch per group of new
files). Outputs are written per micro-batch into partition ``_epoch = <micro-batch id>`` with
dynamic partition overwrite, so a micro-batch replayed after a restart replaces its own rows
instead of adding copies; progress lives in the checkpoint folder, and a run drains
everything pending, then stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parley.operators import activities as acts
from parley.operators.gold import GOLD_COLUMNS, GOLD_SCHEMA, gold_rows
from parley.session import ensure_utc
from parley.sources.export_csv import ANY_AGE

EPOCH = "_epoch"


def silver_stream(spark: SparkSession, silver_path: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(silver_path)


def write_epoch(path: str, transform: Callable[[DataFrame], DataFrame], on_written: Callable[[int], None] | None = None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        out = transform(batch).withColumn(EPOCH, F.lit(int(epoch_id)).cast("bigint"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(EPOCH).parquet(path))
        if on_written is not None:
            on_written(epoch_id)
    return write


def drain(stream: DataFrame, sink, progress: str) -> None:
    query = (stream.writeStream.foreachBatch(sink).option("checkpointLocation", progress)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stream_gold(spark: SparkSession, silver_path: str, schema: StructType, users: DataFrame,
                gold_path: str, progress: str, hours: int = -4,
                max_files_per_trigger: int | None = None,
                on_written: Callable[[int], None] | None = None) -> None:
    """Append the gold rows of every arriving transcript row, resolved against ``users``.

    ``on_written`` is called with each micro-batch's number once its rows are stored, before its
    progress is. An error it raises stops the stream; the next run writes that micro-batch again.
    """
    ensure_utc(spark)
    users = users.hint("merge")  # a broadcast would collect the directory anew for every micro-batch
    stream = silver_stream(spark, silver_path, schema, max_files_per_trigger)
    drain(stream, write_epoch(gold_path, lambda b: gold_rows(b, users, hours), on_written), progress)


def read_stream_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    return spark.read.schema(f"{GOLD_SCHEMA}, {EPOCH} BIGINT").parquet(gold_path).select(*GOLD_COLUMNS)


def stream_hourly_counts(spark: SparkSession, silver_path: str, schema: StructType,
                         out_path: str, progress: str, hours: int = -4,
                         max_files_per_trigger: int | None = None) -> None:
    """Running message counts per agent and local hour in the stream's state store.

    Each micro-batch emits the counts it changed (update mode); late rows update their hour
    and nothing is dropped for lateness. The output keeps every emitted version of a count,
    tagged with its micro-batch; readers take the newest.
    """
    ensure_utc(spark)
    stream = silver_stream(spark, silver_path, schema, max_files_per_trigger)
    msgs = acts.messages(stream, hours).where(F.col("conversation_part_starttime").isNotNull())
    counts = msgs.groupBy(
        F.col("bot_conversationtranscriptId").alias("bot_conversationtranscriptid"),
        F.date_trunc("hour", "conversation_part_starttime").cast("timestamp_ntz").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("from_role") == 1).alias("user_messages"))
    query = (counts.writeStream.outputMode("update")
             .foreachBatch(write_epoch(out_path, lambda b: b))
             .option("checkpointLocation", progress).trigger(availableNow=True).start())
    query.awaitTermination()


def read_hourly_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The current count of each (agent, hour): its version from the newest micro-batch."""
    df = spark.read.parquet(out_path)
    newest = F.max_by(F.struct("messages", "user_messages"), EPOCH)
    return df.groupBy("bot_conversationtranscriptid", "hour").agg(newest.alias("c")).select(
        "bot_conversationtranscriptid", "hour", "c.messages", "c.user_messages")


def stream_unresolved_senders(spark: SparkSession, silver_path: str, schema: StructType,
                              users: DataFrame, out_path: str, progress: str, hours: int = -4,
                              max_files_per_trigger: int | None = None) -> None:
    """Per micro-batch, the unresolved user-message directory ids per conversation.

    Stored as facts ``(from_aadObjectId, id, messages, last_seen)``; the current list is their
    aggregate (see :func:`read_unresolved_senders`).
    """
    ensure_utc(spark)
    stream = silver_stream(spark, silver_path, schema, max_files_per_trigger)

    def facts(batch: DataFrame) -> DataFrame:
        msgs = acts.messages(batch, hours)
        keyed = msgs.where((F.col("from_role") == 1) & F.col("from_aadObjectId").isNotNull())
        dim = users.where(F.col("azureactivedirectoryobjectid").isNotNull()).select(
            F.col("azureactivedirectoryobjectid").alias("_dir")).distinct()
        # A broadcast would collect the directory anew for every micro-batch.
        unmatched = keyed.join(dim.hint("merge"), keyed["from_aadObjectId"] == dim["_dir"], "left_anti")
        return unmatched.groupBy("from_aadObjectId", "id").agg(
            F.count(F.lit(1)).alias("messages"), F.max("conversation_part_starttime").alias("last_seen"))

    drain(stream, write_epoch(out_path, facts), progress)


def read_unresolved_senders(spark: SparkSession, out_path: str, users: DataFrame) -> DataFrame:
    """The stream-maintained unresolved senders: messages, conversations, last seen."""
    facts = spark.read.parquet(out_path)
    per_id = facts.groupBy("from_aadObjectId").agg(
        F.sum("messages").cast("bigint").alias("messages"),
        F.count_distinct("id").alias("conversations"),
        F.max("last_seen").alias("last_seen"),
    )
    return per_id.select("from_aadObjectId", "messages", "conversations", "last_seen")

