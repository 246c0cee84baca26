"""Messages delivered as they arrive, whose senders' names follow once the directory has them.

Transcripts and directory entries are read as two streams. A message is delivered at once, with the name that the
directory had in the message's batch. Without one it waits in the delivered table, for as long as it takes. When
the first entry of its sender arrives, the name is filled in; later entries of the same user change nothing.

What both streams have seen lives in stored tables below one folder, so waiting messages outlast restarts and
spread over all executors, however many wait for one user.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from parley.functions.senders import sender_icon, sender_name
from parley.operators.activities import messages
from parley.operators.gold import join_directory
from parley.session import ensure_utc
from parley.sources.partitions import finish_replacement, replace_partitions, stage
from parley.streaming.gold_stream import EPOCH, drain, silver_stream, write_epoch

ENTRY = "entry STRUCT<_batch_id: BIGINT, versionnumber: BIGINT, id: STRING, fullname: STRING, internalemailaddress: STRING>"
ENTRIES_SCHEMA = f"userentraid STRING, {ENTRY}, {EPOCH} BIGINT"
NAMED_SCHEMA = ("id STRING, _batch_id BIGINT, part_index INT, from_aadObjectId STRING, from_role BIGINT, "
                "bot_conversationtranscriptidname STRING, userid STRING, userfullname STRING, useremailaddress STRING, "
                f"`from` STRING, from_icon STRING, named_in_batch BIGINT, {EPOCH} BIGINT")
MESSAGE_COLUMNS = ["id", "_batch_id", "part_index", "from_aadObjectId", "from_role", "bot_conversationtranscriptidname"]


def name_messages(msgs: DataFrame, entries: DataFrame) -> DataFrame:
    """Messages with the sender's entry in ``entries (userentraid, entry)`` as the message's batch saw it.

    That is the largest entry of the message's own batch and earlier ones. If there is none, it is the largest
    of the first batch that has one, which ``named_in_batch`` then tells.
    """
    # A user has one entry per export that changed it.
    known = entries.groupBy("userentraid").agg(F.array_sort(F.collect_set("entry")).alias("_entries"))
    batch = F.greatest("_batch_id", F.col("_entries")[0]["_batch_id"])
    chosen = F.try_element_at(F.filter("_entries", lambda e: e["_batch_id"] <= batch), F.lit(-1))
    found = join_directory(msgs, known).withColumn("_entry", chosen)
    named = found.select(
        *MESSAGE_COLUMNS, F.col("_entry.id").alias("userid"), F.col("_entry.fullname").alias("userfullname"),
        F.col("_entry.internalemailaddress").alias("useremailaddress"), F.when(F.col("_entry").isNotNull(), batch).alias("named_in_batch"))
    agent = F.col("bot_conversationtranscriptidname")
    return named.withColumn("from", sender_name(F.col("from_role"), agent, F.col("userfullname"))).withColumn(
        "from_icon", sender_icon(F.col("from_role")))


@dataclass(frozen=True)
class NamedMessages:
    """The tables of delivered messages and directory entries below ``root``."""

    root: str

    @property
    def messages_path(self) -> str:
        return f"{self.root}/messages"

    @property
    def entries_path(self) -> str:
        return f"{self.root}/entries"

    def _table(self, spark: SparkSession, path: str, schema: str) -> DataFrame:
        try:
            return spark.read.schema(schema).parquet(path)
        except AnalysisException:
            return spark.createDataFrame([], schema)

    def read(self, spark: SparkSession) -> DataFrame:
        """All delivered messages, named as far as their senders are known."""
        return self._table(spark, self.messages_path, NAMED_SCHEMA)

    def entries(self, spark: SparkSession) -> DataFrame:
        return self._table(spark, self.entries_path, ENTRIES_SCHEMA)

    def deliver(self, transcripts: DataFrame) -> DataFrame:
        msgs = messages(transcripts, extra=["_batch_id"]).select(*MESSAGE_COLUMNS)
        return name_messages(msgs, self.entries(transcripts.sparkSession))

    def take_entries(self, users: DataFrame, epoch_id: int) -> None:
        """Store a micro-batch of directory rows and name the delivered messages that waited for them."""
        entry = F.struct("_batch_id", "versionnumber", "id", "fullname", "internalemailaddress")
        keyed = users.where(F.col("azureactivedirectoryobjectid").isNotNull())
        write_epoch(self.entries_path, lambda rows: rows.select(
            F.col("azureactivedirectoryobjectid").alias("userentraid"), entry.alias("entry")))(keyed, epoch_id)
        self.name_waiting(users.sparkSession, epoch_id)

    def name_waiting(self, spark: SparkSession, epoch_id: int) -> None:
        """Fill in the names of waiting messages, rewriting only the deliveries that hold some."""
        entries, delivered = self.entries(spark), self.read(spark)
        arrived = entries.where(F.col(EPOCH) == epoch_id).select(F.col("userentraid").alias("from_aadObjectId")).distinct()
        waiting = F.col("named_in_batch").isNull() & F.col("from_aadObjectId").isNotNull()
        hit = delivered.where(waiting).join(arrived, "from_aadObjectId", "left_semi").select(EPOCH).distinct()
        for row in hit.collect():
            own = delivered.where(F.col(EPOCH) == row[EPOCH])
            named = name_messages(own.where(waiting), entries).withColumn(EPOCH, F.lit(row[EPOCH]))
            staging = stage(own.where(~waiting).unionByName(named), self.root, EPOCH)
            replace_partitions(spark, staging, self.messages_path, EPOCH, NAMED_SCHEMA, self.root)


def stream_named_messages(spark: SparkSession, transcripts_path: str, transcripts_schema: StructType, users_path: str,
                          users_schema: StructType, tables: NamedMessages, progress: str, max_files_per_trigger: int | None = None) -> None:
    """Take what is new in both silver tables: directory entries first, then messages. One run at a time.

    A run that stopped is simply started again. Entries and messages of one batch should arrive before the same run;
    an entry that comes later still names waiting messages, but none that were named already.
    """
    ensure_utc(spark)
    finish_replacement(spark, tables.messages_path, EPOCH, NAMED_SCHEMA, tables.root)
    drain(silver_stream(spark, users_path, users_schema, max_files_per_trigger), tables.take_entries, f"{progress}/users")
    arrivals = silver_stream(spark, transcripts_path, transcripts_schema, max_files_per_trigger)
    drain(arrivals, write_epoch(tables.messages_path, tables.deliver), f"{progress}/transcripts")
