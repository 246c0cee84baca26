"""The gold message table: messages joined to the user directory, and its deduplicated view.

Gold holds one denormalised row per chat message. The sender lookup is a left outer
equi-join on the directory object id; every directory row with that id gives one row (a user
exported twice doubles their messages, as plain join semantics say), and unmatched messages
are kept with NULL user columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parley.functions.senders import sender_icon, sender_name
from parley.operators.activities import messages

# The gold columns, in order.
GOLD_COLUMNS = [
    "id",
    "conversation_starttime",
    "conversation_startdate",
    "bot_conversationtranscriptidname",
    "bot_conversationtranscriptId",
    "channelId",
    "text",
    "conversation_part_timestamp",
    "from_aadObjectId",
    "from_id",
    "from_role",
    "conversation_part_starttime",
    "userid",
    "userentraid",
    "userfullname",
    "useremailaddress",
    "from",
    "from_icon",
    "part_index",
]

GOLD_SCHEMA = (
    "id STRING, conversation_starttime TIMESTAMP_NTZ, conversation_startdate DATE, "
    "bot_conversationtranscriptidname STRING, bot_conversationtranscriptId STRING, "
    "channelId STRING, text STRING, conversation_part_timestamp DOUBLE, "
    "from_aadObjectId STRING, from_id STRING, from_role BIGINT, "
    "conversation_part_starttime TIMESTAMP_NTZ, userid STRING, userentraid STRING, "
    "userfullname STRING, useremailaddress STRING, `from` STRING, from_icon STRING, "
    "part_index INT"
)

USER_COLUMNS = ["userid", "userentraid", "userfullname", "useremailaddress"]
# Tells apart the rows that one message gets from several directory entries; the first is 1.
COPY_COLUMN = "_copy"


def user_dimension(users: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Directory rows that carry a directory object id, renamed to the gold user columns.

    Repeated and re-exported rows are kept; values are unchanged (case and blanks kept).
    ``extra`` columns follow.
    """
    return users.where(F.col("azureactivedirectoryobjectid").isNotNull()).select(
        F.col("id").alias("userid"),
        F.col("azureactivedirectoryobjectid").alias("userentraid"),
        F.col("fullname").alias("userfullname"),
        F.col("internalemailaddress").alias("useremailaddress"),
        *(extra or []),
    )


def numbered_entries(dimension: DataFrame) -> DataFrame:
    """The user dimension with each directory id's entries numbered from 1 in ``_copy``, earlier batches first.

    The window holds the entries of one directory id, which stay few.
    """
    order = [c for c in ("_batch_id", *USER_COLUMNS) if c in dimension.columns]
    return dimension.withColumn(COPY_COLUMN, F.row_number().over(Window.partitionBy("userentraid").orderBy(*order)))


def sender_lookup(msgs: DataFrame, dimension: DataFrame, as_loaded: bool = False) -> DataFrame:
    """Left-join messages to the user dimension on ``from_aadObjectId = userentraid`` and add ``from`` and ``from_icon``.

    With ``as_loaded``, both sides carry a ``_batch_id`` and a message sees only the directory rows
    of its own batch and earlier ones.
    """
    joined = join_directory(msgs, dimension, as_loaded)
    return joined.withColumn(
        "from",
        sender_name(F.col("from_role"), F.col("bot_conversationtranscriptidname"), F.col("userfullname")),
    ).withColumn("from_icon", sender_icon(F.col("from_role")))


def join_directory(msgs: DataFrame, dimension: DataFrame, as_loaded: bool = False) -> DataFrame:
    """Left-join messages to rows keyed by directory id in ``userentraid``.

    Exact, case-sensitive, for every role. Agent and anonymous messages carry no directory id;
    with a shuffled join all those NULL keys would hash to one reducer, so they get a
    per-message join key that spreads them across partitions, and the join condition still
    requires a non-NULL id, so they can never match. A hot user's key is left to adaptive
    skew-join splitting; a small directory is broadcast by adaptive execution from its
    measured size.
    """
    spread_key = F.coalesce(
        F.col("from_aadObjectId"),
        F.concat(F.lit("\u0000"), F.col("id"), F.lit("#"), F.col("part_index").cast("string")),
    )
    left = msgs.withColumn("_join_key", spread_key)
    cond = (left["_join_key"] == dimension["userentraid"]) & left["from_aadObjectId"].isNotNull()
    if as_loaded:
        cond = cond & (dimension["_batch_id"] <= left["_batch_id"])
    joined = left.join(dimension, cond, "left").drop("_join_key")
    if as_loaded:
        joined = joined.drop(dimension["_batch_id"])
    return joined


def gold_rows(transcripts: DataFrame, users: DataFrame, hours: int = -4,
              extra: list[str] | None = None) -> DataFrame:
    """The gold rows of a set of transcript rows: messages resolved against the directory.

    Returns :data:`GOLD_COLUMNS` followed by any ``extra`` transcript columns.
    """
    extra = list(extra or [])
    msgs = messages(transcripts, hours, extra=extra)
    resolved = sender_lookup(msgs, user_dimension(users))
    return resolved.select(*GOLD_COLUMNS, *extra)


def loadable_rows(transcripts: DataFrame, users: DataFrame, hours: int = -4) -> DataFrame:
    """Gold rows as the stored table takes them: with ``_batch_id`` and ``_copy``."""
    return _with_copies(sender_lookup(messages(transcripts, hours, extra=["_batch_id"]), numbered_entries(user_dimension(users))))


def _with_copies(resolved: DataFrame) -> DataFrame:
    return resolved.select(*GOLD_COLUMNS, "_batch_id", F.coalesce(COPY_COLUMN, F.lit(1)).alias(COPY_COLUMN))


def gold_rows_as_loaded(transcripts: DataFrame, users: DataFrame, hours: int = -4) -> DataFrame:
    """The gold rows that one load per batch would have written, with ``_batch_id`` and ``_copy``.

    Each message is resolved against the directory rows of its own batch and earlier ones, so later
    renames leave it as it is.
    """
    msgs = messages(transcripts, hours, extra=["_batch_id"])
    return _with_copies(sender_lookup(msgs, numbered_entries(user_dimension(users, ["_batch_id"])), as_loaded=True))


def copies_side_by_side(left: DataFrame, right: DataFrame, left_name: str, right_name: str) -> DataFrame:
    """Every distinct gold row of two tables, with how often each table holds it."""
    both = left.select(*GOLD_COLUMNS, F.lit(1).alias("_left"), F.lit(0).alias("_right")).unionByName(
        right.select(*GOLD_COLUMNS, F.lit(0).alias("_left"), F.lit(1).alias("_right")))
    return both.groupBy(*GOLD_COLUMNS).agg(F.sum("_left").alias(left_name), F.sum("_right").alias(right_name))


def dedup_messages(gold: DataFrame, columns: list[str]) -> DataFrame:
    """One row per message ``(id, part_index)`` from gold rows tagged with their transcript row's
    ``_batch_id``, ``versionnumber`` and ``_ingested_at``.

    The chosen row comes from the largest ``_batch_id``, then the smallest ``userid`` (NULL
    last), then the smallest ``userfullname`` (NULL last); two versions of a transcript
    exported in the same batch are settled like current versions: larger ``versionnumber``
    (NULL lowest), then later ``_ingested_at``. ``copies`` counts the gold rows of the message.
    ``min_by`` aggregates partially on each map task before the shuffle, so a message repeated
    many times costs one row per task.
    """
    key = F.struct(
        -F.col("_batch_id"),
        F.col("userid").isNull(),
        F.col("userid"),
        F.col("userfullname").isNull(),
        F.col("userfullname"),
        F.col("versionnumber").isNull(),
        -F.col("versionnumber"),
        -F.unix_micros(F.col("_ingested_at")),
    )
    payload = [c for c in columns if c not in ("id", "part_index")]
    return (
        gold.groupBy("id", "part_index")
        .agg(
            F.min_by(F.struct(*[F.col(c) for c in payload]), key).alias("_row"),
            F.count(F.lit(1)).alias("copies"),
        )
        .select("id", "part_index", *[F.col(f"_row.{c}").alias(c) for c in payload], "copies")
    )


DEDUP_COLUMNS = [
    "id",
    "part_index",
    "bot_conversationtranscriptId",
    "bot_conversationtranscriptidname",
    "conversation_startdate",
    "conversation_part_starttime",
    "channelId",
    "text",
    "from_role",
    "userid",
    "from",
    "from_icon",
]


def deduplicated_gold(transcripts: DataFrame, users: DataFrame, hours: int = -4,
                      columns: list[str] | None = None) -> DataFrame:
    """Gold collapsed to one row per message (see :func:`dedup_messages`)."""
    columns = columns or DEDUP_COLUMNS
    needed = set(columns) | {"userid", "userfullname"}
    tie_breaks = ["_batch_id", "versionnumber", "_ingested_at"]
    gold = gold_rows(transcripts, users, hours, extra=tie_breaks)
    tagged = gold.select(*[c for c in GOLD_COLUMNS if c in needed or c in ("id", "part_index")],
                         *tie_breaks)
    return dedup_messages(tagged, columns)
