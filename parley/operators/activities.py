"""Turn transcript documents into activity and message rows.

The pipeline is: unwrap each document, parse it with the fixed schema, explode the
``activities`` array with its position, keep the chat messages, and project the message
fields with their shifted times. Every step is a narrow projection or generator, so a
transcript scan, parse, explode and filter run in one whole-stage-codegen pipeline without a
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.functions.documents import (
    document_activities,
    epoch_seconds,
    is_wrapped,
    json_number_text,
    parse_document,
    unwrap_document,
)
from parley.functions.times import epoch_to_shifted_time, shift_hours, start_date

MESSAGE_TYPE = "message"

# Header columns of a transcript row carried onto each of its messages.
HEADER_COLUMNS = [
    "id",
    "conversationstarttime",
    "bot_conversationtranscriptidname",
    "bot_conversationtranscriptid",
]


def with_documents(transcripts: DataFrame) -> DataFrame:
    """Add ``was_wrapped`` and the unwrapped ``document`` text beside each transcript row."""
    return transcripts.withColumn("was_wrapped", is_wrapped(F.col("content"))).withColumn(
        "document", unwrap_document(F.col("content"))
    )


def parsed_activities(transcripts: DataFrame, keep: list[str]) -> DataFrame:
    """``keep`` columns plus the parsed ``activities`` array (NULL for unusable documents)."""
    return transcripts.select(*keep, document_activities(unwrap_document(F.col("content"))).alias("activities"))


def exploded_parts(transcripts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of each document's ``activities`` array: ``keep``, ``part_index``, ``part``.

    NULL, invalid, array-less and empty documents give no rows.
    """
    parsed = parsed_activities(transcripts, keep)
    # A plain explode would add a filter below it that parses every document a second time.
    parts = parsed.select(*keep, F.posexplode_outer("activities").alias("part_index", "part"))
    return parts.where(F.col("part_index").isNotNull())


def message_parts(parts: DataFrame) -> DataFrame:
    """Keep activities whose ``type`` is exactly ``message``; other and NULL types drop out."""
    return parts.where(F.col("part.type") == F.lit(MESSAGE_TYPE))


def messages(transcripts: DataFrame, hours: int = -4, extra: list[str] | None = None) -> DataFrame:
    """One row per chat message with the gold message columns (everything but the user lookup).

    Columns: id, conversation_starttime, conversation_startdate, bot_conversationtranscriptidname,
    bot_conversationtranscriptId, channelId, text, conversation_part_timestamp,
    from_aadObjectId, from_id, from_role, conversation_part_starttime, part_index, then
    ``extra`` transcript columns (for example ``_batch_id``).
    """
    extra = list(extra or [])
    keep = HEADER_COLUMNS + [c for c in extra if c not in HEADER_COLUMNS]
    parts = message_parts(exploded_parts(transcripts, keep))
    seconds = epoch_seconds(F.col("part.timestamp"))
    return parts.select(
        "id",
        shift_hours(F.col("conversationstarttime"), hours).alias("conversation_starttime"),
        start_date(F.col("conversationstarttime")).alias("conversation_startdate"),
        "bot_conversationtranscriptidname",
        F.col("bot_conversationtranscriptid").alias("bot_conversationtranscriptId"),
        F.col("part.channelId").alias("channelId"),
        F.col("part.text").alias("text"),
        seconds.alias("conversation_part_timestamp"),
        F.col("part.from.aadObjectId").alias("from_aadObjectId"),
        F.col("part.from.id").alias("from_id"),
        F.col("part.from.role").alias("from_role"),
        epoch_to_shifted_time(seconds, hours).alias("conversation_part_starttime"),
        F.col("part_index").cast("int").alias("part_index"),
        *[F.col(c) for c in extra if c not in HEADER_COLUMNS],
    )


def raw_message_fields(transcripts: DataFrame) -> DataFrame:
    """Message fields before any time conversion: id, part_index, channel, text, epoch, sender."""
    parts = message_parts(exploded_parts(transcripts, ["id"]))
    return parts.select(
        "id",
        F.col("part_index").cast("int").alias("part_index"),
        F.col("part.channelId").alias("channelId"),
        F.col("part.text").alias("text"),
        epoch_seconds(F.col("part.timestamp")).alias("conversation_part_timestamp"),
        F.col("part.from.aadObjectId").alias("from_aadObjectId"),
        F.col("part.from.id").alias("from_id"),
        F.col("part.from.role").alias("from_role"),
    )


def activity_rows(transcripts: DataFrame) -> DataFrame:
    """Every activity of every transcript row, with its position and raw typed fields.

    Parsed as semi-structured variant data so that each element's ``timestamp`` keeps its JSON
    text (a number in shortest decimal form, a string as is). Columns: id, _batch_id,
    part_index, type, channelId, from_id, from_role, timestamp_text.
    """
    elements = parse_document(unwrap_document(F.col("content")), "activities ARRAY<VARIANT>").getField("activities")
    parts = transcripts.select("id", "_batch_id", F.posexplode_outer(elements).alias("part_index", "el"))
    el = F.col("el")
    role = F.try_variant_get(el, "$.from.role", "variant")
    return parts.where(F.col("part_index").isNotNull()).select(
        "id",
        "_batch_id",
        F.col("part_index").cast("int").alias("part_index"),
        F.try_variant_get(el, "$.type", "string").alias("type"),
        F.try_variant_get(el, "$.channelId", "string").alias("channelId"),
        F.try_variant_get(el, "$.from.id", "string").alias("from_id"),
        # Only a JSON integer is a role, as in the message table.
        F.when(F.schema_of_variant(role) == "BIGINT", F.try_variant_get(role, "$", "bigint")).alias("from_role"),
        json_number_text(F.try_variant_get(el, "$.timestamp", "variant")).alias("timestamp_text"),
    )


def activity_counts(transcripts: DataFrame, keep: list[str]) -> DataFrame:
    """Per transcript row: number of activities and of chat messages in its document.

    ``activity_count`` is NULL when the document is NULL, invalid or has no ``activities``
    array, 0 for an empty array.
    """
    parsed = parsed_activities(transcripts, keep)
    acts = F.col("activities")
    n_messages = F.size(F.filter(acts, lambda a: a.getField("type") == F.lit(MESSAGE_TYPE)))
    return parsed.select(
        *keep,
        F.when(acts.isNotNull(), F.size(acts)).cast("int").alias("activity_count"),
        F.when(acts.isNotNull(), n_messages).cast("int").alias("message_count"),
    )


def flatten_documents(transcripts: DataFrame, header: list[str], schema: str | None = None) -> DataFrame:
    """Parse each (unwrapped) document and promote its top-level fields beside ``header``.

    ``schema`` defaults to the fixed activity schema; an inferred schema (see
    :mod:`parley.operators.document_profile`) can be passed instead. Rows without a usable
    document keep their header and read NULL in the document fields.
    """
    if schema is None:
        return parsed_activities(transcripts, header)
    doc = parse_document(unwrap_document(F.col("content")), schema)
    return transcripts.select(*header, doc.alias("_doc")).select(*header, "_doc.*")


def first_array_column(df: DataFrame, preferred: str | None = "activities") -> str | None:
    """The array column to explode: ``preferred`` when present, else the alphabetically first.

    Schemas inferred from JSON list their fields alphabetically, so auto-detection picks the
    alphabetically first array whatever order the frame has. None when there is no array.
    """
    from pyspark.sql.types import ArrayType

    arrays = [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]
    if preferred in arrays:
        return preferred
    return min(arrays) if arrays else None


def explode_first_array(df: DataFrame, preferred: str | None = "activities") -> DataFrame:
    """One row per element of the chosen array column as ``part_index`` and ``part``.

    Rows whose array is NULL or empty keep one row with NULL ``part`` (the caller's message
    filter drops them). A frame with no array column passes through with NULL parts, so the
    output schema is the same either way.
    """
    column = first_array_column(df, preferred)
    others = [c for c in df.columns if c != column]
    if column is None:
        return df.select(*others, F.lit(None).cast("int").alias("part_index"), F.lit(None).alias("part"))
    return df.select(*others, F.posexplode_outer(column).alias("part_index", "part"))
