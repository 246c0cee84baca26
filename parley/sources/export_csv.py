"""Batch reads of an export folder's CSV files with the manifest's names, order and types.

Export files have no header, end records with CRLF, quote fields holding commas, quotes or
line breaks, and double inner quotes, so records span lines. Reads are permissive: missing
trailing fields and empty fields are NULL, extra fields are dropped and values that do not
parse are NULL, without losing the rest of the record. Only ``*.csv`` files directly in the
entity folder are read (side files such as ``x.cdm.json`` are ignored).

A multi-line CSV file cannot be split, so scan parallelism equals the number of files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType, TimestampType

from parley.functions.documents import is_json_object, unwrap_document
from parley.sources import manifest as mf

# Streams skip files much older than the newest one they have seen, unless told how old is too old.
# Copies that keep their modification times arrive late and must still be read.
ANY_AGE = "36500d"
CSV_FILES = "*.csv"
# The scheme and host of a file's URI.
URI_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"

# Fields beyond the declared ones that a record may have and still be kept, as text without a column.
SPARE_FIELDS = [f"_field{i}" for i in range(32)]
# The fields of a record that have no place among its values.
LOST_COLUMN = "_lost"
LOST_SCHEMA = f"{LOST_COLUMN} ARRAY<STRUCT<position: INT, column_name: STRING, raw_text: STRING>>"

CSV_OPTIONS = {
    "header": "false",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "pathGlobFilter": CSV_FILES,
    # Records end at a line feed; the carriage return of CRLF record ends is removed from each
    # record's last field afterwards (see typed_records). Naming the separator keeps the reader
    # from detecting it per file and from rewriting carriage returns inside quoted fields.
    "lineSep": "\n",
}


def entity_folder(root: str, entity: str) -> str:
    return f"{root.rstrip('/')}/{entity}"


def source_path(physical_root: str | None = None, logical_root: str | None = None, path: Column | None = None) -> Column:
    """The file a row came from (or ``path``), optionally re-rooted from where the folder is mounted.

    With both roots given, a file below ``physical_root`` is reported below ``logical_root``
    (for example the landing zone's published name), independent of the URI scheme.
    """
    if path is None:
        path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(path, URI_SCHEME, "")
    if physical_root and logical_root:
        prefix = re.sub(URI_SCHEME, "", physical_root).rstrip("/")
        path = F.when(
            path.startswith(prefix),
            F.concat(F.lit(logical_root.rstrip("/")), F.substring(path, len(prefix) + 1, 1 << 30)),
        ).otherwise(path)
    return path


def text_schema(schema: StructType, spare: bool = False) -> StructType:
    """The same columns, all read as text; typing happens after the record ends are cleaned.

    With ``spare``, :data:`SPARE_FIELDS` follow, which take what a record holds beyond them.
    """
    names = [f.name for f in schema.fields] + (SPARE_FIELDS if spare else [])
    return StructType([StructField(name, StringType(), True) for name in names])


# A date, optionally with a time of day and a zone, as ISO 8601 writes them. Spark's cast alone
# also reads a bare time of day as today's and a bare number as a year.
ISO_8601 = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
            r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$")


# The name of ISO 8601 in a list of timestamp formats, and the sign between the list's entries.
ISO = "ISO"
FORMAT_SEPARATOR = "|"


def _format_shape(timestamp_format: str) -> str:
    """A pattern for texts as long as the format says: one letter takes one or two digits, more take as many."""
    shape = ""
    for run in re.finditer(r"([A-Za-z])\1*|'[^']*'|.", timestamp_format):
        letters = run.group()
        if letters[0] in "yMdHhmsS" and len(letters) != 3 and len(letters) < 5:
            shape += "[0-9]{1,2}" if len(letters) == 1 else f"[0-9]{{{len(letters)}}}"
        else:
            shape += ".+" if letters[0].isalpha() or letters[0] in "'[]" else re.escape(letters)
    return f"^{shape}$"


def _timestamp_in(text: Column, timestamp_format: str) -> Column:
    if timestamp_format == ISO:
        return F.when(text.rlike(ISO_8601), text.try_cast("timestamp"))
    return F.when(text.rlike(_format_shape(timestamp_format)), F.try_to_timestamp(text, F.lit(timestamp_format)))


def timestamp_value(text: Column, timestamp_formats: str | None = None) -> Column:
    """A timestamp in the first of the formats that fits the whole text; NULL if none does.

    ``timestamp_formats`` holds datetime patterns separated by ``|``, among them ``ISO`` for ISO 8601,
    which is also what counts when nothing is given: ``ISO|M/d/yyyy h:mm:ss a``.
    """
    return F.coalesce(*(_timestamp_in(text, f) for f in (timestamp_formats or ISO).split(FORMAT_SEPARATOR)))


def typed_records(records: DataFrame, schema: StructType, timestamp_formats: str | None = None,
                  other_times: str | None = None, keep_lost: bool = False) -> DataFrame:
    """Clean record ends and apply the manifest types to text columns read from export CSV.

    Files end records with CRLF and the reader splits records at the line feed, so the
    carriage return of each record end stays on the record's last field. It is removed from
    the last field present in each record (fields after it are NULL), and a field left empty
    becomes NULL. (Letting the reader detect the separator instead would pick it per file
    from the first line break, which can be a bare line feed inside a quoted document, and
    would rewrite carriage returns inside quoted fields.) Values that do not parse become NULL:
    booleans accept only true/false in any case, timestamps only ISO 8601 or ``timestamp_formats``
    (see :func:`timestamp_value`), other types follow Spark's casts. ``other_times`` names a column to
    add: how many of a record's timestamps the first of the formats could not read, but another did.
    With ``keep_lost``, the records were read with spare fields, and ``_lost`` holds the text of every
    field that didn't parse or has no column; it is NULL for most records.
    """
    names = [f.name for f in schema.fields]
    extra = [c for c in records.columns if c not in names + SPARE_FIELDS]
    present = [F.when(F.col(name).isNotNull(), F.lit(i)) for i, name in enumerate(names)]
    last = F.greatest(F.lit(-1), *present)
    if keep_lost:
        # The spare fields are looked at together, and only in the few records that have any.
        spare = F.array(*SPARE_FIELDS)
        last_spare = F.array_max(F.transform(spare, lambda text, i: F.when(text.isNotNull(), i + len(names))))
        last = F.when(F.coalesce(*SPARE_FIELDS).isNotNull(), last_spare).otherwise(last)
    records = records.withColumn("_last_field", last)
    cleaned = []
    for i, name in enumerate(names):
        ends_record = F.col("_last_field") == i
        value = F.when(ends_record, F.regexp_replace(F.col(name), "\r$", "")).otherwise(F.col(name))
        cleaned.append(F.when(value != "", value))
    typed, late = [], []
    for field, value in zip(schema.fields, cleaned):
        if isinstance(field.dataType, StringType):
            out = value
        elif isinstance(field.dataType, BooleanType):
            out = F.when(F.lower(value) == "true", F.lit(True)).when(F.lower(value) == "false", F.lit(False))
        elif isinstance(field.dataType, TimestampType):
            out = timestamp_value(value, timestamp_formats)
            first = timestamp_value(value, (timestamp_formats or ISO).split(FORMAT_SEPARATOR)[0])
            late.append((out.isNotNull() & first.isNull()).cast("int"))
        else:
            out = value.try_cast(field.dataType)
        typed.append(out.alias(field.name))
    if keep_lost:
        # What was read as text is never lost; the others are when they have text but no value.
        lost = F.array(*(
            F.when(value.isNotNull() & out.isNull(), F.struct(F.lit(i).alias("position"), F.lit(field.name).alias("column_name"), value.alias("raw_text")))
            for i, (field, value, out) in enumerate(zip(schema.fields, cleaned, typed)) if not isinstance(field.dataType, StringType)
        )).cast(LOST_SCHEMA.split(" ", 1)[1])

        def beyond(text: Column, i: Column) -> Column:
            place = i + len(names)
            text = F.when(place == F.col("_last_field"), F.regexp_replace(text, "\r$", "")).otherwise(text)
            return F.when(text != "", F.struct(place.alias("position"), F.lit(None).cast("string").alias("column_name"), text.alias("raw_text")))

        lost = F.when(F.col("_last_field") < len(names), lost).otherwise(F.concat(lost, F.transform(spare, beyond)))
        found = F.filter(lost, lambda field: field.isNotNull())
        typed.append(F.when(F.size(found) > 0, found).alias(LOST_COLUMN))
    if other_times:
        typed.append(sum(late, F.lit(0)).alias(other_times))
    return records.select(*typed, *extra)


def reader_options(options: dict[str, str]) -> tuple[dict[str, str], str | None]:
    """The CSV reader's options with the caller's, and the timestamp formats, which it doesn't apply to text."""
    options = dict(options)
    formats = options.pop("timestampFormat", None)
    return {**CSV_OPTIONS, **options}, formats


def read_entity(spark: SparkSession, root: str, entity: str, schema: StructType,
                other_times: str | None = None, physical_root: str | None = None,
                logical_root: str | None = None, **options: str) -> DataFrame:
    """The entity's CSV records as a typed frame (batch read, no inference).

    ``options`` are the reader's; ``timestampFormat`` says how timestamps are written if not in
    ISO 8601, one format or several (see :func:`timestamp_value`). With ``logical_root``, the file of
    each record follows as ``_source_file``; ``other_times`` is explained at :func:`typed_records`.
    """
    opts, formats = reader_options(options)
    raw = spark.read.schema(text_schema(schema)).options(**opts).csv(entity_folder(root, entity))
    if logical_root:
        raw = raw.withColumn("_source_file", source_path(physical_root or root, logical_root))
    return typed_records(raw, schema, formats, other_times)


def typed_scan(spark: SparkSession, root: str, entity: str, **options: str) -> DataFrame:
    """Read an entity with the schema the folder's ``model.json`` declares for it."""
    schema = mf.entity_struct(mf.read_manifest_file(spark, root), entity)
    return read_entity(spark, root, entity, schema, **options)


def alignment_flags(records: DataFrame, content: str = "content",
                    start: str = "conversationstarttime") -> DataFrame:
    """Flag records whose document did not survive the CSV read intact.

    ``content_is_json``: the (unwrapped) content parses as a JSON object. ``start_parsed``: the
    start time parsed. A quoting mistake shifts the document into later columns and breaks
    both.
    """
    is_doc = F.coalesce(is_json_object(unwrap_document(F.col(content))), F.lit(False))
    started = F.col(start).isNotNull()
    return records.withColumn("content_is_json", is_doc).withColumn("start_parsed", started).withColumn(
        "aligned", F.col("content_is_json") & F.col("start_parsed"))


def alignment_check(spark: SparkSession, root: str, entity: str = "conversationtranscript",
                    physical_root: str | None = None, logical_root: str | None = None) -> DataFrame:
    """Every raw transcript record with its alignment flags and source file."""
    schema = mf.entity_struct(mf.read_manifest_file(spark, root), entity)
    raw = spark.read.schema(text_schema(schema)).options(**CSV_OPTIONS).csv(entity_folder(root, entity))
    records = typed_records(raw.withColumn("source_file", source_path(physical_root, logical_root)), schema)
    flagged = alignment_flags(records)
    return flagged.select("Id", "source_file", "content_is_json", "start_parsed", "aligned",
                          "conversationstarttime", "conversationtranscriptid")
