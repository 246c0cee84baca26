"""Column expressions for transcript documents: unwrap, parse, validate and classify.

A transcript's ``content`` is a JSON document ``{"activities": [...]}``. Some exports wrap the
whole document in double quotes and double every inner quote; every row is unwrapped before
parsing, not just a sample.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed parse schema for transcript documents. Only the fields the message table needs are
# declared, so the JSON parser skips everything else (pasted logs in `value`, attachments, ...).
# `timestamp` is read as text because exports carry numbers, numeric strings and junk alike;
# it is converted afterwards. Keys are case-sensitive.
ACTIVITY_FIELDS = (
    "type: STRING, channelId: STRING, text: STRING, timestamp: STRING, "
    "`from`: STRUCT<id: STRING, aadObjectId: STRING, role: BIGINT>"
)
DOCUMENT_SCHEMA = f"activities ARRAY<STRUCT<{ACTIVITY_FIELDS}>>"

# Text that reads as a decimal number: optional sign, digits with an optional fraction, optional
# exponent. Used to accept numeric strings while rejecting junk such as 'soon', 'NaN' or 'inf'.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def is_wrapped(content: Column) -> Column:
    """True when the text is a double-encoded document: quoted at both ends, length >= 2."""
    return (
        content.isNotNull()
        & (F.length(content) >= 2)
        & content.startswith('"')
        & content.endswith('"')
    )


def unwrap_document(content: Column) -> Column:
    """Undo double encoding: drop the outer quotes and turn each ``""`` into ``"``.

    Replacement runs left to right over non-overlapping pairs. Any other text (and NULL) is
    returned unchanged, white space, escapes and Unicode included.
    """
    inner = F.substring(content, 2, F.length(content) - 2)
    return F.when(is_wrapped(content), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(content)


# The parser accepts these departures from JSON unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_document(document: Column, schema: str = DOCUMENT_SCHEMA) -> Column:
    """Parse a document with a schema; NULL unless the whole text is one JSON object.

    Unknown keys are ignored, missing keys and mistyped fields give NULL, and of a repeated key
    the last value counts. The parser stops at the end of the first value, so the document is
    parsed as the only element of an array, where text after it is an error.
    """
    root = schema if schema.upper().startswith("STRUCT<") else f"STRUCT<{schema}>"
    boxed = F.concat(F.lit('{"documents":['), document, F.lit("]}"))
    documents = F.from_json(boxed, f"documents ARRAY<{root}>", STRICT_JSON).getField("documents")
    # Bound to a name by the lambda, so that the document is parsed once for both uses.
    only = F.transform(F.array(documents), lambda found: F.when(F.size(found) == 1, F.get(found, F.lit(0))))
    return F.get(only, F.lit(0))


def document_activities(document: Column, fields: str = ACTIVITY_FIELDS) -> Column:
    """The ``activities`` array of a document with the given fields, NULL when there is none.

    Elements that are not objects keep their place, with NULL in every field. The parser gives up
    on an array that mixes them with objects; only then is each element parsed by itself.
    """
    mixed = parse_document(document, "activities ARRAY<VARIANT>").getField("activities")
    one_by_one = F.transform(mixed, lambda element: F.from_json(F.to_json(element), f"STRUCT<{fields}>", STRICT_JSON))
    objects = parse_document(document, f"activities ARRAY<STRUCT<{fields}>>").getField("activities")
    return F.coalesce(objects, one_by_one)


def is_json_object(document: Column) -> Column:
    """True when the whole text is one JSON object."""
    return parse_document(document, "activities STRING").isNotNull()


def epoch_seconds(timestamp_text: Column) -> Column:
    """A part's ``timestamp`` as epoch seconds (double), fractions kept.

    JSON numbers and numeric text both read; anything else is NULL.
    """
    return F.when(timestamp_text.rlike(DECIMAL_TEXT), F.trim(timestamp_text).try_cast("double"))


def _strip_fraction_zeros(text: Column) -> Column:
    """``1.500`` -> ``1.5``, ``7.0`` -> ``7``; text without a decimal point is unchanged."""
    return F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")


def _positional(sci: Column) -> Column:
    """Scientific text ``d.dddE±n`` (as doubles print) in positional digits, no exponent."""
    pattern = r"^(-?)([0-9])\.([0-9]*)E(-?[0-9]+)$"
    sign = F.regexp_extract(sci, pattern, 1)
    raw = F.concat(F.regexp_extract(sci, pattern, 2), F.regexp_extract(sci, pattern, 3))
    digits = F.regexp_replace(raw, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    point = F.regexp_extract(sci, pattern, 4).cast("int") + 1
    n = F.length(digits)
    return F.concat(sign, (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n)))
        .when(point > 0, F.concat(F.substring(digits, F.lit(1), point), F.lit("."),
                                  F.substring(digits, point + 1, n)))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
    ))


def json_number_text(variant_value: Column) -> Column:
    """Render a variant scalar as text: strings as they are, numbers in shortest decimal form.

    Numbers are written positionally without an exponent and without trailing zeros after
    the decimal point: ``1767350972.318``, ``1767351142`` (also for ``1767351142.0``) and
    ``1000000000000000000`` (for ``1e+18``).
    """
    text = F.try_variant_get(variant_value, "$", "string")
    kind = F.schema_of_variant(variant_value)
    is_number = kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
    return (
        F.when(kind.isin("DOUBLE", "FLOAT") & text.contains("E"), _positional(text))
        .when(is_number, _strip_fraction_zeros(text))
        .otherwise(text)
    )


def quarantine_reason(content: Column, document: Column, activities_size: Column,
                      message_count: Column) -> Column:
    """Why a transcript row yields no message, or NULL when it yields at least one.

    Reasons in order of precedence: ``null_content``, ``invalid_json``, ``no_activities``,
    ``empty_activities``, ``no_messages``.
    """
    return (
        F.when(content.isNull(), F.lit("null_content"))
        .when(~is_json_object(document), F.lit("invalid_json"))
        .when(activities_size.isNull(), F.lit("no_activities"))
        .when(activities_size == 0, F.lit("empty_activities"))
        .when(F.coalesce(message_count, F.lit(0)) == 0, F.lit("no_messages"))
    )
