"""Count CSV records in a file body without parsing it into fields.

Export files use CRLF record ends and quote fields that hold commas, quotes or line breaks,
doubling inner quotes. A quoted section (a doubled quote splits it into two adjacent sections)
is replaced by one placeholder character, after which every remaining line feed ends a
record, as it does for the reader of these files; a carriage return alone is part of a field.
Empty lines are not records.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def csv_record_count(body: Column) -> Column:
    """Number of CSV records in ``body`` (quoted line breaks do not end a record)."""
    flattened = F.regexp_replace(body, r'"[^"]*"', "q")
    lines = F.split(flattened, r"\r?\n")
    return F.size(F.filter(lines, lambda line: F.length(line) > 0)).cast("bigint")
