"""Column expressions for start dates, fixed-hour shifts and epoch conversions.

All times are read as UTC wall clock (the jobs pin the session time zone to UTC). The hour
shift is a fixed offset with no daylight saving, and the start date is taken before the shift,
so near midnight the two can name different days.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch seconds of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59Z: the span a timestamp holds.
MIN_EPOCH_SECOND = -62135596800
MAX_EPOCH_SECOND = 253402300799


def start_date(start: Column) -> Column:
    """UTC calendar date of an (unshifted) instant."""
    return F.to_date(start)


def shift_hours(instant: Column, hours: int) -> Column:
    """UTC wall time of an instant plus ``hours``, as ``timestamp_ntz``."""
    return instant.cast("timestamp_ntz") + F.make_dt_interval(hours=F.lit(int(hours)))


def whole_epoch_seconds(seconds: Column) -> Column:
    """Epoch seconds cut toward zero to a whole second; NULL outside the timestamp range."""
    in_range = (
        seconds.isNotNull()
        & ~F.isnan(seconds)
        & (seconds > F.lit(MIN_EPOCH_SECOND - 1))
        & (seconds < F.lit(MAX_EPOCH_SECOND + 1))
    )
    return F.when(in_range, seconds.cast("bigint"))


def epoch_to_shifted_time(seconds: Column, hours: int) -> Column:
    """Epoch seconds as whole-second UTC wall time plus ``hours`` (``timestamp_ntz``).

    NULL when the value is NULL, not a number, or the result falls outside years 1..9999.
    """
    shifted = whole_epoch_seconds(seconds) + F.lit(int(hours) * 3600)
    ok = shifted.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND)
    return F.when(ok, F.timestamp_seconds(shifted).cast("timestamp_ntz"))


def timestamp_problem(timestamp_text: Column, seconds: Column) -> Column:
    """Why a part's timestamp cannot become a time, or NULL when it can.

    ``missing`` (absent or JSON null), ``not_numeric`` (present but not a number or numeric
    text) or ``out_of_range`` (numeric but before year 1 or after year 9999).
    """
    return (
        F.when(timestamp_text.isNull(), F.lit("missing"))
        .when(seconds.isNull(), F.lit("not_numeric"))
        .when(whole_epoch_seconds(seconds).isNull(), F.lit("out_of_range"))
    )
