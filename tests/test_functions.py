"""Column functions on edge values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from parley.functions.csv_records import csv_record_count
from parley.functions.documents import epoch_seconds, unwrap_document
from parley.functions.times import MAX_EPOCH_SECOND, epoch_to_shifted_time, timestamp_problem


def test_epoch_seconds_accepts_numbers_and_numeric_text_only(spark):
    values = ["1704160800", " 1704160800.5 ", "1.7e9", "-12", "soon", "NaN", "Infinity", "0x10", "", None]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(epoch_seconds(F.col("t"))).collect()]
    assert got == [1704160800.0, 1704160800.5, 1.7e9, -12.0, None, None, None, None, None, None]


def test_shifted_time_truncates_toward_zero_and_guards_the_range(spark):
    values = [1704160800.9, -1.5, 0.0, float(MAX_EPOCH_SECOND), float(MAX_EPOCH_SECOND) + 1, 1e18, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in values], "s double")
    got = [r[0] for r in df.select(epoch_to_shifted_time(F.col("s"), -4)).collect()]
    assert got[0] == dt.datetime(2024, 1, 1, 22, 0, 0)
    assert got[1] == dt.datetime(1969, 12, 31, 19, 59, 59)
    assert got[2] == dt.datetime(1969, 12, 31, 20, 0, 0)
    assert got[3] == dt.datetime(9999, 12, 31, 19, 59, 59)
    assert got[4:] == [None, None, None, None]


def test_timestamp_problem_reasons(spark):
    df = spark.createDataFrame([(None,), ("soon",), ("1e18",), ("1704160800",)], "t string")
    reason = timestamp_problem(F.col("t"), epoch_seconds(F.col("t")))
    assert [r[0] for r in df.select(reason).collect()] == ["missing", "not_numeric", "out_of_range", None]


def test_unwrap_keeps_escapes_and_counts_records(spark):
    # A made-up double-encoded document holding an escaped quote and a backslash.
    wrapped = '"{""a"":""x \\"" y \\\\ z""}"'
    df = spark.createDataFrame([(wrapped, 'a,"b\r\nc"\r\nd,e\r\n')], "c string, body string")
    row = df.select(unwrap_document(F.col("c")), csv_record_count(F.col("body"))).first()
    assert row[0] == '{"a":"x \\" y \\\\ z"}' and row[1] == 2


def test_json_object_check_allows_leading_white_space(spark):
    from parley.functions.documents import is_json_object

    df = spark.createDataFrame([('\n\t {"a": 1}',), ("[1]",), ("{oops",), (None,), ('"text"',)], "d string")
    assert [r[0] for r in df.select(F.coalesce(is_json_object(F.col("d")), F.lit(False))).collect()] == [
        True, False, False, False, False]
