"""Tables found by name, timestamps in several formats, and the search for quoted directory ids."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from parley.reports.retention import retention
from parley.sources.catalog import ensure_schema, name_table
from parley.sources.export_csv import timestamp_value


@pytest.mark.parametrize("text, want", [
    ("2026-01-15T03:04:05Z", dt.datetime(2026, 1, 15, 3, 4, 5)),
    ("1/15/2026 3:04:05 PM", dt.datetime(2026, 1, 15, 15, 4, 5)),
    ("01/05/2026 12:00:00 am", dt.datetime(2026, 1, 5)),
    ("2/30/2026 3:04:05 PM", None),
    ("1/15/2026 13:04:05 PM", None),
    ("1/15/2026 0:04:05 AM", None),
    ("1/15/2026 3:4:05 PM", None),
    ("001/15/2026 3:04:05 PM", None),
    ("1/15/26 3:04:05 PM", None),
    (" 1/15/2026 3:04:05 PM", None),
    ("12345", None),
    (None, None),
])
def test_times_in_either_format(spark, text, want):
    df = spark.createDataFrame([(text,)], "text string")
    both = timestamp_value(F.col("text"), "ISO|M/d/yyyy h:mm:ss a").cast("timestamp_ntz")
    iso = timestamp_value(F.col("text")).cast("timestamp_ntz")
    row = df.select(both.alias("both"), iso.alias("iso")).first()
    assert row["both"] == want
    assert row["iso"] == (want if text and text.startswith("2026") else None)


def test_a_name_follows_its_table_to_a_new_folder(spark, scratch):
    ensure_schema(spark, "named_here", f"{scratch}/schema")
    first = spark.createDataFrame([(1, 10)], "a int, part int")
    second = spark.createDataFrame([(2, "x", 10), (3, None, 11)], "a int, b string, part int")
    for folder, rows in (("one", first), ("two", second)):
        rows.write.partitionBy("part").parquet(f"{scratch}/{folder}")
        name_table(spark, "named_here.t", f"{scratch}/{folder}", rows.schema)
    assert sorted(map(tuple, spark.sql("SELECT a, b, part FROM named_here.t").collect())) == [(2, "x", 10), (3, None, 11)]
    assert spark.read.parquet(f"{scratch}/one").count() == 1


def test_retention_of_two_cohorts(spark):
    monday = dt.date(2026, 1, 5)
    weeks = [("a", 0), ("a", 2), ("b", 0), ("c", 1), ("c", 2)]
    rows = [(user, monday + dt.timedelta(weeks=week)) for user, week in weeks]
    got = {tuple(r) for r in retention(spark.createDataFrame(rows, "userid string, week date")).collect()}
    assert got == {(monday, 0, 2, 2, 1.0), (monday, 2, 2, 1, 0.5), (monday + dt.timedelta(7), 0, 1, 1, 1.0),
                   (monday + dt.timedelta(7), 1, 1, 1, 1.0)}
