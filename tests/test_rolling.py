"""The stored activity summary against exact counts, and the change feed of transcripts against its own law."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest
from pyspark.sql import functions as F

from parley.operators.activities import messages
from parley.plans.version_jobs import transcript_changes
from parley.reports import rolling
from parley.sources import silver


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_activity_is_close_to_exact_counts(spark, data_root, scratch, folder):
    tables = f"{data_root}/{folder}"
    dated = messages(silver.transcripts(spark, tables)).where("conversation_startdate is not null")
    dated.select("bot_conversationtranscriptid", "conversation_startdate", "from_role", "from_aadObjectId", "id").write.parquet(f"{scratch}/messages")
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW messages AS SELECT * FROM read_parquet('{scratch}/messages/*.parquet')")
    exact = {row[:2]: row[2:] for row in connection.execute(rolling.ROLLING_ACTIVITY_SQL).fetchall()}
    found = {tuple(row)[:2]: tuple(row)[2:] for row in rolling.rolling_active_users(spark, tables).collect()}
    assert found.keys() == exact.keys() and found
    for key, (users, conversations, n_messages) in exact.items():
        assert found[key][2] == n_messages
        assert abs(found[key][0] - users) <= 0.1 * users and abs(found[key][1] - conversations) <= 0.1 * conversations


def test_loads_only_add_to_the_summary(spark, data_root, scratch):
    t = silver.transcripts(spark, f"{data_root}/sf0.001")
    path = f"{scratch}/summary"
    assert rolling.add_to_summary(spark, t.where("false"), path) == -1
    assert rolling.add_to_summary(spark, t.where("_batch_id <= 40"), path) <= 40
    # Earlier transcripts can't be read any more.
    late = t.withColumn("content", F.when(F.col("_batch_id") > 40, F.col("content")).otherwise(F.raise_error(F.lit("read again"))))
    newest = rolling.add_to_summary(spark, late, path)
    assert rolling.add_to_summary(spark, t, path) == newest
    start, end = dt.date(2026, 1, 10), dt.date(2026, 2, 20)
    row = rolling.period_totals(rolling.read_summary(spark, path), start, end).agg({"messages": "sum"}).first()
    assert row[0] == messages(t).where(F.col("conversation_startdate").between(start, end)).count()


def test_changes_applied_in_order_leave_the_newest_states(spark, data_root):
    t = silver.transcripts(spark, f"{data_root}/odd")
    changes = transcript_changes(t).collect()
    left = {}
    for row in sorted(changes, key=lambda row: (row["_commit_version"], row["_change_type"] != "update_preimage")):
        values = (row["content"], row["conversationstarttime"], row["bot_conversationtranscriptid"], row["bot_conversationtranscriptidname"])
        if row["_change_type"] in ("update_preimage", "delete"):
            assert left.pop(row["id"]) == values
        else:
            assert row["id"] not in left
            left[row["id"]] = values
    order = F.struct("_batch_id", "versionnumber", "_ingested_at", "isdelete", "content", "conversationstarttime",
                     "bot_conversationtranscriptid", "bot_conversationtranscriptidname")
    states = t.groupBy("id").agg(F.max(order).alias("s")).where("not coalesce(s.isdelete, false)").select("id", "s.*").collect()
    assert left == {row["id"]: (row["content"], row["conversationstarttime"], row["bot_conversationtranscriptid"], row["bot_conversationtranscriptidname"]) for row in states}
    again = transcript_changes(t.unionByName(t)).count()
    assert again == len(changes)
    assert transcript_changes(t, after=50).count() == sum(row["_commit_version"] > 50 for row in changes)
