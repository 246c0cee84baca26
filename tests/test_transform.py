"""Operator tests of the transcript -> gold transform on small hand-built rows.

Every transcript, user and message below is made up for the test.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json

from pyspark.sql import functions as F

from parley.functions.documents import unwrap_document
from parley.operators import activities as acts
from parley.operators import gold as gold_ops

TRANSCRIPT_SCHEMA = (
    "id STRING, content STRING, conversationstarttime TIMESTAMP, "
    "bot_conversationtranscriptidname STRING, bot_conversationtranscriptid STRING, "
    "versionnumber BIGINT, _batch_id BIGINT, _ingested_at TIMESTAMP"
)
USER_SCHEMA = (
    "id STRING, azureactivedirectoryobjectid STRING, fullname STRING, internalemailaddress STRING, "
    "_batch_id BIGINT, versionnumber BIGINT"
)
START = dt.datetime(2024, 1, 2, 2, 0, 0, tzinfo=dt.timezone.utc)  # epoch 1704160800


def doc(*activities) -> str:
    return json.dumps({"activities": list(activities)})


def msg(ts, role=None, aad=None, text="hi", kind="message", **extra):
    frm = {"id": "x"}
    if role is not None:
        frm["role"] = role
    if aad is not None:
        frm["aadObjectId"] = aad
    a = {"type": kind, "timestamp": ts, "channelId": "webchat", "from": frm, "text": text, **extra}
    if ts is ...:
        del a["timestamp"]
    return a


def transcripts(spark, rows):
    full = [(r[0], r[1], START, "Helper", "bot-1", 1, r[2] if len(r) > 2 else 0, START) for r in rows]
    return spark.createDataFrame(full, TRANSCRIPT_SCHEMA)


def users(spark, rows=(("u-1", "aad-1", "Sam Doe", "sam@example.com"),)):
    return spark.createDataFrame([(*r, 0, 1) for r in rows], USER_SCHEMA)


def gold(spark, trows, urows=None):
    u = users(spark) if urows is None else users(spark, urows)
    return gold_ops.gold_rows(transcripts(spark, trows), u, -4)


def test_bot_and_user_messages_resolve_and_shift(spark):
    content = doc(msg(1704160800, role=0), msg(1704160805.9, role=1, aad="aad-1"))
    rows = {r.part_index: r for r in gold(spark, [("t1", content)]).collect()}
    bot, user = rows[0], rows[1]
    assert bot["from"] == "Helper" and bot.from_icon == "\N{ROBOT FACE}"
    assert bot.conversation_starttime == dt.datetime(2024, 1, 1, 22, 0, 0)
    assert bot.conversation_part_starttime == dt.datetime(2024, 1, 1, 22, 0, 0)
    assert bot.conversation_startdate == dt.date(2024, 1, 2)
    assert user["from"] == "Sam Doe" and user.from_icon == "\N{BUST IN SILHOUETTE}"
    assert user.conversation_part_timestamp == 1704160805.9
    assert user.conversation_part_starttime == dt.datetime(2024, 1, 1, 22, 0, 5)
    assert user.userid == "u-1" and user.useremailaddress == "sam@example.com"


def test_unmatched_senders_are_kept_with_null_user(spark):
    content = doc(msg(1, role=1), msg(2, role=1, aad="unknown"), msg(3, role=1, aad="AAD-1"))
    rows = gold(spark, [("t1", content)]).collect()
    assert len(rows) == 3
    assert all(r.userid is None and r["from"] is None and r.from_icon == "\N{BUST IN SILHOUETTE}" for r in rows)


def test_other_roles_and_types(spark):
    content = doc(msg(1, role=2), msg(2), msg(3, role=0, kind="event"), msg(4, role=0, kind="Message"),
                  {"timestamp": 5, "from": {"role": 0}})
    rows = gold(spark, [("t1", content)]).collect()
    assert [(r.part_index, r["from"], r.from_icon) for r in sorted(rows, key=lambda r: r.part_index)] == [
        (0, None, ""), (1, None, "")]


def test_text_and_timestamp_edge_values(spark):
    content = doc(
        msg("1704160800", role=0), msg("soon", role=0), msg(..., role=0), msg(1e18, role=0),
        msg(None, role=0), {"type": "message", "timestamp": 7, "from": {"role": 0}},
        msg(8, role=0, text=""),
    )
    rows = sorted(gold(spark, [("t1", content)]).collect(), key=lambda r: r.part_index)
    assert rows[0].conversation_part_timestamp == 1704160800.0
    assert rows[0].conversation_part_starttime == dt.datetime(2024, 1, 1, 22, 0, 0)
    assert [r.conversation_part_timestamp for r in rows[1:3]] == [None, None]
    assert rows[3].conversation_part_timestamp == 1e18 and rows[3].conversation_part_starttime is None
    assert rows[4].conversation_part_timestamp is None
    assert rows[5].text is None
    assert rows[6].text == ""


def test_unusable_documents_give_no_rows(spark):
    rows = gold(spark, [("a", None), ("b", "{oops"), ("c", '{"activities":[]}'),
                        ("d", '{"activities":[{"type":"message","timestamp":1}'), ("e", '{"other":[]}')])
    assert rows.count() == 0
    assert rows.columns == gold_ops.GOLD_COLUMNS


def test_double_encoded_document_matches_plain(spark):
    plain = doc(msg(10, role=0, text='say "hi"'), msg(11, role=1, aad="aad-1"))
    wrapped = '"' + plain.replace('"', '""') + '"'
    got = gold(spark, [("p", plain), ("w", wrapped)]).drop("id").collect()
    by_index = {}
    for r in got:
        by_index.setdefault(r.part_index, []).append(r)
    assert all(len(v) == 2 and v[0] == v[1] for v in by_index.values())


def test_unwrap_only_touches_quoted_documents(spark):
    df = spark.createDataFrame([('"a""b"',), ('"',), ("plain",), (None,), ('""',)], "c STRING")
    assert [r[0] for r in df.select(unwrap_document(F.col("c"))).collect()] == ['a"b', '"', "plain", None, ""]


def test_duplicate_directory_rows_multiply_messages(spark):
    content = doc(msg(1, role=1, aad="aad-1"), msg(2, role=0))
    urows = [("u-1", "aad-1", "Sam Doe", "s@x"), ("u-1", "aad-1", "Sam Doe", "s@x")]
    rows = gold(spark, [("t1", content)], urows).collect()
    assert sorted(r.part_index for r in rows) == [0, 0, 1]


def test_dedup_prefers_latest_batch_then_smallest_user(spark):
    content = doc(msg(1, role=1, aad="aad-1"))
    t = transcripts(spark, [("t1", content, 1), ("t1", content, 2)])
    u = users(spark, [("u-2", "aad-1", "B", "b@x"), ("u-1", "aad-1", "A", "a@x")])
    rows = gold_ops.deduplicated_gold(t, u, -4).collect()
    assert len(rows) == 1 and rows[0].userid == "u-1" and rows[0].copies == 4


def test_activity_rows_keep_number_text(spark):
    content = doc(msg(1767350972.318, role=0), msg(1767351142, role=1), msg(1e18, role=0),
                  msg("soon", role=0), msg(None, role=0), msg(1767351142.0, role=0), msg(1.5e-7, role=0),
                  msg(-2.5e20, role=0), msg(1.25e3, role=0))
    rows = acts.activity_rows(transcripts(spark, [("t1", content)])).orderBy("part_index").collect()
    assert [r.timestamp_text for r in rows] == [
        "1767350972.318", "1767351142", "1000000000000000000", "soon", None, "1767351142",
        "0.00000015", "-250000000000000000000", "1250"]
    assert [r.from_role for r in rows] == [0, 1, 0, 0, 0, 0, 0, 0, 0]


def test_gold_write_path_has_no_python_and_no_global_sort(spark):
    content = doc(msg(1, role=1, aad="aad-1"))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        gold(spark, [("t1", content)]).explain("formatted")
    plan = buffer.getvalue()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "rangepartitioning" not in plan.lower()


def test_flatten_and_first_array_explode(spark):
    content = doc(msg(1, role=0), msg(2, role=1))
    t = transcripts(spark, [("t1", content), ("t2", None)])
    flat = acts.flatten_documents(t, ["id"])
    assert flat.columns == ["id", "activities"]
    parts = acts.explode_first_array(flat)
    assert sorted((r.id, r.part_index) for r in parts.collect()) == [("t1", 0), ("t1", 1), ("t2", None)]
    inferred = spark.createDataFrame([("a", ["x"], ["y", "z"])], "id string, zeta array<string>, alpha array<string>")
    assert acts.first_array_column(inferred, preferred=None) == "alpha"
    assert acts.first_array_column(inferred, preferred="zeta") == "zeta"
    assert acts.explode_first_array(spark.createDataFrame([("a",)], "id string")).count() == 1


def test_report_pages_filter_and_order(spark):
    import datetime as dt

    from parley.reports.pages import conversation_page, drill_through, summarize_conversations

    content = doc(msg(1704160810, role=1, aad="aad-1", text="second"), msg(1704160800, role=0, text="first"),
                  msg(None, role=0, text="untimed"))
    g = gold(spark, [("t1", content), ("t2", doc(msg(1704160900, role=0)))])
    page = conversation_page(g, "t1").collect()
    assert [(r.seq, r.text) for r in page] == [(1, "first"), (2, "second"), (3, "untimed")]
    drill = {r.id: r for r in drill_through(g, "bot-1", dt.date(2024, 1, 2), dt.date(2024, 1, 2)).collect()}
    assert drill["t1"].messages == 3 and drill["t1"].user_messages == 1 and drill["t1"].user_name == "Sam Doe"
    assert drill_through(g, "bot-1", channel="sms").count() == 0
    summary = summarize_conversations(g, dt.date(2024, 1, 1), dt.date(2024, 1, 31), agent="Helper").collect()
    assert [(r.conversations, r.messages, r.bot_messages, r.user_messages, r.distinct_users) for r in summary] == [
        (2, 4, 3, 1, 1)]


def test_every_job_reads_unusual_documents_alike(spark):
    """Made-up documents: which are valid, and which messages they hold."""
    from parley.functions.documents import is_json_object
    from parley.operators.activities import activity_rows, exploded_parts, message_parts
    from parley.plans.message_jobs import quarantined_rows

    message = '{"type":"message","text":"hi","from":{"role":1}}'
    documents = {
        "plain": f'{{"activities":[{message}]}}',
        "mixed": f'{{"activities":[5,{message},"x",null]}}',
        "repeated_key": f'{{"a":1,"a":2,"activities":[{message}]}}',
        "bad_role": '{"activities":[{"type":"message","from":{"role":"1"}},{"type":"message","from":{"role":1.0}}]}',
        "trailing": f'{{"activities":[{message}]}} tail',
        "two": f'{{"activities":[{message}]}},{{"activities":[{message}]}}',
        "single_quotes": "{'activities':[{'type':'message'}]}",
        "not_a_number": f'{{"a":NaN,"activities":[{message}]}}',
        "array": f"[{message}]",
        "blank": " ",
        "missing": None,
    }
    rows = [(key, 0, "f", text) for key, text in documents.items()]
    df = spark.createDataFrame(rows, "id STRING, _batch_id BIGINT, _source_file STRING, content STRING")
    valid = {row["id"] for row in df.where(is_json_object(F.col("content"))).collect()}
    assert valid == {"plain", "mixed", "repeated_key", "bad_role"}
    found = [(row["id"], row["part_index"], row["part"]["from"]["role"])
             for row in message_parts(exploded_parts(df, ["id"])).collect()]
    expected = [("plain", 0, 1), ("mixed", 1, 1), ("repeated_key", 0, 1), ("bad_role", 0, None), ("bad_role", 1, None)]
    assert sorted(found, key=str) == sorted(expected, key=str)
    activities = activity_rows(df).collect()
    assert sorted(((row["id"], row["part_index"], row["from_role"]) for row in activities
                   if row["type"] == "message"), key=str) == sorted(expected, key=str)
    assert sum(row["id"] == "mixed" for row in activities) == 4
    assert {row["id"]: row["reason"] for row in quarantined_rows(df).collect()} == {
        "trailing": "invalid_json", "two": "invalid_json", "single_quotes": "invalid_json",
        "not_a_number": "invalid_json", "array": "invalid_json", "blank": "invalid_json", "missing": "null_content"}
