"""Report building blocks checked against brute-force versions on rows the tests build.

All users, conversations and documents below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from pyspark.sql import functions as F
from parley.reports.common import top_k_per_group
from parley.reports.quality import unresolved_sender_counts
from parley.reports.text_analytics import scored_questions, sessionize
from parley.reports.topics import topic_clusters


def test_sessionize_matches_sequential_rule(spark):
    rng = random.Random(7)
    rows = []
    for user in ["heavy", "light", "edge"]:
        t = 1704067200 + rng.randint(0, 5000)
        for i in range(300 if user == "heavy" else 40):
            t += rng.choice([0, 1, 59, 1799, 1800, 1801, 3599, 3600, 3601, 86400])
            rows.append((user, f"c{i % 5}", i, dt.datetime.fromtimestamp(t, dt.timezone.utc).replace(tzinfo=None)))
    df = spark.createDataFrame(rows, "userid string, id string, part_index int, ts timestamp_ntz")
    got = {(r.userid, r.part_index): r.session_no for r in sessionize(df, "userid", "ts").collect()}
    want = {}
    for user in ["heavy", "light", "edge"]:
        mine = sorted((r for r in rows if r[0] == user), key=lambda r: (r[3], r[1], r[2]))
        n, prev = 0, None
        for r in mine:
            s = r[3].replace(tzinfo=dt.timezone.utc).timestamp()
            if prev is None or s - prev > 1800:
                n += 1
            want[(user, r[2])] = n
            prev = s
    assert got == want


def test_spread_top_k_matches_sort(spark):
    rng = random.Random(11)
    rows = [("hot" if i % 3 else f"g{i % 7}", f"t{rng.randint(0, 400)}", rng.randint(1, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, term string, n int").groupBy("g", "term").agg(F.sum("n").alias("n"))
    got = {(r.g, r.rank): (r.term, r.n) for r in
           top_k_per_group(df, ["g"], [F.col("n").desc(), F.col("term").asc()], 10, spread=8).collect()}
    totals = Counter()
    for g, term, n in rows:
        totals[(g, term)] += n
    want = {}
    for g in {g for g, _ in totals}:
        ranked = sorted(((t, n) for (gg, t), n in totals.items() if gg == g), key=lambda x: (-x[1], x[0]))[:10]
        for i, item in enumerate(ranked, 1):
            want[(g, i)] = item
    assert got == want


def test_topics_of_few_conversations(spark):
    schema = "id string, bot_conversationtranscriptid string, doc string"
    apart = [("c-1", "a", "printer jam"), ("c-2", "a", "holiday"), ("c-3", None, "")]
    found = topic_clusters(spark.createDataFrame(apart, schema)).collect()
    assert {(r["bot_conversationtranscriptid"], r["topic"], r["conversations"], *r["top_terms"]) for r in found} == {("a", 0, 2), (None, 0, 1)}
    assert topic_clusters(spark.createDataFrame([], schema)).count() == 0


def test_recognition_scores_belong_to_the_message_before_them(spark):
    """Made-up chat with scores that are missing, misplaced or no numbers."""
    def said(text, role=1):
        return {"type": "message", "from": {"role": role}, "text": text}

    def trace(value, kind="IntentRecognition"):
        return {"type": "trace", "valueType": kind, "value": value}

    parts = [
        trace({"score": 0.9}), said("a"), {"type": "typing"}, trace({"score": 0.1}, "Other"), trace({"score": 0.25}), trace({"score": 0.5}),
        said("b"), said("hello", 0), trace({"score": 0.3}), said("c"), trace({"score": "0.4"}), said("d"), trace("junk"), trace({"score": 1}),
        said(None), trace({"score": 0.6}), said("e"), trace([1]), said("f"), trace({"score": 1}), said("g"),
    ]
    rows = [("c-1", "x", json.dumps({"activities": parts})), ("c-2", "x", json.dumps({"activities": [3, None, *parts]})), ("c-3", "x", None)]
    found = scored_questions(spark.createDataFrame(rows, "id string, bot_conversationtranscriptid string, content string")).collect()
    assert sorted((r["id"], r["text"], r["score"]) for r in found) == [(c, t, s) for c in ("c-1", "c-2") for t, s in (("a", 0.25), ("f", 1.0))]


def test_directory_ids_differ_by_the_case_of_ascii_letters_only(spark):
    user = "id string, azureactivedirectoryobjectid string, fullname string, internalemailaddress string"
    users = spark.createDataFrame([("u", "é1", "", ""), ("v", "ab", "", "")], user)
    msgs = spark.createDataFrame([("c", 1, "É1", None), ("c", 1, "AB", None)],
                                 "id string, from_role long, from_aadObjectId string, conversation_part_starttime timestamp_ntz")
    found = {r["from_aadObjectId"]: r["case_only_match"] for r in unresolved_sender_counts(msgs, users).collect()}
    assert found == {"É1": False, "AB": True}


def _duck(tables_dir: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW conversationtranscript AS SELECT * FROM read_parquet('{tables_dir}/conversationtranscript.parquet')")
    return con.execute(sql).fetchall()


def test_approx_distinct_users_within_ten_percent(spark, data_root):
    from parley.plans.message_sql import MESSAGES_SQL
    from parley.reports.activity import approx_distinct_users_per_agent

    tables = f"{data_root}/sf0.1"
    exact = {(r[0], r[1]): (r[2], r[3]) for r in _duck(tables, f"""
        SELECT bot_conversationtranscriptId, CAST(date_trunc('month', conversation_startdate) AS DATE),
               count(DISTINCT from_aadObjectId), count(*)
        FROM ({MESSAGES_SQL}) WHERE from_role = 1 AND from_aadObjectId IS NOT NULL GROUP BY ALL""")}
    got = {(r.bot_conversationtranscriptid, r.month): (r.approx_users, r.messages)
           for r in approx_distinct_users_per_agent(spark, tables).collect()}
    assert set(got) == set(exact)
    for key, (users, messages) in exact.items():
        assert got[key][1] == messages
        assert abs(got[key][0] - users) <= 0.1 * users


def test_approx_length_quantiles_within_rank_window(spark, data_root):
    import math

    from parley.reports.activity import approx_message_length_quantiles
    from parley.reports.report_sql import LATEST_MESSAGES_SQL

    tables = f"{data_root}/sf0.1"
    lengths = {}
    for agent, n in _duck(tables, f"""SELECT bot_conversationtranscriptId, length(text) FROM ({LATEST_MESSAGES_SQL})
                                      WHERE from_role = 1 AND text IS NOT NULL"""):
        lengths.setdefault(agent, []).append(n)
    rows = {r.bot_conversationtranscriptid: r for r in approx_message_length_quantiles(spark, tables).collect()}
    assert set(rows) == set(lengths)
    for agent, values in lengths.items():
        values.sort()
        n = len(values)
        r = rows[agent]
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and any(abs(rank - target) <= slack for rank in ranks)


def test_topic_model_assigns_held_out_conversations_to_their_topic(spark):
    from parley.reports.topics import topic_model

    # Made-up conversations on two clearly separate subjects.
    rng = random.Random(5)
    access = ["password", "reset", "login", "locked", "account", "token"]
    leave = ["vacation", "holiday", "leave", "days", "approval", "calendar"]

    def docs(words, prefix, n):
        return [(f"{prefix}{i}", " ".join(rng.choice(words) for _ in range(12))) for i in range(n)]

    train = spark.createDataFrame(docs(access, "a", 40) + docs(leave, "l", 40), "id string, doc string")
    model = topic_model(k=2, vocabulary=64).fit(train)
    held = spark.createDataFrame(docs(access, "ha", 10) + docs(leave, "hl", 10), "id string, doc string")
    topics = {r.id: r.topic for r in model.transform(held).collect()}
    access_topics = {t for i, t in topics.items() if i.startswith("ha")}
    leave_topics = {t for i, t in topics.items() if i.startswith("hl")}
    assert len(access_topics) == 1 and len(leave_topics) == 1 and access_topics != leave_topics


def test_sample_rows_come_from_the_table(spark, data_root):
    from parley.plans.message_jobs import transcript_sample
    from parley.sources import silver

    tables = f"{data_root}/odd"
    sample = Counter(tuple(r) for r in transcript_sample(spark, tables).collect())
    table = Counter(tuple(r) for r in silver.transcripts(spark, tables).select("id", "content", "_batch_id").collect())
    assert sum(sample.values()) == 5
    assert all(table[row] >= n for row, n in sample.items())


def test_reports_do_not_shuffle_texts_they_do_not_read(spark, data_root):
    from parley.reports import activity, text_analytics

    for report in (activity.hourly_load_profile, activity.channel_mix, activity.daily_active_users,
                   text_analytics.user_sessions):
        plan = report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        grouped = [line for line in plan.splitlines() if "Aggregate [id#" in line]
        assert grouped and not [line for line in grouped if "text" in line], report.__name__
