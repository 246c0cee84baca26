"""Names that arrive after the message. Transcripts and users are made up for the test."""

from __future__ import annotations

import json

from parley.streaming.late_senders import NamedMessages, stream_named_messages

TRANSCRIPTS = ("id STRING, content STRING, conversationstarttime TIMESTAMP, bot_conversationtranscriptidname STRING, "
               "bot_conversationtranscriptid STRING, _batch_id BIGINT")
USERS = "id STRING, azureactivedirectoryobjectid STRING, fullname STRING, internalemailaddress STRING, versionnumber BIGINT, _batch_id BIGINT"


def test_a_delivered_message_gains_its_name_after_a_restart(spark, scratch):
    tables = NamedMessages(f"{scratch}/named")
    empty = {name: spark.createDataFrame([], schema) for name, schema in (("t", TRANSCRIPTS), ("u", USERS))}
    for name, frame in empty.items():
        frame.write.parquet(f"{scratch}/{name}")

    def arrive(transcripts: list[tuple], users: list[tuple]) -> dict:
        rows = []
        for name, sender, batch in transcripts:
            part = {"type": "message", "text": "hi", "from": {"aadObjectId": sender, "role": 1}}
            rows.append((name, json.dumps({"activities": [part]}), None, "Helper", "b", batch))
        spark.createDataFrame(rows, TRANSCRIPTS).write.mode("append").parquet(f"{scratch}/t")
        spark.createDataFrame(users, USERS).write.mode("append").parquet(f"{scratch}/u")
        # Each run starts both streams again.
        stream_named_messages(spark, f"{scratch}/t", empty["t"].schema, f"{scratch}/u", empty["u"].schema, tables, f"{scratch}/progress")
        return {row["id"]: (row["from"], row["named_in_batch"]) for row in tables.read(spark).collect()}

    assert arrive([("t1", "d1", 1), ("t2", "d2", 1), ("t3", None, 1)], [("u1", "d1", "Ann", None, 1, 0)]) == {
        "t1": ("Ann", 1), "t2": (None, None), "t3": (None, None)}
    found = arrive([("t4", "d1", 5)], [("u2", "d2", "Bo", None, 1, 4), ("u2", "d2", "Bob", None, 2, 4), ("u1", "d1", "Ann Lee", None, 2, 5)])
    assert found == {"t1": ("Ann", 1), "t2": ("Bob", 4), "t3": (None, None), "t4": ("Ann Lee", 5)}
    # Renames leave named messages alone, also those that had waited.
    assert arrive([], [("u2", "d2", "Robert", None, 3, 6)]) == found
