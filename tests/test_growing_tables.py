"""Jobs over growing tables neither move whole documents nor collect a directory again and again."""

from __future__ import annotations

import pyarrow as pa
from parley.reports.quality import duplicate_transcript_exports
from parley.reports.text_analytics import message_term_counts
from parley.streaming import gold_stream

# Made-up transcripts: one exported twice as it was, then in a newer version.
SILVER = ("id STRING, content STRING, conversationstarttime TIMESTAMP, bot_conversationtranscriptidname STRING, "
          "bot_conversationtranscriptid STRING, versionnumber BIGINT, _batch_id BIGINT, _ingested_at TIMESTAMP")
USERS = "id STRING, azureactivedirectoryobjectid STRING, fullname STRING, internalemailaddress STRING"


def _document(text: str) -> str:
    return '{"activities":[{"type":"message","text":"%s","from":{"role":1}}]}' % text


def _transcripts(spark, scratch):
    rows = [("a", _document(text), None, "Bot", "b", None, batch, None) for text, batch in (("old", 1), ("new new", 2), ("new new", 2))]
    spark.createDataFrame(rows, SILVER).fillna({"versionnumber": 1}).write.parquet(f"{scratch}/conversationtranscript.parquet")
    return scratch


def test_copies_are_compared_by_digest(spark, scratch, capsys):
    found = duplicate_transcript_exports(spark, _transcripts(spark, scratch))
    found.explain()
    assert "sha2(" in capsys.readouterr().out
    assert [tuple(row) for row in found.collect()] == [("a", 3, 2, 2, 1, 1, 2)]


def test_terms_of_the_current_version_count_once(spark, scratch, capsys):
    found = message_term_counts(spark, _transcripts(spark, scratch))
    found.explain()
    assert "max_by(" not in capsys.readouterr().out
    assert [tuple(row) for row in found.collect()] == [("new", 2, 1, 1)]


def test_directory_is_not_collected_for_every_micro_batch(spark, scratch, capsys, monkeypatch):
    rows = gold_stream.gold_rows

    def explained(*args):
        found = rows(*args)
        found.explain()
        return found

    monkeypatch.setattr(gold_stream, "gold_rows", explained)
    source = f"{_transcripts(spark, scratch)}/conversationtranscript.parquet"
    spark.createDataFrame([("u", "d", "Ann", None)], USERS).write.parquet(f"{scratch}/users")
    gold_stream.stream_gold(spark, source, spark.read.parquet(source).schema, spark.read.parquet(f"{scratch}/users"),
                            f"{scratch}/gold", f"{scratch}/progress")
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
