"""Invariants of the gold loads and the export-file ingest.

Export files, manifests, transcripts and users below are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from parley.functions.csv_records import csv_record_count
from parley.operators.users import DIRECTORY_COLUMNS, DirectoryStore, current_directory
from parley.plans import loads
from parley.sources import silver


def _bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def test_reset_forces_full_load(spark, data_root, scratch):
    tables = f"{data_root}/sf0.001"
    t, u = silver.transcripts(spark, tables), silver.users(spark, tables)
    target = loads.GoldTarget(f"{scratch}/gold", f"{scratch}/control")
    loads.full_load(spark, t, u, target)
    loads.reset_target(spark, target)
    with pytest.raises(loads.FullLoadRequired):
        loads.plan_increment(spark, t, target)


def test_keyed_merge_equals_load_of_latest_versions(spark, data_root, scratch):
    tables = f"{data_root}/odd"
    t, u = silver.transcripts(spark, tables), silver.users(spark, tables)
    merged = loads.GoldTarget(f"{scratch}/m/gold", f"{scratch}/m/control")
    loads.keyed_full_load(spark, t.where(F.col("_batch_id") <= 40), u, merged)
    loads.upsert_by_transcript(spark, t, u, merged, f"{scratch}/m/staging")
    loads.upsert_by_transcript(spark, t, u, merged, f"{scratch}/m/staging")
    whole = loads.GoldTarget(f"{scratch}/w/gold", f"{scratch}/w/control")
    loads.keyed_full_load(spark, t, u, whole)
    assert _bag(loads.read_keyed_gold(spark, merged.gold_path)) == _bag(loads.read_keyed_gold(spark, whole.gold_path))


def test_merge_stopped_during_the_swap_is_completed(spark, data_root, scratch, monkeypatch):
    tables = f"{data_root}/odd"
    t, u = silver.transcripts(spark, tables), silver.users(spark, tables)
    merged = loads.GoldTarget(f"{scratch}/m/gold", f"{scratch}/m/control")
    loads.keyed_full_load(spark, t.where(F.col("_batch_id") <= 40), u, merged, buckets=4)

    def half_swap(spark, staging, folder):
        # Made up: one bucket is emptied, then the job stops.
        lost = spark.read.schema(loads.KEYED_SCHEMA).parquet(staging).where(F.col(loads.ID_BUCKET) == 1).limit(1)
        lost.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
            loads.ID_BUCKET).parquet(folder)
        raise RuntimeError("stopped half-way")

    with monkeypatch.context() as patch:
        patch.setattr(loads, "_swap_in", half_swap)
        with pytest.raises(RuntimeError, match="half-way"):
            loads.upsert_by_transcript(spark, t, u, merged, f"{scratch}/m/staging", buckets=4)
    loads.upsert_by_transcript(spark, t, u, merged, f"{scratch}/m/staging", buckets=4)
    whole = loads.GoldTarget(f"{scratch}/w/gold", f"{scratch}/w/control")
    loads.keyed_full_load(spark, t, u, whole, buckets=4)
    assert _bag(loads.read_keyed_gold(spark, merged.gold_path)) == _bag(loads.read_keyed_gold(spark, whole.gold_path))


def test_timestamps_are_iso_or_in_the_given_format(spark):
    from parley.sources.export_csv import timestamp_value

    texts = ["2024-01-15T15:04:05Z", "2024-01-15", "12:30:00", "12345", "1/15/2024 3:04:05 PM", "", None]
    df = spark.createDataFrame([(text,) for text in texts], "v STRING")
    iso = [row[0] for row in df.select(timestamp_value(F.col("v")).isNotNull()).collect()]
    assert iso == [True, True, False, False, False, False, False]
    custom = [row[0] for row in df.select(timestamp_value(F.col("v"), "M/d/yyyy h:mm:ss a").isNotNull()).collect()]
    assert custom == [False, False, False, False, True, False, False]


def test_entities_with_many_columns_are_typed(spark):
    from pyspark.sql.types import IntegerType, StructField, StructType

    from parley.sources.export_csv import typed_records

    schema = StructType([StructField(f"c{i}", IntegerType()) for i in range(300)])
    values = [str(i) for i in range(200)] + ["7\r"] + [None] * 99
    raw = spark.createDataFrame([tuple(values)], ", ".join(f"c{i} STRING" for i in range(300)))
    assert list(typed_records(raw, schema).first()) == [*range(200), 7] + [None] * 99


def test_directory_merge_one_pass_equals_batch_by_batch(spark, data_root, scratch):
    u = silver.users(spark, f"{data_root}/odd")
    batches = [r[0] for r in u.select("_batch_id").distinct().orderBy("_batch_id").collect()]
    step = DirectoryStore(f"{scratch}/step")
    for b in batches[:6]:
        step.merge(spark, u.where(F.col("_batch_id") == b))
    step.merge(spark, u.where(F.col("_batch_id") > batches[5]))
    step.merge(spark, u.where(F.col("_batch_id") == batches[-1]))
    assert _bag(step.current(spark).select(*DIRECTORY_COLUMNS)) == _bag(current_directory(u).select(*DIRECTORY_COLUMNS))


# Made-up export: text with commas, quotes, backslashes, line breaks and emoji, a short row,
# a row with an extra field, a bad timestamp, and a side file that must be ignored.
TEXT = 'He said "hi, there"\\n and \\\\ left \N{GRINNING FACE}\nnext line'
MANIFEST_V1 = {"entities": [
    {"name": "conversationtranscript", "attributes": [
        {"name": "Id", "dataType": "guid"}, {"name": "content", "dataType": "string"},
        {"name": "conversationstarttime", "dataType": "dateTime"}, {"name": "statecode", "dataType": "int32"},
        {"name": "IsDelete", "dataType": "Boolean"}]},
    {"name": "systemuser", "attributes": [{"name": "Id", "dataType": "guid"}]},
]}


def _csv(*records):
    def field(v):
        if v is None:
            return ""
        s = str(v)
        return '"' + s.replace('"', '""') + '"' if any(c in s for c in ',"\r\n') else s
    return "".join(",".join(field(v) for v in rec) + "\r\n" for rec in records)


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_record_count_ignores_quoted_line_breaks(spark):
    body = _csv(("a", 'x\r\ny "q", z'), ("b", ""), ("c", '""'))
    df = spark.createDataFrame([(body,), ("",), ("a\rb,c\r\nd,e\r\n",)], "body STRING")
    assert [r[0] for r in df.select(csv_record_count(F.col("body"))).collect()] == [3, 0, 2]


def test_record_ends_are_clean_when_a_document_breaks_lines_first(spark, scratch):
    from parley.sources.export_csv import typed_scan

    root = f"{scratch}/export"
    _write(root, "model.json", json.dumps(MANIFEST_V1))
    pretty = json.dumps({"activities": [{"type": "message", "text": "hi"}]}, indent=1)  # bare \n inside
    _write(root, "conversationtranscript/a.csv", _csv(
        ("t1", pretty, "2024-01-02T02:00:00Z", 1, "True"),
        ("t2", "x", "2024-01-02T02:00:00Z", 2, "false"),
        ("t3", "y", "2024-01-02T02:00:00Z"),
        ("t4", "z", "2024-01-02T02:00:00Z", 3, ""),
    ))
    rows = {r.Id: r for r in typed_scan(spark, root, "conversationtranscript").collect()}
    assert rows["t1"].content == pretty and rows["t1"].IsDelete is True
    assert rows["t2"].IsDelete is False
    assert rows["t3"].conversationstarttime is not None and rows["t3"].statecode is None
    assert rows["t4"].statecode == 3 and rows["t4"].IsDelete is None


def test_change_feed_prunes_batch_partitions(spark, data_root, scratch):
    import contextlib
    import io

    from parley.plans.version_jobs import change_feed

    path = f"{scratch}/silver"
    silver.transcripts(spark, f"{data_root}/sf0.001").write.partitionBy("_batch_id").parquet(path)
    feed = change_feed(spark.read.parquet(path), 56, 70)
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        feed.explain("formatted")
    plan = buffer.getvalue()
    assert "PartitionFilters: [isnotnull(_batch_id" in plan and "(_batch_id#" in plan and ">= 56" in plan
    assert feed.count() == silver.transcripts(spark, f"{data_root}/sf0.001").where(
        F.col("_batch_id").between(56, 70)).count()


def test_control_table_compaction_keeps_rows_and_baselines(spark, scratch):
    from parley.sources.control import compact_control, current_baseline, read_control, record_baseline, record_reset

    path = f"{scratch}/control"
    for version in (3, 7, 5):
        record_baseline(spark, path, "gold.t", "silver.s", version)
    record_reset(spark, path, "gold.u", "silver.s")
    assert compact_control(spark, path, f"{scratch}/control-compact") == 3
    before, after = read_control(spark, path), read_control(spark, f"{scratch}/control-compact")
    assert _bag(before) == _bag(after)
    assert current_baseline(after, "gold.t") == 7 and current_baseline(after, "gold.u") is None
    with pytest.raises(Exception):
        compact_control(spark, path, f"{scratch}/control-compact")


def test_documents_are_parsed_once(spark, data_root):
    from parley.operators.activities import exploded_parts

    plan = exploded_parts(silver.transcripts(spark, f"{data_root}/sf0.001"), ["id"])._jdf.queryExecution()
    filters = [line for line in plan.optimizedPlan().toString().splitlines() if "Filter" in line]
    assert not [line for line in filters if "from_json" in line]
