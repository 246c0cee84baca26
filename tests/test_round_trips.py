"""Exact round trips on random text: double encoding and export CSV."""

from __future__ import annotations

import csv
import io
import json
import os
import random

from pyspark.sql import functions as F

from parley.functions.documents import unwrap_document
from parley.sources.export_csv import typed_scan

# Characters that stress quoting and encodings; the texts are random, made up for the test.
POOL = list('ab Z,;"\'\\\t\n\r{}[]:') + ["\N{GRINNING FACE}", "é", "中", " ", " "]


def _texts(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return [("".join(rng.choice(POOL) for _ in range(rng.randint(0, 40)))) for _ in range(n)]


def test_unwrap_inverts_double_encoding(spark):
    texts = _texts(1, 300)
    rows = [('"' + t.replace('"', '""') + '"', t) for t in texts]
    df = spark.createDataFrame(rows, "wrapped string, plain string")
    bad = df.where(unwrap_document(F.col("wrapped")) != F.col("plain")).count()
    assert bad == 0


def test_export_csv_keeps_text_byte_for_byte(spark, scratch):
    texts = [t for t in _texts(2, 300) if t != ""]
    root = f"{scratch}/export"
    os.makedirs(f"{root}/conversationtranscript")
    manifest = {"entities": [{"name": "conversationtranscript", "attributes": [
        {"name": "Id", "dataType": "guid"}, {"name": "content", "dataType": "string"},
        {"name": "statecode", "dataType": "int32"}]}]}
    with open(f"{root}/model.json", "w", encoding="utf-8") as fh:
        json.dump(manifest, fh)
    buffer = io.StringIO(newline="")
    writer = csv.writer(buffer, lineterminator="\r\n", quoting=csv.QUOTE_MINIMAL)
    for i, t in enumerate(texts):
        writer.writerow([f"t{i}", t, i])
    with open(f"{root}/conversationtranscript/a.csv", "w", encoding="utf-8", newline="") as fh:
        fh.write(buffer.getvalue())
    got = {r.Id: (r.content, r.statecode) for r in typed_scan(spark, root, "conversationtranscript").collect()}
    assert got == {f"t{i}": (t, i) for i, t in enumerate(texts)}
