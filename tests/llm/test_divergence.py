"""Word shares of sources, against DuckDB and against plain loops over texts made up for these tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from parley.llm import divergence


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables_match_sql(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    connection = duckdb.connect()
    connection.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    found = divergence.document_source_divergence(spark, tables)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    expected = connection.execute(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def _expected(rows: list[tuple], least: int, top: int) -> set[tuple]:
    words = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or "")))
             for text, lang, source in rows]
    out = set()
    for lang in {row[0] for row in words}:
        held = Counter(word for own, _, text in words if own == lang for word in set(text))
        kept = sorted(word for word in held if held[word] >= least)
        counts = defaultdict(Counter)
        for own, source, text in words:
            if own == lang:
                counts[source].update(word for word in text if word in kept)

        def shares(count, kept=kept):
            return {word: 1 + 10**9 * (count[word] + 5) // (sum(count.values()) + 5 * len(kept)) for word in kept}

        whole = shares(sum(counts.values(), Counter()))
        by_source = {source: shares(count) for source, count in counts.items()}
        for source, own in by_source.items():
            pairs = [(-sum(abs(own[w] - other[w]) for w in kept), name) for name, other in by_source.items() if name != source]
            terms = [(whole[w] - own[w], w) for w in kept if counts[source][w] and own[w] > whole[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


@pytest.mark.parametrize("columns", [2048, 7])
def test_odd_texts_match_plain_loops(spark, monkeypatch, columns):
    monkeypatch.setattr(divergence, "_BLOCK_COLUMNS", columns)
    rng = random.Random(columns)
    vocabulary = ["a", "B", "ab", "É", "é", "z z", "語", "it's", "x1y", "C" * 5000]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))), rng.choice(["en", "fr", None]), rng.choice("abc")) for _ in range(120)]
    rows += rows[:9] + [(None, "en", "empty"), ("", "xx", None), ("12 !", "xx", "b"), (None, None, None), ("a \x00 b", "en", "a")]
    frame = spark.createDataFrame([(*row, 1, 2) for row in rows], "text string, lang string, source string, term int, value int").repartition(3)
    found = divergence.source_divergence(spark, frame, least_documents=4, top_terms=3)
    assert sorted(map(tuple, found.collect())) == sorted(_expected(rows, 4, 3))
    assert divergence.source_divergence(spark, frame.where("false")).count() == 0


@pytest.mark.parametrize("columns", [1, 10, 1000])
def test_products_equal_differences_word_by_word(monkeypatch, columns):
    monkeypatch.setattr(divergence, "_BLOCK_COLUMNS", columns)
    counts = np.random.default_rng(1).integers(0, 6, (50, 7))
    prices = counts * np.arange(1, 8) * 10**8 + 3
    expected = np.abs(prices[:, :, None] - prices[:, None]).sum(axis=0)
    assert (divergence._priced_products(counts, prices) == expected).all()
