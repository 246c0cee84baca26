"""How far the sources of each language differ in the words they use.

The share of a word in a source depends only on how often it occurs there, its count level. One matrix
has a row per word and an indicator column per source and count level; multiplied by its transpose, it
tells for every two sources how many words have each pair of levels. Each cell is then priced once, by
the difference of the two levels' shares, however many words it stands for.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.text_batches import read_documents, row_runs, stored
from parley.reports.common import top_k_per_group

# Documents of a language that must hold a word for it to count.
LEAST_DOCUMENTS = 30
TOP_TERMS = 50
# Occurrences added to every word's count, and the unit of a share.
SMOOTHING = 5
UNIT = 1_000_000_000
# Words of one matrix; more columns than the second number are multiplied piece by piece.
_BLOCK_TERMS = 1024
_BLOCK_COLUMNS = 2048
_RUN_BYTES = 4 << 20
_NOT_TERM = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, n_docs)``: occurrences of each word in each source, and documents that hold it.

    Words are runs of letters and of anything beyond ASCII; only A-Z are lower-cased.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(batches, "text", _RUN_BYTES):
            texts = pc.replace_substring_regex(pc.ascii_lower(run.column("text").cast(pa.large_string())), _NOT_TERM, " ")
            words = pc.split_pattern(texts, " ")
            coded = words.flatten().dictionary_encode()
            groups = pa.StructArray.from_arrays([run.column("lang"), run.column("source")], ["lang", "source"]).to_pylist()
            numbers = {group: number for number, group in enumerate({(g["lang"], g["source"]): None for g in groups})}
            own = np.array([numbers[g["lang"], g["source"]] for g in groups], dtype=np.int64)
            size = max(len(coded.dictionary), 1)
            document = np.repeat(np.arange(run.num_rows), np.diff(words.offsets.to_numpy()))
            # Once per document and word, then once per group and word.
            pairs, occurrences = np.unique(document * size + coded.indices.to_numpy(), return_counts=True)
            cells, place = np.unique(own[pairs // size] * size + pairs % size, return_inverse=True)
            names = list(numbers)
            group = cells // size
            found = pa.RecordBatch.from_arrays(
                [
                    pa.array([lang for lang, _ in names], pa.string()).take(pa.array(group)),
                    pa.array([source for _, source in names], pa.string()).take(pa.array(group)),
                    coded.dictionary.cast(pa.string()).take(pa.array(cells % size)),
                    pa.array(np.bincount(place, occurrences, len(cells)).astype(np.int64)),
                    pa.array(np.bincount(place, minlength=len(cells)).astype(np.int64)),
                ],
                names=["lang", "source", "term", "n", "n_docs"],
            )
            yield found.filter(pc.not_equal(found.column("term"), ""))

    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def _share(count: str, total: str, n_terms: str):
    """The exact share of a word in units of 1 / UNIT, never 0."""
    number = "cast({} as decimal(20,0))".format
    return F.expr(f"1 + ({UNIT} * {number(f'{count} + {SMOOTHING}')}) div {number(f'{total} + {SMOOTHING} * {n_terms}')}")


def _priced_products(counts: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """For every two groups, the price differences of all words added up.

    ``counts`` and ``prices`` have a row per word and a column per group; in each group a price belongs to a count.
    """
    levels = [np.unique(column, return_index=True, return_inverse=True) for column in counts.T]
    starts = np.concatenate([[0], np.cumsum([len(level) for level, *_ in levels])])
    n_groups = len(levels)

    def columns(first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """One indicator column per group and level, and the columns' prices."""
        matrix = np.zeros((len(counts), starts[last] - starts[first]), dtype=np.float32)
        for group in range(first, last):
            matrix[np.arange(len(counts)), starts[group] - starts[first] + levels[group][2]] = 1
        return matrix, np.concatenate([prices[levels[group][1], group] for group in range(first, last)])

    blocks, first = [], 0
    while first < n_groups:
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + _BLOCK_COLUMNS, side="right")) - 1)
        blocks.append((first, last))
        first = last
    sums = np.zeros((n_groups, n_groups), dtype=np.int64)
    for at, (first, last) in enumerate(blocks):
        left, left_prices = columns(first, last)
        for first2, last2 in blocks[at:]:
            right, right_prices = (left, left_prices) if first2 == first else columns(first2, last2)
            # Cells count words, at most as many as rows, which single precision holds exactly.
            priced = (left.T @ right).astype(np.int64)
            priced *= np.abs(left_prices[:, None] - right_prices[None])
            by_row = np.add.reduceat(priced, starts[first:last] - starts[first], axis=0)
            both = np.add.reduceat(by_row, starts[first2:last2] - starts[first2], axis=1)
            sums[first:last, first2:last2] = both
            sums[first2:last2, first:last] = both.T
    return sums


def _source_distances(spark: SparkSession, kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: for every two sources of a language, their shares' differences over all words.

    ``kept`` has a row per word and source that holds it, ``groups`` the sources with their totals.
    """
    # Sources that lack a word have no row; what they need is the share of a word that they lack.
    by_language = groups.groupBy("lang").agg(
        F.first("n_terms").alias("n_terms"),
        F.array_sort(F.collect_list(F.struct("source_number", "p_lacking"))).getField("p_lacking").alias("lacking"),
    )
    terms = (
        kept.join(groups.select("lang", "source", "source_number"), ["lang", "source"])
        .groupBy("lang", "term").agg(F.collect_list(F.struct("source_number", "n", "p")).alias("held"))
        .join(by_language, "lang")
        .select("lang", F.pmod(F.xxhash64("term"), F.ceil(F.col("n_terms") / _BLOCK_TERMS)).alias("block"), "lacking",
                F.col("held.source_number").alias("sources"), F.col("held.n").alias("counts"), F.col("held.p").alias("prices"))
    )

    def multiply(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        prices = np.tile(np.array(block["lacking"].iloc[0], dtype=np.int64), (len(block), 1))
        counts = np.zeros_like(prices)
        place = np.repeat(np.arange(len(block)), block["sources"].str.len()), np.concatenate(block["sources"].to_numpy())
        counts[place] = np.concatenate(block["counts"].to_numpy())
        prices[place] = np.concatenate(block["prices"].to_numpy())
        sums = _priced_products(counts, prices)
        left, right = np.nonzero(~np.eye(len(sums), dtype=bool))
        return pd.DataFrame({"lang": key[0], "source_number": left, "item_number": right, "value": sums[left, right]})

    parts = terms.groupBy("lang", "block").applyInPandas(multiply, "lang string, source_number int, item_number int, value long")
    return parts.groupBy("lang", "source_number", "item_number").agg(F.sum("value").alias("value"))


def source_divergence(spark: SparkSession, docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for each language and source of ``docs (text, lang, source)``.

    A word counts in a language if ``least_documents`` of its documents hold it. Its share in a source is
    smoothed, in units of one billionth.

    * part ``pair``: every other source of the language, by how far the shares of all words differ in total
    * part ``term``: the ``top_terms`` words whose share in the source exceeds that in the language most

    Null texts, languages and sources count as empty text. Repeated rows count each time. A language without
    words has pairs with value 0, an empty table gives no rows, and other columns are ignored.
    """
    docs = docs.select(*(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source", "text")))
    counts = stored(spark, term_counts(docs), "term-counts")
    in_language = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("n_docs").alias("n_docs"))
    in_language = stored(spark, in_language.where(F.col("n_docs") >= least_documents).drop("n_docs"), "kept-terms")
    kept = counts.drop("n_docs").join(in_language, ["lang", "term"])

    languages = in_language.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    numbered = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = (docs.select("lang", "source").distinct().withColumn("source_number", numbered)
              .join(languages, "lang", "left").join(totals, ["lang", "source"], "left").na.fill(0, ["n_terms", "lang_total", "total"]))
    # One row per language and source.
    groups = stored(spark, groups, "sources")
    shares = kept.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", _share("n", "total", "n_terms").alias("p"), _share("lang_n", "lang_total", "n_terms").alias("q"))
    shares = stored(spark, shares, "term-shares")

    over = shares.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    order = [F.col("value").desc(), F.col("item").asc()]
    terms = top_k_per_group(over, ["lang", "source"], order, top_terms)

    lacking = F.when(F.col("n_terms") > 0, _share("0", "total", "n_terms")).otherwise(F.lit(0))
    distances = _source_distances(spark, shares.drop("q"), groups.withColumn("p_lacking", lacking))
    others = groups.select("lang", F.col("source_number").alias("item_number"), F.col("source").alias("item"))
    pairs = (groups.select("lang", "source", "source_number").join(others, "lang").where("source_number != item_number")
             .join(distances, ["lang", "source_number", "item_number"], "left")
             .select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value")))
    pairs = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(*order)))

    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("part", F.lit("pair")).select(*columns).unionByName(terms.withColumn("part", F.lit("term")).select(*columns))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of each language in ``documents`` differ in their words."""
    return source_divergence(spark, read_documents(spark, tables_dir))


# DuckDB statement of the same rows.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS d, coalesce(lang, '') AS lang, coalesce(source, '') AS source, coalesce(text, '') AS text FROM documents),
words AS (SELECT d, lang, source, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT d) >= 30),
languages AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (SELECT lang, source, term, count(*) AS n FROM words GROUP BY ALL),
cells AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n
          FROM groups g JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
shares AS (SELECT c.*, 1 + (1000000000 * (n + 5)::HUGEINT) // (sum(n) OVER (PARTITION BY lang, source) + 5 * v) AS p,
                  1 + (1000000000 * (lang_n + 5)::HUGEINT) // (total + 5 * v) AS q
           FROM cells c JOIN languages USING (lang)),
sums AS (SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
found AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN sums s ON s.lang = a.lang AND s.source = a.source AND s.item = b.source
  UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INT AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
WHERE part = 'pair' OR rank <= 50
"""
