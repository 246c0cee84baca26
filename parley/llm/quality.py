"""Quality rules: base limits, then robust multivariate outliers per language and source.

Every text is measured once (words, characters, symbols, repeated lines, repeated five-word
windows). Documents that break a base limit are rejected. The others are judged among their own
kind: for each language and source (for a small source its whole language, for a small language all
documents), the mean and covariance of transformed measures are estimated
from the most concentrated part of the documents (minimum covariance determinant, by repeated
concentration steps), so junk does not shape the estimate, and documents far away by Mahalanobis
distance are rejected. All sums, quantiles and steps are Spark aggregations over all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.text_batches import (
    is_row,
    read_documents,
    row_runs,
    stored,
    utf8_buffer,
    without_ids,
)

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_echo_words")

# The transformed measures, and the least standard deviation each one is given.
FEATURES = ("word_length", "symbol_share", "dup_line_share", "repeat_share")
LEAST_SPREAD = (0.05, 0.05, 0.05, 0.08)
# Words that every document is taken to have besides its own, so that short texts do not stand out by chance.
PRIOR_WORDS = 20
CORE_SHARE = 0.75
STEPS = 4
SMALLEST_POPULATION = 200
# Share of ordinary documents that a normal distribution would put beyond the limit.
TAIL = 1e-12

_CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)


def _powers(base: int, count: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.full(count, base, dtype=np.uint64)
    if count:
        out[0] = 1
    return np.multiply.accumulate(out)


class _SpanHash:
    """64-bit hashes of any spans of a byte buffer, from one running sum over it."""

    _up = _powers(_MULTIPLIER, _CHUNK_BYTES + 1)
    _down = _powers(pow(_MULTIPLIER, -1, 2**64), _CHUNK_BYTES + 1)

    def __init__(self, data: np.ndarray):
        up, self.down = self._up, self._down
        if len(data) >= len(up):
            up = _powers(_MULTIPLIER, len(data) + 1)
            self.down = _powers(pow(_MULTIPLIER, -1, 2**64), len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        value = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return _mixed(value ^ (ends - starts).astype(np.uint64))


def _mixed(value: np.ndarray) -> np.ndarray:
    value = (value ^ (value >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(29))


def _spans(inside: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values; no run goes over a break."""
    before = np.zeros(len(inside) + 1, dtype=bool)
    before[1:] = inside
    after = np.zeros(len(inside) + 1, dtype=bool)
    after[:-1] = inside
    before[breaks] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    after[breaks] = False
    return starts, np.flatnonzero(inside & ~after[1:]) + 1


def _repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: whether it occurs more than once, and whether an equal one comes before it."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    several, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:][equal]] = True
    several[order[1:][equal]] = True
    several[order[:-1][equal]] = True
    return several, later


def text_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """:data:`MEASURES` of each text, as arrays. Null and blank texts measure 0.

    ``n_dup_lines`` counts lines with a word that equal an earlier line, ``n_repeat_words`` the words in
    five-word windows found more than once, and ``n_echo_words`` words that equal the word before them.
    """
    data, offsets = utf8_buffer(texts)
    count = len(offsets) - 1
    space = (data == 32) | ((data >= 9) & (data <= 13))
    starts, ends = _spans(~space, offsets)
    first_word = np.searchsorted(starts, offsets)
    n_words = np.diff(first_word)
    doc_of_word = np.repeat(np.arange(count), n_words)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[offsets[1:]] - sums[offsets[:-1]]

    hashed = _SpanHash(data)
    own = _mixed(np.arange(1, count + 1, dtype=np.uint64) * np.uint64(_MULTIPLIER))

    line_starts, line_ends = _spans(data != 10, offsets)
    has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[has_word], line_ends[has_word]
    doc_of_line = np.searchsorted(offsets, line_starts, side="right") - 1
    _, copied = _repeats(hashed(line_starts, line_ends) ^ own[doc_of_line])

    windows = max(len(starts) - WINDOW_WORDS + 1, 0)
    key = np.zeros(windows, dtype=np.uint64)
    words = hashed(starts, ends)
    for place in range(WINDOW_WORDS):
        key = _mixed(key * np.uint64(_MULTIPLIER) + words[place : place + windows])
    whole = np.flatnonzero(doc_of_word[:windows] == doc_of_word[WINDOW_WORDS - 1 :]) if windows else np.zeros(0, int)
    several, _ = _repeats(key[whole] ^ own[doc_of_word[whole]])
    cover = np.zeros(len(starts) + 1, dtype=np.int64)
    np.add.at(cover, whole[several], 1)
    np.add.at(cover, whole[several] + WINDOW_WORDS, -1)
    repeated = np.cumsum(cover)[:-1] > 0
    echo = np.flatnonzero((words[1:] == words[:-1]) & (doc_of_word[1:] == doc_of_word[:-1]))
    return {
        "n_words": n_words,
        "word_chars": per_text(~space & ((data & 0xC0) != 0x80)),
        "n_symbols": per_text(np.isin(data, np.frombuffer(SYMBOLS, dtype=np.uint8))),
        "n_dup_lines": np.bincount(doc_of_line[copied], minlength=count),
        "n_repeat_words": np.bincount(doc_of_word[repeated], minlength=count),
        "n_echo_words": np.bincount(doc_of_word[echo], minlength=count),
    }


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id, lang, source`` and :data:`MEASURES` for every row of ``docs``."""
    columns = ["doc_id", "lang", "source"]

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(rows, "text", _CHUNK_BYTES):
            found = text_measures(run.column("text"))
            arrays = [run.column(name) for name in columns] + [pa.array(found[name], pa.int64()) for name in MEASURES]
            yield pa.RecordBatch.from_arrays(arrays, names=[*columns, *MEASURES])

    narrow = docs.select(F.col("doc_id").cast("long"), *(F.col(name).cast("string") for name in ("lang", "source", "text")))
    schema = "doc_id long, lang string, source string, " + ", ".join(f"{name} long" for name in MEASURES)
    return narrow.mapInArrow(batches, schema)


def fails_base() -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def _chi_square_share(value: float, dimensions: int) -> float:
    """Share of a chi-square distribution below ``value``, for an even number of dimensions."""
    half, term, total = value / 2, 1.0, 1.0
    for k in range(1, dimensions // 2):
        term *= half / k
        total += term
    return 1 - math.exp(-half) * total


def _chi_square_limit(tail: float, dimensions: int) -> float:
    """The value beyond which a chi-square distribution has the share ``tail``."""
    low, high = 0.0, 1000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if 1 - _chi_square_share(middle, dimensions) > tail else (low, middle)
    return high


def _populations(measured: DataFrame) -> DataFrame:
    """Per language and source: the population that judges its documents, and all those that they help to shape.

    A small source is judged by its whole language, and a small language by all documents. The wider
    populations hold the large sources too, and exist only where something small needs them.
    """

    def named(*columns: str) -> Column:
        return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})

    everything = F.lit("all")
    in_lang = Window.partitionBy("lang")
    small_source = F.col("rows") < SMALLEST_POPULATION
    small_lang = F.col("lang_rows") < SMALLEST_POPULATION
    judge = F.when(small_lang, everything).when(small_source, named("lang")).otherwise(named("lang", "source"))
    sizes = (
        measured.groupBy("lang", "source")
        .agg(F.count("*").alias("rows"))
        .withColumn("lang_rows", F.sum("rows").over(in_lang))
        .withColumn("judge", judge)
    )
    shaped = F.array(
        F.when(~small_source, named("lang", "source")),
        F.when(F.max(F.col("judge") == named("lang")).over(in_lang), named("lang")),
        F.when(F.max(F.col("judge") == everything).over(Window.partitionBy()), everything),
    )
    return sizes.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), "judge", F.array_compact(shaped).alias("shaped"))


def _with_populations(spark: SparkSession, measured: DataFrame) -> DataFrame:
    """One row for each document and population that it helps to shape, with its features there.

    ``judged`` marks the population that the document is judged by, one for each.
    """
    populations = stored(spark, _populations(measured), "populations")
    named = (
        measured.join(populations, is_row("lang", "_lang") & is_row("source", "_source"))
        .withColumn("population", F.explode("shaped"))
        .withColumn("judged", F.col("population") == F.col("judge"))
    )
    usual = stored(
        spark,
        named.groupBy("population").agg((F.sum("word_chars") / F.greatest(F.sum("n_words"), F.lit(1))).alias("usual")),
        "usual-word-length",
    )
    words = F.col("n_words") + PRIOR_WORDS
    repeated = F.col("n_repeat_words") + F.col("n_echo_words")
    share = [F.sqrt(value / words) for value in (F.col("n_symbols"), F.col("n_dup_lines"), repeated)]
    length = F.log1p((F.col("word_chars") + PRIOR_WORDS * F.col("usual")) / words)
    return named.join(usual, "population").select(
        *measured.columns, "population", "judged", F.array(length, *share).alias("features")
    )


def _distance() -> Column:
    """Squared Mahalanobis distance of ``features`` from ``center`` under the matrix ``precision``."""
    size = len(FEATURES)
    off = [F.col("features")[i] - F.col("center")[i] for i in range(size)]
    return sum(
        (off[i] * off[j] * F.col("precision")[i * size + j] for i in range(size) for j in range(size)), F.lit(0.0)
    )


def _shape(tables: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Turn each population's sums over its core into a center and an inverse covariance."""
    size = len(FEATURES)
    quantile = _chi_square_limit(1 - CORE_SHARE, size)
    widening = CORE_SHARE / _chi_square_share(quantile, size + 2)
    for table in tables:
        rows = []
        for row in table.itertuples(index=False):
            mean = np.array(row.sums) / row.rows
            spread = np.array(row.products).reshape(size, size) / row.rows - np.outer(mean, mean)
            spread = widening * (spread + spread.T) / 2 + np.diag(np.square(LEAST_SPREAD))
            rows.append((row.population, mean.tolist(), np.linalg.inv(spread).ravel().tolist()))
        yield pd.DataFrame(rows, columns=["population", "center", "precision"])


def robust_shapes(spark: SparkSession, vectors: DataFrame) -> DataFrame:
    """``(population, center, precision)`` of the most concentrated core of each population.

    Starts from medians and quartile ranges. Each step keeps the nearest :data:`CORE_SHARE` of the
    documents and estimates mean and covariance from them, which never enlarges the determinant.
    """
    size = len(FEATURES)
    quartiles = [F.percentile_approx(F.col("features")[i], [0.25, 0.5, 0.75], 1000).alias(f"q{i}") for i in range(size)]
    start = vectors.groupBy("population").agg(*quartiles)
    scale = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + LEAST_SPREAD[i] ** 2 for i in range(size)]
    precision = [1 / scale[i] if i == j else F.lit(0.0) for i in range(size) for j in range(size)]
    shapes = start.select(
        "population", F.array(*(F.col(f"q{i}")[1] for i in range(size))).alias("center"), F.array(*precision).alias("precision")
    )
    for _ in range(STEPS):
        shapes = stored(spark, shapes, "population-shapes")
        placed = vectors.join(shapes, "population").select("population", "features", _distance().alias("distance"))
        limits = stored(
            spark,
            placed.groupBy("population").agg(F.percentile_approx("distance", CORE_SHARE, 1000).alias("limit")),
            "core-limits",
        )
        core = placed.join(limits, "population").where("distance <= limit")
        sums = [F.sum(F.col("features")[i]) for i in range(size)]
        products = [F.sum(F.col("features")[i] * F.col("features")[j]) for i in range(size) for j in range(size)]
        totals = core.groupBy("population").agg(
            F.count("*").alias("rows"), F.array(*sums).alias("sums"), F.array(*products).alias("products")
        )
        shapes = totals.mapInPandas(_shape, "population string, center array<double>, precision array<double>")
    return stored(spark, shapes, "population-shapes")


def judge(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The measures, ``base_failed``, ``distance`` and ``kept`` for every row of ``docs (doc_id, text, lang, source)``.

    Null and blank texts have no words and fail. A null language or source is a kind of its own.
    Repeated rows are judged alike, an empty table gives no rows, and other columns are ignored.
    ``distance`` is the squared Mahalanobis distance, null for documents that fail a base limit.
    """
    measured = stored(spark, measure(docs).withColumn("base_failed", fails_base()), "text-measures")
    vectors = stored(spark, _with_populations(spark, measured.where("not base_failed")), "feature-vectors")
    shapes = robust_shapes(spark, vectors)
    limit = _chi_square_limit(TAIL, len(FEATURES))
    passed = vectors.where("judged").join(shapes, "population").withColumn("distance", _distance())
    failed = measured.where("base_failed").withColumn("distance", F.lit(None).cast("double"))
    columns = [*measured.columns, "distance"]
    return passed.select(columns).unionByName(failed.select(columns)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("distance") <= limit)
    )


def keep_good(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass all rules. Rows that share a ``doc_id`` go if one of them fails."""
    return without_ids(spark, docs, judge(spark, docs).where("not kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge(spark, read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_echo_words", "distance"
    )
