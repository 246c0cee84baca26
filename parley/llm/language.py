"""Language identification for texts that may mix languages.

A model of hashed letter trigrams per language gives every word a likelihood under each language.
Expectation-maximisation then estimates the languages' shares of a text, for its best language alone,
its best two, and so on; a penalty for each further language decides how many the text has.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.text_batches import read_documents, row_runs, stored, utf8_buffer

# About so many documents of each language are learned from; they are chosen by a hash of their id.
SAMPLE_PER_LANGUAGE = 3000
UNKNOWN = "und"
TRIGRAM_BITS = 16
EM_STEPS = 8
# Log-likelihood that one more language must add, per logarithm of the number of words.
PENALTY = 2.0
_RUN_BYTES = 1 << 20
_LETTER = re.compile(r"[^\W\d_]")
_NOT_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])


def _letters(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased bytes with all ASCII but letters as spaces, and the texts' offsets."""
    data, offsets = utf8_buffer(pc.utf8_lower(pc.fill_null(texts, "")))
    return np.where(_NOT_LETTER[data], np.uint8(32), data), offsets


def _trigrams(data: np.ndarray) -> np.ndarray:
    """At each byte, the hashed code of it and the two before it."""
    wide = np.concatenate([np.full(2, 32, np.uint8), data]).astype(np.uint32)
    code = (wide[:-2] << np.uint32(16)) | (wide[1:-1] << np.uint32(8)) | wide[2:]
    return (code * np.uint32(2654435761)) >> np.uint32(32 - TRIGRAM_BITS)


def learn(spark: SparkSession, labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities, from ``labelled (doc_id, text, lang)``.

    Rows without a language are not used. Of a language with more than ``per_language`` documents
    about so many are read, so neither time nor the model grows with the table.
    """
    known = labelled.where("lang is not null and text is not null")
    sizes = stored(spark, known.groupBy("lang").agg(F.count("*").alias("_rows")), "language-sizes")
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    sample = known.join(sizes, "lang").where(chance * F.col("_rows") < per_language)

    def count(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(rows, "text", _RUN_BYTES):
            data, offsets = _letters(run.column("text"))
            names = run.column("lang").dictionary_encode()
            language = np.repeat(names.indices.to_numpy(), np.diff(offsets)).astype(np.int64)
            codes, counts = np.unique((language << TRIGRAM_BITS) | _trigrams(data), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [
                    names.dictionary.take(pa.array(codes >> TRIGRAM_BITS)).cast(pa.string()),
                    pa.array(codes & ((1 << TRIGRAM_BITS) - 1), pa.int32()),
                    pa.array(counts, pa.int64()),
                ],
                names=["lang", "code", "n"],
            )

    counted = sample.select("lang", "text").mapInArrow(count, "lang string, code int, n long")
    # One row per language and hashed trigram: 65,536 a language at most.
    table = counted.groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.full((len(languages), 1 << TRIGRAM_BITS), 0.05)
    counts[np.searchsorted(languages, table["lang"]), table["code"]] += table["n"] if len(table) else 0
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _mixtures(likelihood: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shares of the allowed languages in each text, and the texts' log-likelihood under them."""
    lengths = np.diff(np.append(starts, len(likelihood)))
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(EM_STEPS):
        part = likelihood * np.repeat(shares, lengths, axis=0)
        part /= part.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(part, starts, axis=0) / lengths[:, None]
    fit = np.log((likelihood * np.repeat(shares, lengths, axis=0)).sum(axis=1))
    return shares, np.add.reduceat(fit, starts)


def language_shares(texts: pa.Array, model: np.ndarray) -> np.ndarray:
    """The languages' shares of each text, one row per text; all 0 for texts without letters."""
    data, offsets = _letters(texts)
    count, languages = len(offsets) - 1, len(model)
    out = np.zeros((count, languages))
    blank = data == 32
    begins = ~blank & np.concatenate([[True], blank[:-1]])
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    begins &= ~blank
    words = np.flatnonzero(begins)
    if not len(words) or not languages:
        return out
    codes = _trigrams(data)
    scores = np.stack([np.add.reduceat(table[codes], words) for table in model], axis=1).astype(np.float64)
    # Relative to the word's best language, and never so small that one word decides a text.
    likelihood = np.exp(np.maximum(scores - scores.max(axis=1, keepdims=True), -12))
    lengths = np.diff(np.searchsorted(words, offsets))
    texts_left = np.flatnonzero(lengths)
    lengths = lengths[texts_left]
    starts = np.cumsum(lengths) - lengths
    alone = np.add.reduceat(np.log(likelihood), starts, axis=0)
    shares, _ = _mixtures(likelihood, starts, np.ones((len(starts), languages)))
    best = np.argmax(alone, axis=1)
    out[texts_left, best] = 1
    reached = alone.max(axis=1)
    # Further languages join in the order of their shares, the best single language first.
    shares[np.arange(len(best)), best] = 2
    order = np.argsort(-shares, axis=1, kind="stable")
    for size in range(2, languages + 1):
        allowed = np.zeros((len(starts), languages))
        np.put_along_axis(allowed, order[:, :size], 1, axis=1)
        mixed, fit = _mixtures(likelihood, starts, allowed)
        better = fit - PENALTY * np.log(lengths + 1) > reached
        if not better.any():
            break
        out[texts_left[better]] = mixed[better]
        # Only texts that gained go on to a further language.
        likelihood = likelihood[np.repeat(better, lengths)]
        texts_left, lengths, order, reached = texts_left[better], lengths[better], order[better], fit[better]
        starts = np.cumsum(lengths) - lengths
    return out


def identify(spark: SparkSession, docs: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """``(doc_id, lang_pred, score, languages)`` for every row of ``docs (doc_id, text)``.

    ``lang_pred`` has the largest share of the text, ``score`` is that share, and ``languages`` lists all
    that the text holds, largest share first. Null texts and texts without letters are ``und`` with score 0,
    and so is everything if nothing was learned. Equal shares go to the first language by name.
    Repeated rows get equal results, an empty table gives no rows, and other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in row_runs(rows, "text", _RUN_BYTES):
            predicted, scores, found = [], [], []
            for text, shares in zip(run.column("text"), language_shares(run.column("text"), shared.value), strict=True):
                if not shares.any() or not _LETTER.search(text.as_py()):
                    shares = np.zeros(0)
                order = [int(i) for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                predicted.append(languages[order[0]] if order else UNKNOWN)
                scores.append(min(1.0, float(shares[order[0]])) if order else 0.0)
                found.append([languages[i] for i in order])
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), pa.array(predicted, pa.string()), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                names=["doc_id", "lang_pred", "score", "languages"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, lang_pred string, score double, languages array<string>"
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest is ``held_out``."""
    docs = read_documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    languages, model = learn(spark, docs.where(~held_out).select("doc_id", "text", "lang"))
    found = identify(spark, docs, languages, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", F.array_join("languages", ",").alias("languages"))
