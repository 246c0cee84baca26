"""Benchmark decontamination with a positional index of the training texts.

Benchmark items are cut into windows of consecutive words. Of each window only the word that is
rarest in the training texts is looked up: its postings (document, position, and the words around
it) are the index. At each posting the words around it are compared with those of the window, which
gives exact phrase matches. Proximity matches have all words of a window near the rarest one, in any order.

Everything runs as DataFrame operations. The texts are read twice, once to count the benchmark's
words and once to store the postings, and never move between machines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.text_batches import is_row, read_documents, stored, without_ids

WINDOW_WORDS = 10
# How many words further than a whole window a word may lie from the rarest one in a proximity match.
SLACK_WORDS = 5

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# All of ASCII but digits and letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _lowered(word: Column) -> Column:
    """``word`` with A-Z in lower case and all else as it is."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, _CAPITALS, _CAPITALS.lower()))


def _words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters, with capitals as they are."""
    return F.array_remove(F.split(text, _SEPARATORS), "")


def _items(benchmark: DataFrame) -> DataFrame:
    """``(item, words, width)`` per benchmark text that has words; ``width`` is the length of its windows."""
    words = F.transform(_words(F.col("text").cast("string")), _lowered)
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item"), words.alias("words"))
        .where(F.size("words") > 0)
        .withColumn("width", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    )


def _term_counts(spark: SparkSession, texts: DataFrame, items: DataFrame) -> DataFrame:
    """``(term, frequency)``: how often each benchmark word occurs in the training texts."""
    vocabulary = stored(spark, items.select(F.explode("words").alias("term")).distinct(), "benchmark-words")
    tokens = texts.select(F.explode("words").alias("word")).select(_lowered(F.col("word")).alias("term"))
    counts = tokens.join(vocabulary, "term").groupBy("term").agg(F.count("*").alias("frequency"))
    return stored(
        spark,
        vocabulary.join(counts, "term", "left").select("term", F.coalesce("frequency", F.lit(0)).alias("frequency")),
        "word-frequencies",
    )


def _anchors(items: DataFrame, counts: DataFrame) -> DataFrame:
    """The rarest word of every window, one row for all neighbouring windows of an item that share it.

    ``piece`` holds the words of those ``windows`` windows, and ``lead`` is the rarest word's place in it.
    Words that never occur in the training texts need no look-up, nor do windows that hold one.
    """
    placed = items.select("item", "words", "width", F.posexplode("words").alias("at", "term"))
    rated = (
        placed.join(counts, "term")
        .groupBy("item", "words", "width")
        .agg(F.transform(F.array_sort(F.collect_set(F.struct("at", "frequency"))), lambda x: x["frequency"]).alias("rate"))
    )
    starts = rated.withColumn("start", F.explode(F.sequence(F.lit(0), F.size("words") - F.col("width"))))
    rates = F.slice("rate", F.col("start") + 1, F.col("width"))
    return (
        starts.withColumn("least", F.array_min(rates))
        .where("least > 0")
        .withColumn("at", (F.col("start") + F.array_position(rates, F.col("least")) - 1).cast("int"))
        .groupBy("item", "words", "width", "at")
        .agg(F.min("start").alias("first"), F.max("start").alias("last"))
        .select(
            F.element_at("words", F.col("at") + 1).alias("term"),
            "item",
            "width",
            (F.col("last") - F.col("first") + 1).alias("windows"),
            (F.col("at") - F.col("first")).alias("lead"),
            F.slice("words", F.col("first") + 1, F.col("last") - F.col("first") + F.col("width")).alias("piece"),
        )
    )


def _postings(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """The postings of ``terms`` in all texts, with the words up to ``reach`` places before and after them.

    The first word of a text always has a row, and so has a text without words, so that the index
    also tells the length of every text. Such a row has a null ``term`` unless its word is listed.

    The words around a word are cut out before the terms are joined: where the terms are too many for
    every executor to hold them all, each word moves with those alone and not with its whole text.
    """
    reach = WINDOW_WORDS - 1 + SLACK_WORDS
    begin = F.greatest(F.col("position") - reach, F.lit(0))
    tokens = texts.select("doc_id", "words", F.posexplode_outer("words").alias("position", "word")).select(
        "doc_id",
        F.greatest(F.size("words"), F.lit(0)).cast("long").alias("n_words"),
        "position",
        _lowered(F.col("word")).alias("lowered"),
        F.slice("words", begin + 1, F.col("position") - begin + reach + 1).alias("near"),
    )
    found = tokens.join(terms, F.col("lowered") == F.col("term"), "left").where(
        "term is not null or position is null or position = 0"
    )
    return found.select(
        "doc_id",
        "n_words",
        "term",
        "position",
        (F.col("position") - begin).alias("before"),
        F.when(F.col("term").isNotNull(), F.transform("near", _lowered)).alias("around"),
    )


def index_texts(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store the postings of ``docs (doc_id, text)`` that ``benchmark (item_id, text)`` needs, and its windows."""
    texts = docs.select(F.col("doc_id").cast("long"), _words(F.col("text").cast("string")).alias("words"))
    items = stored(spark, _items(benchmark), "benchmark-items")
    anchors = stored(spark, _anchors(items, _term_counts(spark, texts, items)), "rarest-words")
    terms = stored(spark, anchors.select("term").distinct(), "rarest-terms")
    return stored(spark, _postings(texts, terms), "postings"), anchors


def matches(postings: DataFrame, anchors: DataFrame) -> DataFrame:
    """``(doc_id, item, start, width, exact)``: every place where a benchmark window occurs in a text.

    ``start`` is the place of the window's first word, counted from 0. Rows that are not ``exact`` are
    proximity matches; their ``start`` is where the window would begin if it were whole.
    """
    met = postings.join(anchors, "term").withColumn("number", F.explode(F.sequence(F.lit(0), F.col("windows") - 1)))
    window = F.slice("piece", F.col("number") + 1, F.col("width"))
    place = F.col("before") - F.col("lead") + F.col("number")
    there = F.slice("around", F.greatest(place, F.lit(0)) + 1, F.col("width"))
    return (
        met.withColumn("exact", (place >= 0) & (there == window))
        .where(F.col("exact") | (F.size(F.array_except(window, F.col("around"))) == 0))
        .select("doc_id", "item", (F.col("position") - F.col("lead") + F.col("number")).alias("start"), "width", "exact")
    )


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each row of ``docs (doc_id, text)`` occurs in ``benchmark (item_id, text)``.

    ``n_hit`` counts the words inside exact matches, ``items`` lists the items with exact matches in
    string order, and ``n_near`` counts the items that have only proximity matches. Null and blank texts have no words and no
    matches; items without words match nothing; items shorter than a window are one window. Rows that
    share a ``doc_id`` get the matches of all of them. Empty tables and further columns do no harm.
    """
    postings, anchors = index_texts(spark, docs, benchmark)
    found = stored(spark, matches(postings, anchors), "matches")
    covered = F.explode(F.sequence("start", F.col("start") + F.col("width") - 1))
    hits = found.where("exact").select("doc_id", covered.alias("at")).distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    items = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item")))).alias("items"),
        F.collect_set("item").alias("all_items"),
    )
    lengths = postings.where("position is null or position = 0").select("doc_id", "n_words")
    of_hits = hits.withColumnRenamed("doc_id", "_hit_id")
    of_items = items.withColumnRenamed("doc_id", "_item_id")
    listed = F.coalesce("items", F.array().cast("array<string>"))
    return (
        lengths.join(of_hits, is_row("doc_id", "_hit_id"), "left")
        .join(of_items, is_row("doc_id", "_item_id"), "left")
        .select(
            "doc_id",
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            listed.alias("items"),
            F.greatest(F.size("all_items") - F.size("items"), F.lit(0)).cast("long").alias("n_near"),
        )
    )


def without_benchmark(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no whole benchmark window."""
    return without_ids(spark, docs, contamination(spark, docs, benchmark).where("n_hit > 0"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's benchmark overlap, with a digest of the items found in it."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    return contamination(spark, read_documents(spark, tables_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )
