"""Mix sources to target weights, cut at each source's exact word budget.

Every document gets a hash-random key. Within its source, documents are taken in key order until
the source's budget is spent; a budget beyond the source's size starts over as often as needed. The
place of the cut comes from prefix sums in two levels: sums over ranges of keys find the range that
holds the cut, and only that range is sorted by document. No source is ever sorted in one task, and
texts do not move: the cuts, one row per source, are joined to them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.text_batches import SPACE_CLASS, is_row, read_documents, stored

WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
# Bits of the key that make a range: 4,096 ranges per source.
RANGE_BITS = 12


def _size(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE_CLASS}]+")), F.lit(0)).cast("long")


def _key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """The same for rows that repeat id and text, random for all others."""
    return F.xxhash64(F.col(doc_id).cast("long"), F.col(text).cast("string"))


def sized(docs: DataFrame) -> DataFrame:
    """``(doc_id, source, key, size)`` for every row of ``docs``; ``size`` counts words between ASCII white space."""
    return docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), _key().alias("key"), _size(F.col("text").cast("string")).alias("size")
    )


def source_targets(sizes: DataFrame) -> DataFrame:
    """``(source, source_size, target)`` for ``sizes (source, source_size)``, one row per source.

    Sources in code point order, null last, weigh :data:`WEIGHTS` in turn and share all words. No
    target passes :data:`MOST_REPEATS` times its source's size; what is over goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weights = F.array(*(F.lit(w) for w in WEIGHTS))
    weighed = sizes.withColumn(
        "weight", F.element_at(weights, ((F.row_number().over(order) - 1) % len(WEIGHTS) + 1).cast("int"))
    ).withColumn("most", MOST_REPEATS * F.col("source_size"))
    # Sources reach their limit in the order of limit per weight. Words per weight, if all before are at their limit:
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    all_rows = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0))
    rated = weighed.withColumn("per_weight", left / F.sum("weight").over(after))
    # From the first source that stays within its limit on, the rate only falls: the largest is that source's, also on ties.
    level = F.max(F.when(F.col("per_weight") * F.col("weight") <= F.col("most"), F.col("per_weight")))
    return rated.withColumn("level", level.over(all_rows)).select(
        "source", "source_size", F.least(F.col("most").cast("double"), F.col("level") * F.col("weight")).alias("target")
    )


def source_cuts(spark: SparkSession, documents: DataFrame) -> DataFrame:
    """One row per source of ``documents`` (see :func:`sized`): its target and where its last pass ends.

    ``passes`` counts whole passes over the source. In the last one, documents with a key below
    ``cut_key`` are taken whole, and those at it give ``cut_words`` of their ``cut_size`` words.
    """
    ranged = documents.withColumn("range", F.shiftright("key", 64 - RANGE_BITS))
    ranges = stored(spark, ranged.groupBy("source", "range").agg(F.sum("size").alias("words")), "range-sizes")
    targets = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")))
    budget = F.round("target").cast("long")
    targets = stored(
        spark,
        targets.withColumn(
            "passes", F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long")
        ).withColumn("rest", budget - F.col("passes") * F.col("source_size")),
        "source-targets",
    )
    in_ranges = Window.partitionBy("source").orderBy("range")
    wanted = targets.select(F.col("source").alias("_source"), "rest")
    cut_ranges = (
        ranges.withColumn("before", F.sum("words").over(in_ranges) - F.col("words"))
        .join(wanted, is_row("source", "_source"))
        .where("before <= rest and rest < before + words")
        .select("_source", F.col("range").alias("_range"), F.col("rest") - F.col("before"))
        .toDF("_source", "_range", "range_rest")
    )
    cut_ranges = stored(spark, cut_ranges, "cut-ranges")
    by_key = (
        ranged.join(cut_ranges, is_row("source", "_source") & (F.col("range") == F.col("_range")))
        .groupBy("source", "key", "range_rest")
        .agg(F.sum("size").alias("cut_size"))
    )
    in_range = Window.partitionBy("source").orderBy("key")
    cuts = (
        by_key.withColumn("before", F.sum("cut_size").over(in_range) - F.col("cut_size"))
        .where("before <= range_rest and range_rest < before + cut_size")
        .select(F.col("source").alias("_source"), F.col("key").alias("cut_key"), "cut_size", (F.col("range_rest") - F.col("before")).alias("cut_words"))
    )
    return stored(spark, targets.join(cuts, is_row("source", "_source"), "left").drop("_source", "rest"), "source-cuts")


def _last_pass(size: Column) -> Column:
    """Words that the last pass takes of a document."""
    share = F.floor(size * F.col("cut_words") / F.col("cut_size"))
    return F.when(F.col("key") < F.col("cut_key"), size).when(F.col("key") == F.col("cut_key"), share).otherwise(0).cast("long")


def mix(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken)`` for every row of ``docs (doc_id, text, source)``.

    ``taken`` counts the words that the mix takes of the document, repeats included; over a source they
    add up to its rounded target. Null and blank texts have size 0 and give nothing. A null source is
    a source of its own. Rows that repeat id and text are taken alike. An empty table gives no rows.
    """
    documents = stored(spark, sized(docs), "document-sizes")
    cuts = source_cuts(spark, documents).withColumnRenamed("source", "_source")
    taken = F.col("passes") * F.col("size") + _last_pass(F.col("size"))
    return documents.join(cuts, is_row("source", "_source")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken")
    )


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, the one at a source's cut shortened.

    Documents without words are left out. ``n_chars``, where there is such a column, follows the text.
    """
    cuts = source_cuts(spark, stored(spark, sized(docs), "document-sizes"))
    # A document's own columns stay together in one, so that none of their names can clash.
    whole = docs.select(F.struct("*").alias("doc"))
    facts = cuts.select(F.struct("passes", "cut_key", "cut_size", "cut_words").alias("cut"), "source")
    text = F.col("doc.text").cast("string")
    key = _key("doc.doc_id", "doc.text")
    pieces = F.regexp_extract_all(text, F.lit(f"[{SPACE_CLASS}]*[^{SPACE_CLASS}]+"), F.lit(0))
    words = F.floor(F.size(pieces) * F.col("cut.cut_words") / F.col("cut.cut_size")).cast("int")
    shortened = F.array_join(F.slice(pieces, 1, words), "")
    last = F.when(key < F.col("cut.cut_key"), text).when(key == F.col("cut.cut_key"), shortened)
    copies = F.concat(F.array_repeat(text, F.col("cut.passes").cast("int")), F.array(last))
    mixed = whole.join(facts, is_row("doc.source", "source")).withColumn("copy", F.explode(copies))
    new = {"text": F.col("copy"), "n_chars": F.length("copy")}
    columns = [
        (new[field.name].cast(field.dataType) if field.name in new else F.col("doc").getField(field.name)).alias(field.name)
        for field in docs.schema.fields
    ]
    return mixed.where(F.col("copy").rlike(f"[^{SPACE_CLASS}]")).select(columns)


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document goes into the mix of all sources."""
    return mix(spark, read_documents(spark, tables_dir))
