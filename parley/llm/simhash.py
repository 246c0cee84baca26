"""Near-duplicate documents by SimHash fingerprints, joined on one-wildcard segment variants.

A document's fingerprint has a bit set where more than half of its word shingles' 64-bit hashes
have it. Two documents are linked when their fingerprints differ in at most ``max_distance``
bits. To find such pairs without comparing all of them, the 64 bits are cut into so few segments
that one of them differs by at most one bit. Each segment is indexed as it is and with each of
its bits taken out in turn, and equal index entries are joined and verified.

Documents are first grouped by fingerprint, so thousands of copies take part as one. A fingerprint
has at most a few thousand others within two bits, which bounds the links of any one of them.

Every join names the merge join: all sides grow with the documents, and the index is many times as
large as the stored fingerprints from which Spark would judge whether to broadcast it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.components import connected_components
from parley.llm.text_batches import read_documents, stored, without_ids

HASH_SEED = 42
BITS = 64


def text_fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 if it has no words.

    Words lie between ASCII white space, with A-Z in lower case. Repeated shingles count each
    time; a text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)), strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype="<u8", count=len(words) - width + 1
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 1 << 16):
        block = hashes[start : start + (1 << 16)].view(np.uint8)
        ones += np.unpackbits(block, bitorder="little").reshape(-1, BITS).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row of ``docs (doc_id, text)``."""

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            found = [text_fingerprint(text.as_py(), shingle_words) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        batches, "doc_id long, fingerprint long"
    )


def _segment_variants(max_distance: int) -> tuple[list[int], list[int], list[int]]:
    """Per index slot: the bits compared, the bit taken out (0: none), and the segment's bits before it."""
    count = max_distance // 2 + 1
    edges = [BITS * i // count for i in range(count + 1)]
    kept, wild, segment = [], [], []
    for number, (start, stop) in enumerate(zip(edges, edges[1:], strict=False)):
        whole = sum(1 << bit for bit in range(start, stop))
        for removed in [0, *(1 << bit for bit in range(start, stop))] if max_distance else [0]:
            kept.append(whole & ~removed)
            wild.append(removed)
            segment.append(number)
    return kept, wild, segment


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_pairs(prints: DataFrame, max_distance: int = 2) -> DataFrame:
    """``(left_print, right_print)``: pairs of distinct fingerprints within ``max_distance`` bits, each once.

    ``prints`` has one row per fingerprint.
    """
    kept, wild, segment = _segment_variants(max_distance)

    def at(values: list[int]) -> Column:
        return F.element_at(F.array(*(F.lit(_signed(value)) for value in values)), F.col("slot") + 1)

    variants = prints.select(
        F.col("fingerprint").alias("print"), F.explode(F.sequence(F.lit(0), F.lit(len(kept) - 1))).alias("slot")
    ).select(
        "print",
        "slot",
        F.col("print").bitwiseAND(at(kept)).alias("rest"),
        at(wild).alias("wild"),
        F.col("print").bitwiseAND(at(wild)).alias("taken"),
    )
    # A pair that differs in the bit taken out has it 0 on one side and 1 on the other.
    left = variants.where("wild = 0 or taken = 0").select("slot", "rest", "wild", F.col("print").alias("left_print"))
    right = variants.where("wild = 0 or taken <> 0").select("slot", "rest", F.col("print").alias("right_print"))
    differing = F.col("left_print").bitwiseXOR(F.col("right_print"))
    # A pair may meet in several segments; it counts in the first one that differs by one bit at most.
    masks = [sum(k for k, w, s in zip(kept, wild, segment, strict=True) if s == n and w == 0) for n in range(segment[-1] + 1)]
    first = F.lit(True)
    for n, mask in enumerate(masks[:-1]):
        later = at(segment) > n
        first = first & (~later | (F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)))) > 1))
    return (
        left.join(right.hint("merge"), ["slot", "rest"])
        .where((F.bit_count(differing) <= max_distance) & ((F.col("wild") != 0) | (F.col("left_print") < F.col("right_print"))))
        .where(first)
        .select("left_print", "right_print")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the document's own included.
    Null, empty and blank texts have fingerprint 0 and link like any other. A null ``doc_id`` keeps
    its row and never names a component. Repeated rows stay; an empty table gives no rows; columns
    besides these two are ignored.
    """
    prints = stored(spark, fingerprints(docs, shingle_words), "fingerprints")
    classes = stored(spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-classes")
    named = classes.where("first_id is not null")
    pairs = close_pairs(named, max_distance)
    low = named.select(F.col("fingerprint").alias("left_print"), F.col("first_id").alias("low"))
    high = named.select(F.col("fingerprint").alias("right_print"), F.col("first_id").alias("high"))
    links = pairs.join(low.hint("merge"), "left_print").join(high.hint("merge"), "right_print").select("low", "high")
    components = connected_components(spark, links)
    labelled = classes.join(components.hint("merge"), F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("print"), F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(labelled.hint("merge"), F.col("fingerprint") == F.col("print")).select("doc_id", "fingerprint", "component_id")


def one_of_each_group(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the smallest ``doc_id`` stays.

    Rows that share a ``doc_id`` are one document and stay or go together; rows without one stay.
    """
    groups = near_duplicates(spark, docs, shingle_words, max_distance)
    return without_ids(spark, docs, groups.where("doc_id > component_id"))


def document_fingerprint_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint (16 hex digits) and near-duplicate group: three-word shingles, two bits."""
    groups = near_duplicates(spark, read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
