"""Helpers for operators that read whole texts in Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.session import scratch_path

# White space between words, as a character class for Java's and Python's patterns.
SPACE_CLASS = r"\x20\x09-\x0D"


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts back to back, and the offsets at which each one begins.

    A null text has no bytes. The last offset is the number of bytes.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(offsets) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_runs(batches: Iterable[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows whose texts hold about ``max_bytes`` bytes.

    A longer text makes a run of its own, so memory follows the longest single text.
    """
    for batch in batches:
        _, offsets = utf8_buffer(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def stored(spark: SparkSession, frame: DataFrame, label: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    This cuts the lineage, lets several later steps read the rows without computing them again,
    and gives Spark the real size, from which it decides whether a join may broadcast them.
    """
    path = scratch_path(spark, label)
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def is_row(left: str, right: str):
    """Equality of two columns that also matches NULL with NULL."""
    return F.col(left).eqNullSafe(F.col(right))


def without_ids(spark: SparkSession, docs: DataFrame, removed: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not in ``removed``; rows without an id stay.

    The removed ids are stored first: Spark then knows their size and moves the texts only if the
    ids are too many to send to every executor.
    """
    ids = stored(spark, removed.select(F.col("doc_id").alias("_removed_id")).distinct(), "removed-documents")
    return docs.join(ids, F.col("doc_id") == F.col("_removed_id"), "left_anti")
