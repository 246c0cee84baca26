"""Long passages that repeat text of an earlier document, found byte for byte.

Every string of ``length`` bytes has an anchor: the place of its smallest hashed 16-byte piece, the same
wherever the string occurs. Neighbouring strings mostly share their anchor, so a text falls into few
segments of one anchor each. Anchors that only one document has are dropped. The other segments are
brought together by anchor, equal ones are indexed once, and their strings of ``length`` bytes are grouped
by a hash and compared. Equal strings are one class; the smallest document of a class keeps its copy, and
all others lose theirs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parley.llm.text_batches import read_documents, stored

LENGTH = 50
_PIECE = 16
_CHUNK_ROWS = 50_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Text whose segments make one batch.
_BATCH_BYTES = 1 << 20
# Beyond the end of every text.
_END = (1 << 31) - 1


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least value of every ``width`` neighbours."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def segments(text: bytes, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text, and for each the first and last start of the neighbouring strings that have it."""
    if len(text) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    data = np.frombuffer(text, dtype=np.uint8)
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    hashed = (words[:-8] * _MULTIPLIER) ^ (words[8:] * np.uint64(0xC2B2AE3D27D4EB4F))
    hashed = (hashed ^ (hashed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    least = _sliding_least(hashed ^ (hashed >> np.uint64(32)), length - _PIECE + 1)
    first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
    return least[first].view(np.int64), first, np.append(first[1:], len(least)) - 1


def _anchor_rows(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        found = [np.unique(segments((text or "").encode())[0]) for text in batch.column("text").to_pylist()]
        ids = np.repeat(batch.column("doc_id").to_numpy(), [len(anchors) for anchors in found])
        anchors = np.concatenate([np.zeros(0, np.int64), *found])
        yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(ids, pa.int64())], names=["anchor", "doc_id"])


def _mark(text: bytes) -> int:
    """Tells apart the texts that share a ``doc_id``; never 0, which stands for any text."""
    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True) or 1


def _segment_rows(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0

    def batch_of(parts: list[tuple]) -> pa.RecordBatch:
        counts = [len(cut) for *_, cut in parts]
        anchors, ids, marks, starts, cuts = zip(*parts, strict=True)
        columns = [
            pa.array(np.concatenate(anchors)), pa.array(np.repeat(np.array(ids, dtype=np.int64), counts)),
            pa.array(np.repeat(np.array(marks, dtype=np.int64), counts)), pa.array(np.concatenate(starts), pa.int32()),
            pa.array([piece for cut in cuts for piece in cut], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["anchor", "doc_id", "mark", "start", "segment"])

    for batch in rows:
        columns = (batch.column(name) for name in ("doc_id", "text", "anchors", "several"))
        for doc_id, text, shared, several in zip(*columns, strict=True):
            data = (text.as_py() or "").encode()
            mark = _mark(data) if several.as_py() else 0
            anchors, first, last = segments(data)
            wanted = np.isin(anchors, shared.values.to_numpy())
            anchors, first, last = anchors[wanted], first[wanted], last[wanted]
            cut = [data[start : stop + LENGTH] for start, stop in zip(first.tolist(), last.tolist(), strict=True)]
            held.append((anchors, doc_id.as_py(), mark, first, cut))
            size += len(data)
            if size >= _BATCH_BYTES:
                yield batch_of(held)
                held, size = [], 0
    if held:
        yield batch_of(held)


def suffix_classes(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """The rank of every suffix of ``data`` by its first ``length`` bytes; equal ones share a rank.

    Ranks by 8 bytes are doubled to 16, 32 and so on, and two overlapping ones make up the rest.
    """
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.lib.stride_tricks.sliding_window_view(padded, 8)[: len(data)].copy().view(">u8").ravel()
    rank, known = np.unique(words.astype(np.uint64), return_inverse=True)[1], 8
    while known < length:
        step = min(known, length - known)
        after = np.concatenate([rank[step:], np.zeros(step, rank.dtype)])
        rank, known = np.unique((rank << 32) | after, return_inverse=True)[1], known + step
    return rank


def _string_groups(data: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order of the strings of :data:`LENGTH` bytes at ``places`` with equal ones side by side, and where each group starts."""
    words = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    offsets = [*range(0, LENGTH - 8, 8), LENGTH - 8]
    code = np.zeros(len(places), dtype=np.uint64)
    for offset in offsets:
        code = (code ^ words[places + offset]) * _MULTIPLIER
        code ^= code >> np.uint64(32)

    def grouped(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(key)
        return order, np.flatnonzero(np.concatenate([[True], key[order][1:] != key[order][:-1]]))

    order, starts = grouped(code)
    # Strings with the same hash are compared with the one before them; should two differ, the exact ranks decide.
    same = np.ones(len(places), dtype=bool)
    same[starts] = False
    later = np.flatnonzero(same)
    left, right = places[order[later]], places[order[later - 1]]
    if all((words[left + offset] == words[right + offset]).all() for offset in offsets):
        return order, starts
    return grouped(suffix_classes(data)[places])


def _copied_windows(cut: pa.Array, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Segments and offsets at which a string of :data:`LENGTH` bytes also occurs in a smaller document."""
    parts = cut.to_pylist()
    sizes = np.array([len(part) for part in parts])
    data = np.frombuffer(b"".join(parts), dtype=np.uint8)
    of_segment = np.repeat(np.arange(len(sizes)), sizes)
    offset = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    whole = np.flatnonzero(offset + LENGTH <= sizes[of_segment])
    order, starts = _string_groups(data, whole)
    own = owner[of_segment[whole[order]]]
    smallest = np.repeat(np.minimum.reduceat(own, starts), np.diff(np.append(starts, len(own))))
    copied = np.sort(whole[order[smallest < own]])
    return of_segment[copied], offset[copied]


def _copies_in(chunk: pa.Table, known: int) -> tuple[pa.RecordBatch, pa.Table]:
    """Copied spans of the rows from ``known`` on, and one row for each segment of the last anchor.

    Rows come by anchor and document, so whatever a row may repeat is in the chunk or was carried into it.
    """
    anchors, ids = chunk["anchor"].to_numpy(), chunk["doc_id"].to_numpy()
    starts = chunk["start"].to_numpy()
    texts = chunk["segment"].combine_chunks()
    texts = texts if isinstance(texts, pa.Array) else texts.chunk(0)
    coded = texts.dictionary_encode()
    # Equal segments have equal anchors, so the first row of a code is its smallest document.
    codes = coded.indices.to_numpy()
    _, first_row, code = np.unique(codes, return_index=True, return_inverse=True)
    lengths = pc.binary_length(texts).to_numpy()
    repeated = ids > ids[first_row][code]
    out = [(ids[repeated], starts[repeated], (starts + lengths)[repeated], np.flatnonzero(repeated))]
    # Only anchors with several distinct segments can have strings in common beyond equal segments.
    anchor_of = anchors[first_row]
    values, inverse, counts = np.unique(anchor_of, return_inverse=True, return_counts=True)
    several = np.flatnonzero(counts[inverse] > 1)
    if len(several):
        segment, offset = _copied_windows(texts.take(pa.array(first_row[several])), ids[first_row][several])
        begins = np.flatnonzero(np.concatenate([[True], (np.diff(segment) != 0) | (np.diff(offset) != 1)])) if len(segment) else []
        ends = np.append(begins[1:], len(segment)) - 1 if len(segment) else []
        spans: dict[int, list[tuple[int, int]]] = {}
        for begin, end in zip(begins, ends, strict=True):
            spans.setdefault(int(several[segment[begin]]), []).append((int(offset[begin]), int(offset[end]) + LENGTH))
        rows = np.flatnonzero(~repeated & np.isin(code, list(spans)))
        made = [(ids[row], starts[row] + begin, starts[row] + end, row) for row in rows for begin, end in spans[int(code[row])]]
        if made:
            out.append(tuple(np.array(column) for column in zip(*made, strict=True)))
    doc_id, start, end, row = (np.concatenate(parts) for parts in zip(*out, strict=True))
    new = row >= known
    found = pa.RecordBatch.from_arrays(
        [
            pa.array(doc_id[new], pa.int64()),
            pa.array(chunk["mark"].to_numpy()[row[new]], pa.int64()),
            pa.array(start[new], pa.int32()),
            pa.array(end[new], pa.int32()),
        ],
        names=["doc_id", "mark", "start", "end"],
    )
    return found, chunk.take(pa.array(np.sort(first_row[anchor_of == anchors[-1]])))


def _copy_rows(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, carried, size = [], 0, 0
    for batch in rows:
        if not batch.num_rows:
            continue
        held.append(pa.Table.from_batches([batch]))
        size += batch.num_rows
        if size >= _CHUNK_ROWS:
            found, rest = _copies_in(pa.concat_tables(held).combine_chunks(), carried)
            yield found
            held, carried, size = [rest], rest.num_rows, 0
    if size:
        yield _copies_in(pa.concat_tables(held).combine_chunks(), carried)[0]


def whole_copies(docs: DataFrame, several: DataFrame) -> DataFrame:
    """``doc_id`` of the documents whose whole text a smaller document has, without the ids in ``several``."""
    prints = docs.where(F.octet_length("text") >= LENGTH).select("doc_id", F.md5("text").alias("print"))
    first = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    return prints.join(first, "print").where("doc_id > first_id").select("doc_id").join(several, "doc_id", "left_anti")


def copied_spans(texts: DataFrame, copies: DataFrame, several: DataFrame) -> DataFrame:
    """``(doc_id, mark, start, end)``: spans of UTF-8 bytes that repeat smaller documents; they may overlap.

    Each string of :data:`LENGTH` bytes that also starts in a document with a smaller ``doc_id`` is covered.
    The documents in ``copies`` are left out: the smaller one that equals them stands for them. Several
    rows have the ids in ``several``; ``mark`` names the text that the span is in, and is 0 for all other ids.
    """
    owners = Window.partitionBy("anchor")
    shared = (
        texts.join(copies, "doc_id", "left_anti")
        .mapInArrow(_anchor_rows, "anchor long, doc_id long")
        .withColumn("least", F.min("doc_id").over(owners))
        .withColumn("most", F.max("doc_id").over(owners))
        .where("least < most")
    )
    by_doc = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    by_doc = by_doc.join(several.withColumn("several", F.lit(True)), "doc_id", "left")
    cut = texts.join(by_doc, "doc_id").mapInArrow(_segment_rows, "anchor long, doc_id long, mark long, start int, segment binary")
    placed = cut.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return placed.mapInArrow(_copy_rows, "doc_id long, mark long, start int, end int")


def kept_bytes(text: bytes, starts: np.ndarray, ends: np.ndarray) -> tuple[bytes, int, int]:
    """What is left of a text without its copied spans, the number of bytes removed, and of gaps."""
    depth = np.zeros(len(text) + 1, dtype=np.int64)
    np.add.at(depth, starts, 1)
    np.add.at(depth, ends, -1)
    removed = np.cumsum(depth)[:-1] > 0
    gaps = int(np.count_nonzero(removed[1:] & ~removed[:-1])) + int(removed[:1].sum())
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), gaps


def without_copies(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``(doc_id, kept, n_bytes, n_removed, n_spans)`` for every row of ``docs (doc_id, text)``.

    ``kept`` holds the UTF-8 bytes that are left. What is removed is judged on the input, not on what is
    left of it. Null texts are empty. A row without a ``doc_id`` loses nothing and takes nothing from others;
    rows that share one are compared with smaller documents only. Empty tables and further columns do no harm.
    """

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            out = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
                data = (text or "").encode()
                marks = {span["mark"] for span in spans or []}
                own = {0, _mark(data)} if marks - {0} else {0}
                places = [(span["start"], span["end"]) for span in spans or [] if span["mark"] in own]
                places = np.array(places, dtype=np.int64).reshape(-1, 2)
                places = np.minimum(places, len(data))
                out.append((len(data), *kept_bytes(data, places[:, 0], places[:, 1])))
            sizes, kept, removed, gaps = zip(*out, strict=True) if out else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(kept, pa.binary()),
                    *(pa.array(values, pa.int64()) for values in (sizes, removed, gaps)),
                ],
                names=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"],
            )

    # Both joins need the texts by document. They are asked for in the same way, so that Spark moves them once.
    # A cast, even one that changes nothing, would make the two differ.
    kinds = dict(docs.dtypes)
    wanted = {"doc_id": "bigint", "text": "string"}
    rows = docs.select(*(F.col(name) if kinds[name] == kind else F.col(name).cast(kind) for name, kind in wanted.items()))
    texts = rows.where("doc_id is not null")
    several = stored(spark, texts.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    copies = stored(spark, whole_copies(texts, several), "whole-copies")
    everything = F.struct(F.lit(0).cast("long").alias("mark"), F.lit(0).alias("start"), F.lit(_END).alias("end"))
    spans = (
        copied_spans(texts, copies, several)
        .select("doc_id", F.struct("mark", "start", "end").alias("span"))
        .unionByName(copies.select("doc_id", everything.alias("span")))
        .groupBy("doc_id")
        .agg(F.collect_list("span").alias("spans"))
    )
    without_id = rows.where("doc_id is null").withColumn("spans", F.lit(None).cast("array<struct<mark:bigint,start:int,end:int>>"))
    return (
        texts.join(spans, "doc_id", "left")
        .unionByName(without_id)
        .mapInArrow(batches, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
    )


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier ones, with a digest of what is left of it."""
    found = without_copies(spark, read_documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
