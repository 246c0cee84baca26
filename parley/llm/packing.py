"""Token ids of whole documents, packed into rows of one length.

Tasks tokenise their documents, split those longer than a row without losing a token, and pack the
pieces by best fit, longest first: a segment tree over free capacities finds the fullest row that
still has room. Packing happens where the texts are read, so nothing is shuffled.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parley.llm.text_batches import read_documents, row_runs

ROW_TOKENS = 4096
# Tokens that a task holds before it packs them; fewer only at the end of a task.
GROUP_TOKENS = 1 << 24
_RUN_BYTES = 8 << 20

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space after other white space: the two may share a token, so such texts are not cut at spaces.
_WIDE_SPACE = r"[\s\x0b\x{85}\p{Z}] "

PACKED_SCHEMA = (
    "pack_id long, input_ids binary, n_tokens int, cu_seqlens array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


def read_ranks(path: str) -> bytes:
    """The contents of a ``.tiktoken`` rank file."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def _ragged(parts: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    flat = np.fromiter((i for part in parts for i in part), dtype=np.uint32, count=int(lengths.sum()))
    return flat, lengths


def encode(encoding: tiktoken.Encoding, texts: pa.Array) -> list[np.ndarray]:
    """The token ids of each text. Null and empty texts have none.

    Tokens do not cross a space that follows a visible character. Texts are cut there, and each
    distinct piece of the batch is tokenised once.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    wide = pc.match_substring_regex(texts, _WIDE_SPACE).to_numpy(zero_copy_only=False)
    out: list[np.ndarray] = [np.zeros(0, np.uint32)] * len(texts)
    for place in np.flatnonzero(wide):
        out[place] = np.array(encoding.encode_ordinary(texts[int(place)].as_py()), dtype=np.uint32)
    plain = np.flatnonzero(~wide)
    if not len(plain):
        return out
    pieces = pc.split_pattern(texts.take(pa.array(plain)), " ")
    bounds = pieces.offsets.to_numpy()
    values = pieces.flatten()
    first = np.zeros(len(values), dtype=bool)
    first[bounds[:-1]] = True
    spaced = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), values, pa.scalar(" ", pa.large_string()))
    coded = pc.replace_with_mask(spaced, pa.array(first), values.filter(pa.array(first))).dictionary_encode()
    flat, lengths = _ragged([encoding.encode_ordinary(piece) for piece in coded.dictionary.to_pylist()])
    index = coded.indices.to_numpy()
    begins = (np.cumsum(lengths) - lengths)[index]
    ends = np.cumsum(lengths[index])
    places = np.arange(ends[-1]) + np.repeat(begins - (ends - lengths[index]), lengths[index])
    ids, ends = flat[places], np.concatenate([[0], ends])
    for place, start, stop in zip(plain, ends[bounds[:-1]], ends[bounds[1:]], strict=True):
        out[place] = ids[start:stop]
    return out


class FreeRows:
    """Open rows by free capacity, with a segment tree to find the fullest one that has room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def put(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._count(free, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """Remove and return ``(row, free)`` with the least free capacity of ``needed`` or more."""
        node = needed + self.leaves
        if not self.open[node]:
            while node > 1 and (node & 1 or not self.open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.leaves
        self._count(free, -1)
        return self.rows[free].pop(), free

    def _count(self, free: int, step: int) -> None:
        node = free + self.leaves
        while node:
            self.open[node] += step
            node >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Rows of piece numbers: longest piece first, each into the fullest row that has room for it."""
    rows: list[list[int]] = []
    free_rows = FreeRows(capacity)
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free_rows.take(lengths[piece])
        if found is None:
            found = len(rows), capacity
            rows.append([])
        row, free = found
        rows[row].append(piece)
        if free > lengths[piece]:
            free_rows.put(row, free - lengths[piece])
    return rows


def _packed_rows(pieces: list[tuple], first_id: int, row_tokens: int, end_id: int, kind: str) -> pa.RecordBatch:
    """Pack ``(doc_id, offset, ids)`` pieces into full-length rows, padded with ``end_id``."""
    rows = best_fit([len(ids) for _, _, ids in pieces], row_tokens)
    matrix = np.full((len(rows), row_tokens), end_id, dtype=kind)
    sums, resets, doc_ids, offsets = [], [], [], []
    for line, members in zip(matrix, rows, strict=True):
        ends = [0]
        for member in members:
            ids = pieces[member][2]
            line[ends[-1] : ends[-1] + len(ids)] = ids
            ends.append(ends[-1] + len(ids))
        sums.append(ends)
        resets.append(ends if ends[-1] < row_tokens else ends[:-1])
        doc_ids.append([pieces[member][0] for member in members])
        offsets.append([pieces[member][1] for member in members])
    return pa.RecordBatch.from_arrays(
        [
            pa.array(range(first_id, first_id + len(rows)), pa.int64()),
            pa.array([line.tobytes() for line in matrix], pa.binary()),
            pa.array([ends[-1] for ends in sums], pa.int32()),
            pa.array(sums, pa.list_(pa.int32())),
            pa.array(resets, pa.list_(pa.int32())),
            pa.array(doc_ids, pa.list_(pa.int64())),
            pa.array(offsets, pa.list_(pa.int64())),
        ],
        names=["pack_id", "input_ids", "n_tokens", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"],
    )


def pack(spark: SparkSession, docs: DataFrame, ranks: bytes, end_id: int, row_tokens: int = ROW_TOKENS) -> DataFrame:
    """Rows of exactly ``row_tokens`` token ids that hold all texts of ``docs (doc_id, text)``.

    * ``input_ids``: little-endian ids, two bytes each if all fit and else four, padded with ``end_id``
    * ``n_tokens``: ids before the padding
    * ``cu_seqlens``: cumulative segment lengths, from 0 to ``n_tokens``
    * ``position_resets``: places where positions start again from 0, the padding's start included
    * ``doc_ids``, ``doc_offsets``: each segment's document, and where in the document's ids it begins

    Every document ends with ``end_id``. Null and empty texts leave no segment. A null ``doc_id`` stays
    null; repeated rows are packed each time; an empty table gives no rows; other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(ranks)
    kind = "<u2" if max(end_id, ranks.count(b"\n")) < 1 << 16 else "<u4"

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(shared.value)
        next_id = TaskContext.get().partitionId() << 32
        pieces, held = [], 0
        for run in row_runs(rows, "text", _RUN_BYTES):
            for doc_id, ids in zip(run.column("doc_id").to_pylist(), encode(encoding, run.column("text")), strict=True):
                if len(ids):
                    ids = np.append(ids, np.uint32(end_id)).astype(kind)
                    pieces += [(doc_id, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                    held += len(ids)
            if held >= GROUP_TOKENS:
                packed = _packed_rows(pieces, next_id, row_tokens, end_id, kind)
                next_id += packed.num_rows
                pieces, held = [], 0
                yield packed
        if pieces:
            yield _packed_rows(pieces, next_id, row_tokens, end_id, kind)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(batches, PACKED_SCHEMA)


def pack_with(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack with the 50k byte-level vocabulary in ``tokenizer_dir`` (default: the folder in ``TOKENIZER_DIR``)."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return pack(spark, docs, ranks, end_id=50256)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return pack_with(spark, read_documents(spark, tables_dir))
