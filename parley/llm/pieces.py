"""SentencePiece ids of whole texts, with the bytes of the text that each id stands for.

Texts are normalised here: at each place the longest sequence that the model's character map lists is
replaced, and every byte written remembers the bytes it came from. The model then splits the normalised
words, each distinct one once, and the lengths of its pieces lead back to places in the original text.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from parley.llm.text_batches import read_documents, row_runs

# What the model writes for a space.
SPACE_MARK = "▁"
# Words with the spaces before them.
_WORD = re.compile(f"{SPACE_MARK}+[^{SPACE_MARK}]*|[^{SPACE_MARK}]+")
_MARK = np.frombuffer(SPACE_MARK.encode(), np.uint8)
_RUN_BYTES = 2 << 20

ENCODED_SCHEMA = "doc_id long, ids binary, starts array<int>, ends array<int>, decoded string"


class Normaliser:
    """The model's rules for characters and white space, applied with a record of where each byte came from."""

    def __init__(self, character_map: dict[str, str], dummy_prefix: bool, remove_extra_spaces: bool):
        self.character_map = character_map
        self.longest = max(map(len, character_map), default=0)
        firsts = "".join(re.escape(c) for c in sorted({key[0] for key in character_map}))
        self.mapped = re.compile(f"[{firsts}]") if firsts else None
        self.dummy_prefix = dummy_prefix
        self.remove_extra_spaces = remove_extra_spaces

    def _replaced(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The text's bytes after the character map, and where the source of each byte starts and ends."""
        parts, at, source = [], 0, 0

        def add(written: str, taken: str, whole: bool) -> None:
            nonlocal source
            data, length = np.frombuffer(written.encode(), np.uint8), len(taken.encode())
            starts = np.full(len(data), source) if whole else np.arange(source, source + length)
            parts.append((data, starts, np.full(len(data), source + length) if whole else starts + 1))
            source += length

        while self.mapped and (found := self.mapped.search(text, at)):
            place = found.start()
            sizes = range(min(self.longest, len(text) - place), 0, -1)
            size = next((size for size in sizes if text[place : place + size] in self.character_map), 0)
            add(text[at : place + (not size)], text[at : place + (not size)], whole=False)
            if size:
                add(self.character_map[text[place : place + size]], text[place : place + size], whole=True)
            at = place + max(size, 1)
        add(text[at:], text[at:], whole=False)
        data, starts, ends = zip(*parts, strict=True)
        return np.concatenate(data), np.concatenate(starts), np.concatenate(ends)

    def __call__(self, text: str) -> tuple[str, np.ndarray, np.ndarray]:
        """The normalised text, and for each of its bytes the start and end of its source."""
        data, starts, ends = self._replaced(text)
        if self.remove_extra_spaces:
            kept = (data != 32) | np.concatenate([[False], data[:-1] != 32])[: len(data)]
            data, starts, ends = data[kept], starts[kept], ends[kept]
        if not len(data):
            return "", starts, ends
        space = data == 32
        width = np.where(space, len(_MARK), 1)
        written = np.repeat(data, width)
        written[np.repeat(space, width)] = np.tile(_MARK, int(space.sum()))
        starts, ends = np.repeat(starts, width), np.repeat(ends, width)
        normalised = written.tobytes().decode()
        if self.remove_extra_spaces:
            normalised = normalised.rstrip(SPACE_MARK)
        if self.dummy_prefix and normalised:
            normalised = SPACE_MARK + normalised
            starts, ends = np.concatenate([[0] * len(_MARK), starts]), np.concatenate([[0] * len(_MARK), ends])
        return normalised, starts, ends


@dataclass
class Model:
    """A byte-pair model with byte fallback."""

    normalise: Normaliser
    splitter: sentencepiece.SentencePieceProcessor
    processor: sentencepiece.SentencePieceProcessor
    piece_bytes: np.ndarray
    by_word: bool


@functools.lru_cache(maxsize=2)
def load_model(model: bytes) -> Model:
    """The model in the contents of a ``.model`` file.

    Raises ``ValueError`` for models whose pieces don't tell how much text they stand for.
    """
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec, trainer = proto.normalizer_spec, proto.trainer_spec
    kinds = proto.SentencePiece
    marked = any(piece.type == kinds.USER_DEFINED for piece in proto.pieces)
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or marked or not spec.escape_whitespaces:
        raise ValueError("only byte-pair models with byte fallback, leading spaces and no user-defined pieces are supported")
    characters = sentencepiece.SentencePieceNormalizer(model_proto=model).decompile() if spec.precompiled_charsmap else []
    normalise = Normaliser(dict(characters), spec.add_dummy_prefix, spec.remove_extra_whitespaces)
    lengths = np.array([1 if piece.type == kinds.BYTE else len(piece.piece.encode()) for piece in proto.pieces])
    by_word = not any(SPACE_MARK in piece.piece.lstrip(SPACE_MARK) for piece in proto.pieces)
    # The same pieces for text that is normalised already.
    spec.precompiled_charsmap = b""
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    splitter = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
    return Model(normalise, splitter, sentencepiece.SentencePieceProcessor(model_proto=model), lengths, by_word)


def encode(model: Model, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids of each text with begin and end ids, and the start and end byte of each id in the text.

    Bytes that normalisation left alone stand for themselves, replaced ones for the whole sequence they
    replace. The begin and end ids and a space that the model adds stand for no bytes.
    """
    normalised = [model.normalise(text) for text in texts]
    # No piece reaches over the start of a word, so that words can be split on their own.
    words = [_WORD.findall(text) if model.by_word else [text] * bool(text) for text, *_ in normalised]
    numbers: dict[str, int] = {}
    coded = [np.array([numbers.setdefault(word, len(numbers)) for word in own], dtype=np.int64) for own in words]
    pieces = model.splitter.encode(list(numbers), num_threads=1)
    lengths = np.array([len(ids) for ids in pieces], dtype=np.int64)
    flat = np.array([i for ids in pieces for i in ids], dtype=np.int64)
    begins = np.cumsum(lengths) - lengths
    out = []
    for text, own, (_, starts, ends) in zip(texts, coded, normalised, strict=True):
        size = lengths[own]
        ids = flat[np.arange(size.sum()) + np.repeat(begins[own] - (np.cumsum(size) - size), size)]
        last = np.cumsum(model.piece_bytes[ids]) - 1
        first = last + 1 - model.piece_bytes[ids]
        n_bytes = len(text.encode())
        out.append((
            np.concatenate([[model.processor.bos_id()], ids, [model.processor.eos_id()]]),
            np.concatenate([[0], starts[first], [n_bytes]]),
            np.concatenate([[0], ends[last], [n_bytes]]),
        ))
    return out


def _lists(parts: list[np.ndarray]) -> pa.ListArray:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(parts), pa.int32()))


def encode_documents(spark: SparkSession, docs: DataFrame, model: bytes) -> DataFrame:
    """The ids of every text of ``docs (doc_id, text)``, their places in the text, and the ids decoded again.

    * ``ids``: little-endian unsigned 32-bit ids, the begin and end ids included
    * ``starts``, ``ends``: for each id, the bytes of the text that it stands for, end exclusive
    * ``decoded``: the text that the model makes of the ids

    Null and empty texts have only the begin and end ids. A null ``doc_id`` stays null, repeated rows are encoded
    each time, an empty table gives no rows, and other columns are ignored.
    """
    shared = spark.sparkContext.broadcast(model)

    def batches(rows: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        loaded = load_model(shared.value)
        for run in row_runs(rows, "text", _RUN_BYTES):
            found = encode(loaded, [text or "" for text in run.column("text").to_pylist()])
            decoded = loaded.processor.decode([ids.tolist() for ids, _, _ in found], num_threads=1)
            columns = [
                run.column("doc_id"), pa.array([ids.astype("<u4").tobytes() for ids, _, _ in found], pa.binary()),
                _lists([starts for _, starts, _ in found]), _lists([ends for _, _, ends in found]), pa.array(decoded, pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(batches, ENCODED_SCHEMA)


def document_pieces(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them.

    The 32k byte-pair model lies in ``tokenizer_dir`` (default: the folder in ``TOKENIZER_DIR``).
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        found = encode_documents(spark, read_documents(spark, tables_dir), file.read())
    return found.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
