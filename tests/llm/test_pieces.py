"""Ids, places and decoded texts against the sentencepiece library, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from parley.llm import pieces

ODD = [
    "", " ", "  two  spaces ", "\n\t", "▁", "a▁b ▁▁ c", "é€😀ﬁ", "é Ａ①x ｶﾞ", "　wide space ​", "a\x00b", "<s> </s> <0x0A>", "語" * 70,
    "x" * 3000, "͸\U000e0001", "tail \r\n",
]


@pytest.fixture(scope="module")
def model() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(2)
    alphabet = [*"abcdefgh  ", "\n", "é", "▁", "ﬁ", "語", "½", "😀", "́"]
    return ODD + ["".join(rng.choices(alphabet, k=rng.randint(1, 200))) for _ in range(200)] + [" ".join(["word"] * 40_000)]


def _variant(model: bytes, rule: str, remove_extra_spaces: bool) -> bytes:
    """The same pieces behind another character map."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    spec = sentencepiece.SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec()
    proto.normalizer_spec.precompiled_charsmap = sentencepiece_model_pb2.NormalizerSpec.FromString(spec).precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = remove_extra_spaces
    return proto.SerializeToString()


@pytest.mark.parametrize("rule", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize("remove_extra_spaces", [False, True])
def test_ids_and_places_match_the_library(model, texts, rule, remove_extra_spaces):
    if rule or remove_extra_spaces:
        model = _variant(model, rule or "identity", remove_extra_spaces)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, (ids, starts, ends) in zip(texts, pieces.encode(pieces.load_model(model), texts), strict=True):
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        data = text.encode()
        assert (starts <= ends).all() and (np.diff(starts) >= 0).all() and ends[-1] == len(data)
        for piece, start, end in zip(library.encode(text, return_type="proto").pieces, starts[1:], ends[1:], strict=False):
            if not piece.piece.startswith("<0x") and rule is None and not remove_extra_spaces:
                assert (piece.begin, piece.end) == (start, end)
        if rule is None and not remove_extra_spaces:
            assert b"".join(data[a:b] for a, b in zip(starts, ends, strict=True)) == data


def test_replaced_characters_keep_their_places(model):
    text = "ﬁ Ａ①"
    ids, starts, ends = pieces.encode(pieces.load_model(_variant(model, "nfkc", False)), [text])[0]
    found = [text.encode()[a:b].decode() for a, b in zip(starts[1:-1], ends[1:-1], strict=True)]
    assert found[0] == "ﬁ" and found[-1] == "①" and len(found) == len(ids) - 2


def test_documents_are_encoded_and_decoded(spark, model, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rows = [(i, text, "ids", "starts") for i, text in enumerate([None, *texts])] + [(None, "x", "", ""), (1, "", "", "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, ids string, starts string").repartition(3)
    found = [(row["doc_id"], np.frombuffer(row["ids"], "<u4").tolist(), row["decoded"]) for row in pieces.encode_documents(spark, frame, model).collect()]
    expected = []
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        expected.append((doc_id, ids, library.decode(ids)))
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert pieces.encode_documents(spark, frame.where("false"), model).count() == 0
