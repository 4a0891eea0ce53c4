"""Offset-preserving encoding against the SentencePiece library, on made-up texts."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2 as formats

from tarmac.llm.piece_spans import PieceEncoder, encode_pieces

#: Made-up fragments: spaces of all kinds, characters that normalisation changes, joins or drops, and control strings.
FRAGMENTS = [*"  ab▁　\tﬁ㍿①がが¨ﷺé\n\0𝔘😀x.１ ̈", "hello ", "the quick ", "<s>", "<0x41>", "12,5"]


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def with_rules(model: bytes, one_space: bool, spell_bytes: bool) -> bytes:
    """The same pieces behind a character map with many rules."""
    rules = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    proto = formats.ModelProto.FromString(model)
    proto.normalizer_spec.precompiled_charsmap = formats.ModelProto.FromString(rules).normalizer_spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = one_space
    if not spell_bytes:
        proto.trainer_spec.byte_fallback = False
        for piece in proto.pieces:
            if piece.type == formats.ModelProto.SentencePiece.BYTE:
                piece.type = formats.ModelProto.SentencePiece.CONTROL
    return proto.SerializeToString()


@pytest.mark.parametrize("one_space, spell_bytes", [(False, True), (True, True), (True, False)])
def test_ids_and_source_spans_match_the_library(model, one_space, spell_bytes):
    changed = with_rules(model, one_space, spell_bytes)
    encoder, library = PieceEncoder(changed), sentencepiece.SentencePieceProcessor(model_proto=changed)
    assert encoder.rules["ﬁ"] == "fi"
    chance = random.Random(5)
    for _ in range(1500):
        text = "".join(chance.choices(FRAGMENTS, k=chance.randint(0, 20)))
        ids, bounds = encoder(text)
        expected = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [p.id for p in expected], text
        assert list(zip(bounds[:-1].tolist(), bounds[1:].tolist())) == [(p.begin, p.end) for p in expected], text


def test_documents_round_trip_and_pieces_cover_their_bytes(spark, model):
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = [None, "", " ", "hello world", "hello world", "naïve 😀\n\n  Ünïcode\t<s> </s>", "ab" * 60_000, "long text, " * 20_000]
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id bigint, text string, ids array<int>")
    found = {r.doc_id: r for r in encode_pieces(docs, model).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        assert found[i].ids == library.encode(text) and found[i].decoded == text
        assert found[i].bounds[0] == 0 and found[i].bounds[-1] == len(text.encode()) and found[i].bounds == sorted(found[i].bounds)
    assert encode_pieces(docs.limit(0), model).collect() == []
