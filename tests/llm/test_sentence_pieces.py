"""Test the shared-prefix encoder and the decoder against the sentencepiece library."""

from __future__ import annotations

import random
import struct

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor

from tallyard.llm import queries
from tallyard.llm.piece_model import PieceModel
from tallyard.llm.sentence_pieces import PieceCodec, decode_pieces, encode_pieces
from tallyard.llm.tokenizer import TokenizerFile
from tests.comparing import rows
from tests.llm.corpus import empty_at_runtime, collect_annotations, tricky_texts


def make_unigram_model(*pieces: str) -> TokenizerFile:
    """Build a minimal model protobuf from <unk> and the given pieces, with arbitrary scores."""
    random_score = random.Random(0).uniform

    def encode_entry(piece: bytes, piece_type: int) -> bytes:
        body = b"\n%c%s\x15%s\x18%c" % (
            len(piece),
            piece,
            struct.pack("<f", random_score(-9, -1)),
            piece_type,
        )
        return b"\n%c%s" % (len(body), body)

    entries = [
        encode_entry(b"<unk>", 2),
        *(encode_entry(piece.encode(), 1) for piece in pieces),
    ]
    return TokenizerFile("by_hand.model", b"".join(entries))


UNIGRAM_MODEL = make_unigram_model(
    *"▁ t h e i n g a s ' ▁t ▁th he the ▁the in ing ng ei ga 's ▁a é1".split()
)


@pytest.fixture(scope="module", params=["bpe", "unigram"])
def codec_and_library(
    request, piece_model
) -> tuple[PieceCodec, SentencePieceProcessor]:
    model_file = piece_model if request.param == "bpe" else UNIGRAM_MODEL
    return PieceCodec(model_file), SentencePieceProcessor(
        model_proto=model_file.content
    )


@settings(max_examples=300, deadline=None, database=None)
@given(texts=strategies.lists(tricky_texts, min_size=1, max_size=6))
def test_encode_and_decode_match_sentencepiece(codec_and_library, texts):
    codec, reference = codec_and_library
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == [
        reference.decode(token_ids) for token_ids in ids.to_pylist()
    ]


def test_shared_prefix_is_searched_once(monkeypatch):
    visited_prefixes = []
    original_advance = PieceModel._advance_unigram

    def advance_spy(model, word, end, states):
        visited_prefixes.append(word[:end])
        return original_advance(model, word, end, states)

    monkeypatch.setattr(PieceModel, "_advance_unigram", advance_spy)
    list(PieceModel(UNIGRAM_MODEL.content).encode_sorted(["▁the", "▁thin", "▁thing"]))
    assert visited_prefixes == ["▁", "▁t", "▁th", "▁the", "▁thi", "▁thin", "▁thing"]


def test_rejects_model_with_pieces_crossing_word_boundaries():
    with pytest.raises(ValueError, match="across"):
        PieceModel(make_unigram_model("a", "▁", "a▁a").content)


def test_edge_case_rows_round_trip(odd_docs, piece_model):
    verified_df = encode_pieces(odd_docs, piece_model, verify=True)
    reference = SentencePieceProcessor(model_proto=piece_model.content)
    for _, text, ids, round_trips in collect_annotations(
        verified_df, "ids", "round_trips"
    ):
        assert round_trips and ids == reference.encode(text or "")
    encoded_df = encode_pieces(odd_docs, piece_model).selectExpr(
        "ids", "nvl(text, '') AS before"
    )
    assert decode_pieces(encoded_df, piece_model).filter("text != before").isEmpty()
    assert encode_pieces(empty_at_runtime(odd_docs), piece_model).collect() == []


def test_decodes_null_control_and_invalid_token_ids(spark, piece_model):
    id_lists = pa.array(
        [None, [], [1, 2], [None], [-1, 10**6], [3 + 0xFF]], pa.list_(pa.int32())
    )
    encoded_df = spark.createDataFrame(pa.table({"n": range(6), "ids": id_lists}))
    decoded_df = decode_pieces(encoded_df, piece_model)
    assert [text.split() for _, text in rows(decoded_df, "n", "text")] == [
        *[[]] * 3,
        ["⁇"],
        ["⁇", "⁇"],
        ["\N{REPLACEMENT CHARACTER}"],
    ]


def test_query_token_ids_match_sentencepiece(
    spark, sample_dir, sample_texts, piece_model
):
    reference = SentencePieceProcessor(model_proto=piece_model.content)
    actual = rows(
        queries.sentence_pieces(spark, sample_dir), "doc_id", "ids", "round_trips"
    )
    assert actual == [
        (doc_id, reference.encode(text), True)
        for doc_id, text in sorted(sample_texts.items())
    ]
