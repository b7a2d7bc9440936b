"""Tests for cutting-stock planning and lossless sequence packing."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from tallyard.llm import queries
from tallyard.llm.cutting_stock import (
    plan_layout_with_splits,
    plan_cuts,
    size_classes,
    solve_relaxation,
)
from tallyard.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_documents,
    pack_pieces,
)
from tallyard.operators import numbering
from tests.llm.corpus import EDGE_CASE_ROWS, empty_at_runtime, generate_text


def encode_to_bytes(tokenizer, text: str | None) -> bytes:
    return np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    ).tobytes()


def compute_fill_ratio(packed_chunks: list, capacity: int) -> float:
    """Assert that the layout is valid and return the fraction of non-padding tokens."""
    end_offsets = defaultdict(int)
    for chunk in sorted(packed_chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == end_offsets[chunk.sequence_id]
        end_offsets[chunk.sequence_id] += chunk.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return sum(end_offsets.values()) / len(end_offsets) / capacity


def test_column_generation_uses_fewer_bins_than_greedy_packing():
    # First-fit decreasing needs 11,000 bins for this input.
    sizes = np.array([23, 26, 27, 51])
    demand = np.array([12_000, 6000, 6000, 6000])
    assert solve_relaxation(sizes, demand, 100)[1].sum() == pytest.approx(9000)
    assert plan_cuts(sizes, demand, 100).copies.sum() == 9000


@settings(deadline=None, database=None)
@given(
    strategies.dictionaries(
        strategies.integers(1, 64), strategies.integers(1, 10**11), min_size=1
    )
)
def test_plan_meets_demand_within_capacity(histogram):
    sizes, demand = size_classes(*np.array(sorted(histogram.items())).T, most=12)
    assert sizes[-1] == max(histogram) and demand.sum() == sum(histogram.values())
    plan = plan_cuts(sizes, demand, 64)
    assert (plan.copies @ plan.patterns == demand).all() and (
        plan.patterns @ sizes <= 64
    ).all()
    assert (
        plan.copies.sum()
        <= solve_relaxation(sizes, demand, 64)[1].sum() + len(sizes) + 1
    )


def test_edge_case_rows_round_trip_through_packed_sequences(odd_docs, word_tokenizer):
    packed_df = pack_pieces(
        chunk_documents(odd_docs, word_tokenizer, end_id=1, capacity=64), 64
    )
    actual = Counter()
    for sequence in assemble_sequences(packed_df, pad_id=7, capacity=64).collect():
        ids = np.frombuffer(sequence.ids, "<u4")
        assert ids[sequence.n_tokens :].tolist() == [7] * (64 - sequence.n_tokens)
        for offset, length, doc_id, start in sequence.pieces:
            actual[doc_id, start, ids[offset : offset + length].tobytes()] += 1

    tokenizer = word_tokenizer.load()
    encoded = [
        (doc_id, encode_to_bytes(tokenizer, text)) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert actual == Counter(
        (n, pos // 4, ids[pos : pos + 256])
        for n, ids in encoded
        for pos in range(0, len(ids), 256)
    )
    assert (
        pack_pieces(
            chunk_documents(empty_at_runtime(odd_docs), word_tokenizer, 1)
        ).collect()
        == []
    )


@settings(deadline=None, database=None)
@given(
    strategies.dictionaries(strategies.integers(1, 64), strategies.integers(1, 10**9))
)
def test_layout_with_splits_fits_all_tokens_within_max_waste(counts):
    histogram = np.array([counts.get(length, 0) for length in range(65)])
    _, layout = plan_layout_with_splits(histogram, max_sizes=64, max_waste=0.02)
    total_tokens = sum(length * count for length, count in counts.items())
    assert layout.plan.copies @ layout.plan.patterns @ layout.sizes == total_tokens
    assert 0.98 * 64 * (layout.plan.copies.sum() - 2) <= total_tokens


@pytest.mark.parametrize("n_ids", [33, 22, 64 + 35])
def test_splits_equal_length_documents_to_reduce_padding(spark, word_tokenizer, n_ids):
    equal_length_docs = [
        (n, " ".join(str((n + pos) % 10) for pos in range(n_ids - 1)))
        for n in range(400)
    ]
    texts = dict([*equal_length_docs, (-1, None), (-2, generate_text(1, 100))])
    docs_df = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    packed_chunks = pack_documents(
        docs_df, word_tokenizer, end_id=1, capacity=64
    ).collect()
    assert compute_fill_ratio(packed_chunks, 64) > 0.97

    reassembled = defaultdict(bytes)
    tokenizer = word_tokenizer.load()
    for chunk in sorted(packed_chunks):
        assert 4 * chunk.start == len(
            reassembled[chunk.doc_id]
        ) and 4 * chunk.length == len(chunk.ids)
        assert chunk.ids_crc32 == zlib.crc32(chunk.ids)
        reassembled[chunk.doc_id] += chunk.ids
    assert reassembled == {
        doc_id: encode_to_bytes(tokenizer, text) for doc_id, text in texts.items()
    }


def test_manifest_handles_edge_case_rows_and_empty_input(odd_docs, word_tokenizer):
    manifest_df = queries.packing_manifest(odd_docs)
    tokenizer = word_tokenizer.load()
    n_bytes = sum(len(encode_to_bytes(tokenizer, text)) for _, text in EDGE_CASE_ROWS)
    assert 4 * sum(chunk.length for chunk in manifest_df.collect()) == n_bytes
    assert {dtype for _, dtype in manifest_df.dtypes} == {"bigint"}
    assert queries.packing_manifest(empty_at_runtime(odd_docs)).collect() == []


def test_packing_skewed_lengths_is_independent_of_partitioning(spark, monkeypatch):
    chunks_df = spark.range(3000).selectExpr(
        "id AS rank", "IF(id % 3 = 0, 20, 1 + id % 50) AS length"
    )
    baseline = pack_pieces(chunks_df, 100).collect()
    assert compute_fill_ratio(baseline, 100) > 0.995
    monkeypatch.setattr(numbering, "ROWS_PER_SLICE", 30)
    assert sorted(pack_pieces(chunks_df.repartition(5), 100).collect()) == sorted(
        baseline
    )


def test_rejects_chunk_longer_than_capacity(spark):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(spark.sql("SELECT 9 AS length"), 8)


def test_query_packs_every_token_exactly_once(
    spark, sample_dir, sample_texts, word_tokenizer
):
    packed_chunks = queries.packed_pieces(spark, sample_dir).collect()
    tokenizer = word_tokenizer.load()
    assert compute_fill_ratio(packed_chunks, 2048) > 0.99
    expected = []
    for doc_id, text in sample_texts.items():
        ids = encode_to_bytes(tokenizer, text)
        for pos in range(0, len(ids), 8192):
            chunk = ids[pos : pos + 8192]
            expected.append(
                (doc_id, pos // 4, len(chunk) // 4, zlib.crc32(chunk), len(ids) // 4)
            )
    assert sorted(chunk[:5] for chunk in packed_chunks) == sorted(expected)
