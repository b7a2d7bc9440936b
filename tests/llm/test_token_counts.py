"""Test per-word encoding and cached token counts against the reference tokenizer libraries."""

from __future__ import annotations

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import lower
from sentencepiece import SentencePieceProcessor

from tallyard.llm import queries, tokenizer
from tallyard.llm.token_counts import count_tokens
from tallyard.llm.tokenizer import TokenizerFile
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    empty_at_runtime,
    collect_annotations,
    generate_text,
    tricky_texts,
)


def reference_token_ids(reference, texts) -> list[list[int]]:
    return [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.fixture(scope="module", params=["bytes", "words", "adds a space"])
def file_and_library(request, byte_tokenizer, word_tokenizer):
    tokenizer_file = word_tokenizer if request.param == "words" else byte_tokenizer
    if request.param == "adds a space":
        config = json.loads(tokenizer_file.content)
        config["pre_tokenizer"]["add_prefix_space"] = True
        tokenizer_file = TokenizerFile("spaced.json", json.dumps(config).encode())
    return tokenizer_file, tokenizer_file.load()


@settings(max_examples=300, deadline=None, database=None)
@given(texts=strategies.lists(tricky_texts, max_size=5))
def test_token_ids_match_reference_tokenizer(file_and_library, texts):
    tokenizer_file, reference = file_and_library
    assert tokenizer_file.encode(
        pa.array(texts, pa.string())
    ).to_pylist() == reference_token_ids(reference, texts)


def test_word_cache_eviction_does_not_change_token_ids(byte_tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizer, "REMEMBERED_WORDS", 30)
    texts = [generate_text(seed % 3, 25) for seed in range(9)]
    actual = [byte_tokenizer.encode(pa.array([text]))[0].as_py() for text in texts]
    assert actual == reference_token_ids(byte_tokenizer.load(), texts)


def test_appends_only_distinct_cache_misses(
    spark, byte_tokenizer, piece_model, tmp_path
):
    def get_counts_and_cache_size(
        texts: list[str], tokenizer_file: TokenizerFile, **options
    ) -> tuple[list[int], int]:
        result_df = count_tokens(
            make_documents_df(spark, enumerate(texts)),
            tokenizer_file,
            str(tmp_path),
            **options,
        )
        counts = [n for _, n in rows(result_df, "doc_id", "n_tokens")]
        return counts, spark.read.parquet(str(tmp_path)).count()

    assert get_counts_and_cache_size(["a b", "a b", "c"], byte_tokenizer) == (
        [2, 2, 1],
        2,
    )
    assert get_counts_and_cache_size(
        ["A B", "d e f"], byte_tokenizer, normalise=lower
    ) == ([2, 3], 3)
    n_pieces = len(
        SentencePieceProcessor(model_proto=piece_model.content).encode("a b")
    )
    assert get_counts_and_cache_size(["a b"], piece_model) == ([n_pieces], 4)


def test_uses_cached_count_without_recomputing(spark, byte_tokenizer, tmp_path):
    cache_entry_sql = "unhex(sha2('a', 256)) AS content_digest, 99L AS n_tokens, ? AS tokenizer_version"
    cache_path = str(tmp_path / "cache")
    cache_df = spark.sql(f"SELECT {cache_entry_sql}", args=[byte_tokenizer.version])
    cache_df.write.parquet(cache_path, partitionBy="tokenizer_version")
    assert rows(
        count_tokens(make_documents_df(spark, [(1, "a")]), byte_tokenizer, cache_path)
    ) == [(1, "a", 99)]


def test_handles_edge_case_rows_and_empty_input(odd_docs, byte_tokenizer, tmp_path):
    assert (
        count_tokens(
            empty_at_runtime(odd_docs), byte_tokenizer, str(tmp_path)
        ).collect()
        == []
    )
    counts_df = count_tokens(odd_docs, byte_tokenizer, str(tmp_path))
    _, texts, counts = zip(*collect_annotations(counts_df, "n_tokens"))
    assert list(counts) == list(
        map(len, reference_token_ids(byte_tokenizer.load(), texts))
    )


def test_query_counts_bytes_and_tokens(spark, sample_dir, sample_texts, byte_tokenizer):
    expected_ids = reference_token_ids(byte_tokenizer.load(), sample_texts.values())
    assert rows(queries.token_counts(spark, sample_dir)) == sorted(
        (doc_id, len(text.encode()), len(token_ids), len(token_ids) > 1024)
        for (doc_id, text), token_ids in zip(sample_texts.items(), expected_ids)
    )
