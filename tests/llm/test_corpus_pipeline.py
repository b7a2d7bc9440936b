"""End-to-end tests for the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

import corpus_pipeline
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text, with_clashing_columns

# The toxic word and password are synthetic test data.
CLEAN_DOCS = [(100 + n, generate_text(100 + n, 200)) for n in range(60)]
TOXIC_DOCS = [
    (200 + n, f"{generate_text(200 + n, 30)} zwaxy {generate_text(300 + n, 30)}")
    for n in range(16)
]
INJECTED_DOCS = [
    (300, CLEAN_DOCS[0][1].replace(" ", "  ")),
    (301, f"{CLEAN_DOCS[1][1]} and one more thing"),
    (302, "my password: madeup123 is safe"),
]


def write_corpus(corpus_dir, docs: list, labelled_docs: list) -> str:
    table = with_clashing_columns(docs)
    table = table.append_column(
        "n_chars", pc.utf8_length(table["text"]).cast(pa.int64())
    )
    pq.write_table(table, corpus_dir / "documents.parquet")
    doc_ids = pa.array([doc_id for doc_id, _ in labelled_docs], pa.int64())
    labels = pa.table(
        {"doc_id": doc_ids, "toxic": pc.greater_equal(doc_ids, 200).cast(pa.int32())}
    )
    pq.write_table(labels, corpus_dir / "labels.parquet")
    return str(corpus_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, word_tokenizer):
    corpus_dir = write_corpus(
        tmp_path,
        CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + EDGE_CASE_ROWS,
        CLEAN_DOCS + TOXIC_DOCS[1:],
    )
    first_chunks = rows(
        corpus_pipeline.run(spark, corpus_dir).filter("start = 0"), "doc_id", "ids"
    )
    edge_case_ids = [-8, 3, 4, 5, 5, 6, 7, 2**63 - 1]
    assert [doc_id for doc_id, _ in first_chunks] == sorted(
        [*edge_case_ids, *range(101, 160), 300, 302]
    )

    redacted_ids = word_tokenizer.load().encode("my password: [SECRET] is safe").ids
    assert np.frombuffer(dict(first_chunks)[302], "<u4").tolist() == [*redacted_ids, 1]


def test_redaction_preserves_schema_and_updates_n_chars(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, [*INJECTED_DOCS, (1, None)], [])
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    redacted_df = corpus_pipeline.remove_secrets(spark, docs_df, corpus_dir)
    assert redacted_df.dtypes == docs_df.dtypes
    assert redacted_df.filter("n_chars <=> length(text)").count() == 4


def test_empty_corpus_produces_no_chunks(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
