"""Test exact deduplication against reference SQL and under forced hash collisions."""

from __future__ import annotations

from pyspark.sql.functions import count, count_if, lit

from tallyard.llm import queries
from tallyard.llm.exact_dedup import (
    drop_exact_copies,
    longest_first,
    mark_exact_duplicates,
    without_white_space,
)
from tallyard.llm.expected import EXACT_COPIES_SQL
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    empty_at_runtime,
    collect_annotations,
    run_reference_sql,
)


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.exact_copies(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_reference_sql(EXACT_COPIES_SQL, sample_dir))


def test_byte_comparison_resolves_hash_collisions(spark):
    docs_df = make_documents_df(
        spark, enumerate(["ab", "a b", "a b", "ba", "a\N{EM SPACE}b", "c"], 1)
    )
    marked_df = mark_exact_duplicates(
        docs_df, without_white_space, longest_first, lambda _: lit(b"same")
    )
    assert rows(marked_df, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 3, False),
        (2, 2, 3, True),
        (3, 2, 3, False),
        *[(n, n, 1, True) for n in (4, 5, 6)],
    ]


def test_handles_skewed_duplicate_group(spark, set_conf):
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'hot', string(id)) AS text"
    )
    group_stats_df = (
        mark_exact_duplicates(docs_df)
        .groupBy("group_size")
        .agg(count("*"), count_if("kept"))
    )
    assert rows(group_stats_df) == [(1, 6000, 6000), (3000, 3000, 1)]


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    actual = collect_annotations(
        mark_exact_duplicates(odd_docs), "keep_id", "group_size", "kept"
    )
    assert {(doc_id, *rest) for doc_id, _, *rest in actual if rest[1] > 1} == {
        *[(doc_id, 1, 3, doc_id == 1) for doc_id in (1, 2, None)],
        *[(doc_id, 6, 2, doc_id == 6) for doc_id in (6, None)],
        (4, 4, 2, True),
    }
    deduplicated_df = drop_exact_copies(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    distinct_texts = {text or "" for _, text in EDGE_CASE_ROWS}
    assert sorted(row.text or "" for row in deduplicated_df.collect()) == sorted(
        distinct_texts
    )
    assert mark_exact_duplicates(empty_at_runtime(odd_docs)).collect() == []
