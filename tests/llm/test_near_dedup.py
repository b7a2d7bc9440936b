"""Test near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies

from tallyard.llm import confirmed_links, queries
from tallyard.llm.chosen_path import Forest
from tallyard.llm.expected import NEAR_COPIES_SQL
from tallyard.llm.near_dedup import drop_near_copies, mark_near_duplicates
from tallyard.llm.shingles import ShingleSets
from tests.comparing import assert_same_rows, rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    empty_at_runtime,
    collect_annotations,
    generate_text,
    run_reference_sql,
    tricky_texts,
)


def shingles(text: str | None, n_words: int) -> set[tuple[bytes, ...]]:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - n_words + 1, bool(words)))
    return {tuple(words[start : start + n_words]) for start in starts}


def brute_force_clusters(
    texts: list[str], n_words: int, threshold_pct: int
) -> list[int]:
    shingle_sets, labels = [shingles(text, n_words) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(shingle_sets)), 2):
        intersection_size = len(shingle_sets[a] & shingle_sets[b])
        union_size = len(shingle_sets[a]) + len(shingle_sets[b]) - intersection_size
        if (
            labels[a] != labels[b]
            and 100 * intersection_size >= threshold_pct * union_size
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


@settings(deadline=None, database=None)
@given(strategies.lists(tricky_texts, max_size=4), strategies.integers(1, 5))
def test_shingle_intersection_sizes_match_python_sets(texts, n_words):
    shingle_sets = [shingles(text, n_words) for text in texts]
    actual = ShingleSets.of(pa.array(texts, pa.string()), n_words).intersections()
    assert actual.tolist() == [[len(a & b) for b in shingle_sets] for a in shingle_sets]


def test_minhash_agreement_rate_matches_independent_permutations():
    word_lists = [generate_text(seed, 100).split() for seed in range(400)]
    prefix_signatures, suffix_signatures = (
        ShingleSets.of(
            pa.array([" ".join(words[word_slice]) for words in word_lists]), 1
        ).minhashes(128)
        for word_slice in (slice(90), slice(10, None))
    )
    agreement = (prefix_signatures == suffix_signatures).mean(axis=1)
    assert abs(agreement.mean() - 0.8) < 0.01
    assert agreement.std() < 1.2 * np.sqrt(0.8 * 0.2 / 128)


def test_higher_recall_requires_more_trees():
    assert (
        1 == Forest(1).n_trees < Forest(0.8, 0.9).n_trees < Forest(0.8, 0.999).n_trees
    )


def test_query_matches_reference_sql(spark, sample_dir):
    actual = queries.near_copies(spark, sample_dir).toArrow()
    assert_same_rows(actual, run_reference_sql(NEAR_COPIES_SQL, sample_dir))


def test_handles_dense_clusters_chains_shared_passages_and_borderline_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(confirmed_links, "BLOCK_SETS", 16)
    texts = [
        apply_random_edits(generate_text(0, 150), 1 + seed % 8, seed)
        for seed in range(200)
    ]
    texts += [
        " ".join(generate_text(1, 400).split()[start : start + 100])
        for start in range(0, 300, 6)
    ]
    texts += [
        f"{generate_text(2, 60)} {generate_text(1000 + seed, 30)}"
        for seed in range(200)
    ]
    for seed in range(100):
        words = generate_text(2000 + seed, 102).split()
        texts += [" ".join(words), " ".join(words[: 82 - seed % 2])]
    random.Random(0).shuffle(texts)

    marked_df = mark_near_duplicates(
        make_documents_df(spark, enumerate(texts)), 3, Forest(0.8, leaf_size=12)
    )
    assert rows(marked_df, "doc_id", "component_id") == list(
        enumerate(brute_force_clusters(texts, 3, 80))
    )


def test_handles_edge_case_rows(odd_docs):
    actual = collect_annotations(
        mark_near_duplicates(odd_docs), "n_shingles", "component_id", "kept"
    )
    for doc_id, text, n_shingles, component_id, is_kept in actual:
        is_duplicate = doc_id is None and text is not None
        assert n_shingles == len(shingles(text, 5))
        assert (component_id, is_kept) == (
            (6, False) if is_duplicate else (doc_id, True)
        )
    assert drop_near_copies(odd_docs).count() == len(set(EDGE_CASE_ROWS)) - 1


def test_handles_empty_input(odd_docs):
    assert mark_near_duplicates(empty_at_runtime(odd_docs)).collect() == []
