"""Test license scanning against a brute-force phrase search."""

from __future__ import annotations

import re

import pytest

from tallyard.llm import queries
from tallyard.llm.license_scan import WORD, scan_licenses
from tallyard.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    empty_at_runtime,
    collect_annotations,
    generate_text,
)

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICES}


def words(text: str) -> list[str]:
    return re.findall(WORD, text.encode().lower().decode())


def brute_force_matches(text: str) -> list[tuple[int, str]]:
    tokens = words(text)
    phrases = [(words(template.text), template.label) for template in BASE_PHRASES]
    positions = range(len(tokens))
    return [
        (i, label)
        for i in positions
        for phrase, label in phrases
        if tokens[i : i + len(phrase)] == phrase
    ]


def run_license_scan(spark, texts: list[str], *scan_args) -> list[list]:
    result_df = scan_licenses(make_documents_df(spark, enumerate(texts)), *scan_args)
    return [matches for _, matches in rows(result_df, "doc_id", "licenses")]


def test_exact_phrase_matches_agree_with_brute_force(spark):
    texts = [
        "CC-BY-NC cc_by_nc\ncc by nc",
        "under the MIT, under the MIT License; Apache License (Version 2.0)",
        "under the mit-style license, the mit license, apache license version 20",
        "the mit license",
        "under the mit",
        "écc by nc cc by ncé cc by nc",
        f"{generate_text(1, 30_000)} cc by nc " + "under the mit license " * 500,
    ]
    actual = run_license_scan(spark, texts, BASE_PHRASES)
    for text, matches in zip(texts, actual, strict=True):
        assert [(match.start, match.label) for match in matches] == brute_force_matches(
            text
        )


def test_notice_with_insertion_and_deletion_matches_as_single_span(spark):
    reworded = (
        NOTICE_TEXT_BY_LABEL["mit"]
        .replace("any person", "any natural person")
        .replace("associated ", "")
    )
    truncated = " ".join(NOTICE_TEXT_BY_LABEL["mit"].split()[:14])
    texts = [
        f"{generate_text(1, 7)} {notice} {generate_text(2, 30)}"
        for notice in (reworded, truncated)
    ]
    [match], truncated_matches = run_license_scan(spark, texts)
    assert (match.label, match.start, match.end) == ("mit", 7, 7 + len(words(reworded)))
    assert 0.8 <= match.similarity < 1 and truncated_matches == []


def test_reports_only_best_match_among_similar_notices(spark):
    actual = run_license_scan(spark, list(NOTICE_TEXT_BY_LABEL.values()), NOTICES)
    assert [[match.label for match in matches] for matches in actual] == [
        [label] for label in NOTICE_TEXT_BY_LABEL
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    templates = [
        LicenseTemplate("twice", "very same row"),
        LicenseTemplate("id", "without an id"),
    ]
    for _, text, matches in collect_annotations(
        scan_licenses(odd_docs, templates), "licenses"
    ):
        expected_labels = [
            template.label for template in templates if template.text in (text or "")
        ]
        assert [match["label"] for match in matches] == expected_labels
    assert scan_licenses(empty_at_runtime(odd_docs)).collect() == []


def test_rejects_template_shorter_than_ngram_size(odd_docs):
    with pytest.raises(ValueError, match="3 words"):
        scan_licenses(odd_docs, [LicenseTemplate("mit", "MIT license")])


def test_query_reports_base_phrase_matches(spark, sample_dir, sample_texts):
    findings = queries.license_findings(spark, sample_dir).collect()
    assert len(findings) == len(sample_texts) and any(row.n_base for row in findings)
    for row in findings:
        text = sample_texts[row.doc_id]
        label_by_position = dict(brute_force_matches(text))
        position_bounds = min(label_by_position, default=None), max(
            label_by_position, default=None
        )
        labels = sorted(set(label_by_position.values()))
        assert row[1:6] == (
            len(words(text)),
            len(label_by_position),
            *position_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and bool(row.score) == bool(
            row.labels
        )
