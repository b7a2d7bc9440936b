"""Test secret scanning against Python's regex engine. All credentials are synthetic test data."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings, strategies

from tallyard.llm import queries
from tallyard.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    SecretRule,
    redact_secrets,
    scan_secrets,
)
from tallyard.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    search_index,
    trigram_query,
)
from tests.comparing import rows
from tests.llm.corpus import make_documents_df, empty_at_runtime, collect_annotations

HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP" * 2
TEXTS = [
    f'東京 \N{PARTY POPPER} Token = "{HEX}" and SECRET:{ACCESS}',
    "api_key='abcdefgh' apikey: 1234567 PassWd  =  a.b-c_d/e+",
    "token=token: abcdefghij",
    f"{HEX[:31]} {HEX}{HEX} {ACCESS[:15]} {ACCESS.lower()} to\N{KELVIN SIGN}en=abcdefgh",
    "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY----- then prose",
    f"ghp_{'m' * 36} xoxb-made-up-token sk_live_{'m' * 16} AIza{'m' * 35}",
    f"Authorization: Bearer eyJ{'m' * 8}.eyJ{'m' * 8}.{'m' * 8} at db://me:madeup@host.invalid",
    f"é {HEX} " * 3000,
    "nothing to see",
]


def brute_force(
    text: str | None, rules=DEFAULT_RULES, whole=False
) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(0 if whole else rule.group), rule.kind)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
        if len(match[rule.group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def matches_query(text: str, query: TrigramQuery | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(
        matches_query(text, term) for term in query.terms
    )


def test_spans_match_brute_force_scan(spark):
    actual = rows(
        scan_secrets(make_documents_df(spark, enumerate(TEXTS))), "doc_id", "secrets"
    )
    assert [list(map(tuple, spans)) for _, spans in actual] == list(
        map(brute_force, TEXTS)
    )
    assert {span.kind for _, spans in actual for span in spans} == {
        r.kind for r in DEFAULT_RULES
    }


@pytest.mark.parametrize(
    "pattern",
    [
        *(rule.pattern for rule in DEFAULT_RULES),
        "ab(cd|)e+f?gh",
        "(abc)*d[e-g][^h]ijk",
        "abc|d.f",
    ],
)
@settings(max_examples=25, deadline=None, database=None)
@given(data=strategies.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(
        strategies.from_regex(pattern, alphabet=strategies.characters(codec="ascii"))
    )
    assert matches_query(text, trigram_query(pattern))


def test_only_rule_without_required_trigrams_needs_full_scan():
    unindexed = [
        rule.kind for rule in DEFAULT_RULES if trigram_query(rule.pattern) == MATCH_ALL
    ]
    assert unindexed == ["hex"]


def test_index_selects_candidate_documents_for_verification(spark):
    docs_df = make_documents_df(
        spark, enumerate(["secure", "no SECRET", f"secret={HEX}"])
    )
    index_df = build_index(docs_df)
    assert rows(search_index(index_df, {"s": trigram_query("secret")}), "doc.id") == [
        (1,),
        (2,),
    ]
    partial_scan_df = scan_secrets(docs_df, index=index_df.filter("trigram != 'cre'"))
    assert rows(partial_scan_df.filter("doc_id = 2"), "secrets.kind") == [(["hex"],)]


def test_redacts_overlapping_secrets_with_single_placeholder(spark):
    docs_df = make_documents_df(
        spark, enumerate([TEXTS[0], f"token=zz{HEX}zz. é", HEX, "plain", None])
    )
    assert [text for _, text in rows(redact_secrets(docs_df, placeholder="#"))] == [
        '東京 \N{PARTY POPPER} Token = "#" and SECRET:#',
        "token=# é",
        "#",
        "plain",
        None,
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs):
    assert {
        len(spans)
        for *_, spans in collect_annotations(scan_secrets(odd_docs), "secrets")
    } == {0}
    collect_annotations(redact_secrets(odd_docs, [SecretRule("unindexed", "[0-9]{9}")]))
    assert scan_secrets(empty_at_runtime(odd_docs)).collect() == []


def test_rejects_pattern_matching_empty_string():
    with pytest.raises(ValueError, match="empty"):
        SecretRule("optional", "a*")


def test_query_counts_and_hashes_base_rule_spans(spark, sample_dir, sample_texts):
    findings = queries.secret_findings(spark, sample_dir).collect()
    assert len(findings) == len(sample_texts) and any(row.spans for row in findings)
    for row in findings:
        spans = brute_force(sample_texts[row.doc_id], BASE_RULES, whole=True)
        spans_csv = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        assert row[1:4] == tuple(spans_csv.count(rule.kind) for rule in BASE_RULES)
        assert row.base_sha256 == hashlib.sha256(spans_csv.encode()).hexdigest()


def test_query_includes_key_name_in_assignment_span(spark, tmp_path):
    texts = [
        f"\N{PARTY POPPER} Token = '{HEX}'",
        "password=1234567",
        "my_apikey:12345678",
        None,
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert rows(findings_df, "doc_id", "spans", "base_sha256") == [
        (doc_id, spans, hashlib.sha256(spans.encode()).hexdigest())
        for doc_id, spans in enumerate(["assign:2:43,hex:11:43", "", "assign:3:18", ""])
    ]
