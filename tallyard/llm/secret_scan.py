"""Detect and redact credentials using only DataFrame functions.

Each rule's pattern is converted to a Boolean query over trigrams. A trigram index finds the
candidate documents that satisfy the query, and the regex runs only on those. A rule without
required trigrams runs on every document.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_max,
    array_prepend,
    coalesce,
    col,
    concat,
    floor,
    get,
    greatest,
    isnotnull,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zip_with,
)

from tallyard.llm.documents import join_findings, unique_column_name, text_or_empty
from tallyard.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    trigram_query,
)
from tallyard.sources.scratch import materialize


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. Its matches are leftmost-first and non-overlapping.

    Attributes:
        pattern: A regular expression with the same semantics in Java and Python.
        group: The capture group containing the secret. It must extend to the end of the match, so
            any trailing context belongs in a lookahead.
        min_length: Matches with a shorter secret are dropped.
        whole_match: If true, the span covers the whole match, such as a variable name and its
            assigned value, rather than just the secret.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    def __post_init__(self) -> None:
        if re.fullmatch(self.pattern, ""):
            raise ValueError(f"the pattern of {self.kind} matches an empty text")


# Generic secret patterns: assigned values, access key ids and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule(
        "github", r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{22,})"
    ),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule(
        "jwt", r"\beyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"
    ),
    SecretRule(
        "bearer", r"(?i)authorization: bearer ([A-Za-z0-9._~+/=-]{16,})", group=1
    ),
    SecretRule("url_password", r"://[^\s/:@]+:([^\s/@]+)(?=@)", group=1),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add a column `name` with each document's secrets as an array of (start, end, kind).

    Offsets are zero-based code point positions with exclusive ends. The array is sorted by start,
    then by rule order; spans of different kinds may overlap. It is empty for a null or empty text.
    Each input row is returned exactly once, including duplicates and rows with a null id.

    Args:
        index: A precomputed `build_index` result for these documents, to avoid rebuilding it.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError(
            "a scan needs at least one rule, and a different kind for each"
        )
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query != MATCH_ALL}
    candidates = search_index(build_index(docs) if index is None else index, indexed)
    candidate_kinds = materialize(candidates.toDF("doc", name), "secret-candidates")
    with_kinds = join_findings(docs, candidate_kinds, rare=True)

    def apply_rule(order: int, rule: SecretRule) -> Column:
        is_candidate = (
            array_contains(name, rule.kind) if rule.kind in indexed else lit(True)
        )
        has_match = coalesce(is_candidate, lit(False)) & text_or_empty().rlike(
            rule.pattern
        )
        return when(has_match, _find_spans(text_or_empty(), rule, order)).otherwise(
            array()
        )

    spans = sort_array(
        concat(*(apply_rule(order, rule) for order, rule in enumerate(rules)))
    )
    return with_kinds.withColumn(
        name, transform(spans, lambda span: span.dropFields("order"))
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, with a single placeholder.

    All rows and columns are preserved. Null texts and texts without secrets are unchanged.
    """
    name = unique_column_name(docs, "secrets")
    spans, text = col(name), col("text")

    def redact_segment(span: Column, prev_end: Column) -> Column:
        leading_text = substring(text, prev_end + 1, span["start"] - prev_end)
        return when(span["start"] >= prev_end, concat(leading_text, lit(placeholder)))

    prev_ends = array_prepend(_prefix_scan(greatest, spans["end"]), 0)
    redacted_prefix = array_join(zip_with(spans, prev_ends, redact_segment), "")
    redacted = concat(redacted_prefix, substr(text, array_max(spans["end"]) + 1))
    scanned = scan_secrets(docs, rules, name=name)
    output_text = when(size(spans) > 0, redacted).otherwise(text)
    return scanned.withColumn("text", output_text).drop(name)


def _find_spans(text: Column, rule: SecretRule, order: int) -> Column:
    """Return a rule's spans, deriving end offsets from cumulative gap and match lengths."""
    matches, secrets = (
        regexp_extract_all(text, lit(rule.pattern), n) for n in (0, rule.group)
    )
    strides = zip_with(
        split(text, rule.pattern),
        matches,
        lambda gap, match: F.length(gap) + F.length(match),
    )

    def get_span_length(match: Column, secret: Column) -> Column:
        span_text = match if rule.whole_match else secret
        return when(F.length(secret) >= rule.min_length, F.length(span_text))

    def build_span(end: Column, length: Column) -> Column:
        span = struct(
            (end - length).alias("start"),
            lit(order).alias("order"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )
        return when(isnotnull(length), span)

    lengths = zip_with(matches, secrets, get_span_length)
    return array_compact(
        zip_with(_prefix_scan(operator.add, strides), lengths, build_span)
    )


def _prefix_scan(
    combine: Callable[[Column, Column], Column], numbers: Column
) -> Column:
    """Compute running sums or maxima of non-negative numbers in O(n log n) by stride doubling."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(values) + 1))), values, scan_step
        )

    # Bind the array to a lambda variable so it is evaluated once, however often it is referenced.
    return transform(array(numbers), scan)[0]
