"""An inverted trigram index for finding candidate documents for a regular expression.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). The index folds case and
replaces non-ASCII characters with spaces, so it can return false positives but no false negatives.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    collect_set,
    explode,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    substring,
    when,
)

from tallyard.llm.documents import select_keyed_texts

# Subpatterns that can match more distinct strings than this are not enumerated.
_MAX_SPELLINGS = 16


@dataclass(frozen=True)
class TrigramQuery:
    """A boolean AND or OR query whose terms are trigrams or nested queries."""

    needs_all: bool
    terms: frozenset[TrigramQuery | str]

    def trigrams(self) -> set[str]:
        nested = (
            {term} if isinstance(term, str) else term.trigrams() for term in self.terms
        )
        return set().union(*nested)

    def holds(self, trigrams: Column) -> Column:
        """Build a predicate that is true when a document's trigram array satisfies the query."""
        predicates = (
            (
                array_contains(trigrams, term)
                if isinstance(term, str)
                else term.holds(trigrams)
            )
            for term in self.terms
        )
        combine = operator.and_ if self.needs_all else operator.or_
        return reduce(combine, predicates, lit(self.needs_all))


MATCH_ALL = TrigramQuery(True, frozenset())


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies, or `MATCH_ALL` if it needs no trigram."""
    return _as_query(_analyse_sequence(syntax.parse(pattern)))


def build_index(docs: DataFrame) -> DataFrame:
    """Build the (trigram, doc) postings for the documents.

    Write them to a table sorted by trigram to reuse them for any pattern. If the DataFrame is
    queried directly, Spark builds only the postings that the search needs.
    """
    folded = lower(regexp_replace("text", r"[^\x00-\x7F]", " ")).cast("binary")
    position = explode(
        when(length("folded") > 2, sequence(lit(1), length("folded") - 2))
    )
    return (
        select_keyed_texts(docs)
        .select("doc", folded.alias("folded"))
        .withColumn("at", position)
        .select(
            substring("folded", col("at"), 3).cast("string").alias("trigram"), "doc"
        )
        .distinct()
    )


def search_index(index: DataFrame, queries: Mapping[str, TrigramQuery]) -> DataFrame:
    """Return each `doc` that satisfies any query, with the `names` of the queries it satisfies."""
    query_trigrams = sorted(
        set().union(*(query.trigrams() for query in queries.values()))
    )
    postings = index.filter(col("trigram").isin(query_trigrams))
    doc_trigrams = postings.groupBy("doc").agg(collect_set("trigram").alias("trigrams"))
    names = (
        when(query.holds(col("trigrams")), name) for name, query in queries.items()
    )
    matched_names = array_compact(array(*names).cast("array<string>"))
    return doc_trigrams.select("doc", matched_names.alias("names")).filter(
        size("names") > 0
    )


# Analysis result for a subpattern: the exact set of strings it can match, or a trigram query.
_PatternInfo = set[str] | TrigramQuery


def _analyse_sequence(nodes: Iterable[tuple]) -> _PatternInfo:
    """Analyse consecutive nodes, concatenating their exact sets up to `_MAX_SPELLINGS` strings."""
    conjuncts: list[_PatternInfo] = []
    exact_set = {""}
    for node in nodes:
        node_info = _analyse_node(*node)
        if isinstance(node_info, TrigramQuery):
            conjuncts += [exact_set, node_info]
            exact_set = {""}
        elif len(exact_set) * len(node_info) > _MAX_SPELLINGS:
            conjuncts.append(exact_set)
            exact_set = node_info
        else:
            exact_set = {
                prefix + suffix for prefix in exact_set for suffix in node_info
            }
    return _all_of(map(_as_query, [*conjuncts, exact_set])) if conjuncts else exact_set


def _analyse_node(opcode: object, value: object) -> _PatternInfo:
    match opcode, value:
        case syntax.LITERAL, code if code < 128:
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high < 128:
            return {chr(code).lower() for code in range(low, high + 1)}
        case syntax.IN, members:
            return _merge_alternatives([_analyse_node(*member) for member in members])
        case syntax.BRANCH, (_, branches):
            return _merge_alternatives(
                [_analyse_sequence(branch) for branch in branches]
            )
        case syntax.SUBPATTERN, (*_, subpattern):
            return _analyse_sequence(subpattern)
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (0, 1, subpattern):
            return _merge_alternatives([{""}, _analyse_sequence(subpattern)])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_repeats, _, subpattern):
            return _as_query(_analyse_sequence(list(subpattern) * min(min_repeats, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
    return MATCH_ALL


def _merge_alternatives(alternatives: list[_PatternInfo]) -> _PatternInfo:
    if all(isinstance(alternative, set) for alternative in alternatives):
        return set().union(*alternatives)
    return _any_of(map(_as_query, alternatives))


def _as_query(known: _PatternInfo) -> TrigramQuery:
    if isinstance(known, TrigramQuery):
        return known
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in known
    )


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = frozenset(queries)
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)
