"""Detect license statements by diagonal voting, using only DataFrame functions.

Each word trigram in a document is joined by hash to its positions in the templates. Each hit
votes for a diagonal: the word offset at which the template would start in the document.
Insertions and deletions shift later hits to neighbouring diagonals, so the diagonal with the most
votes is merged with its neighbours. The span they cover is then verified against the template by
edit distance.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    first,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyard.llm.documents import join_findings, select_keyed_texts, literal_table
from tallyard.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate

# In lower-cased text, a word is a run of digits, letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
GRAM_WORDS = 3

# A span is only verified if at least this fraction of its template's n-grams voted for it.
_MIN_VOTE_SHARE = 0.25


def extract_words(text: Column) -> Column:
    """Split a text into lower-cased words."""
    return regexp_extract_all(lower(text), lit(WORD), 0)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    max_shift: int = 5,
) -> DataFrame:
    """Add `licenses`: a list of (start, end, template, label, similarity), sorted in that order.

    Offsets are zero-based word positions, ends are exclusive, and `template` indexes `templates`.
    Every exact match is listed. A fuzzy match is dropped if a more similar match covers most of
    it; on a tie, both are kept. The list is empty for a null or empty text. Every input row is
    returned once, including duplicate rows and rows with a null id.

    Args:
        max_shift: How far, in words, insertions and deletions may shift part of a fuzzy match.
    """
    spans = _verify_spans(
        _merge_diagonals(
            _count_diagonal_votes(select_keyed_texts(docs), templates, max_shift),
            max_shift,
        )
    )
    match = struct("start", "end", "template", "label", "similarity")
    doc_matches = spans.groupBy("doc").agg(
        sort_array(collect_list(match)).alias("matches")
    )
    best_matches = doc_matches.select(
        "doc", _keep_best_matches(col("matches")).alias("licenses")
    )
    return join_findings(docs, best_matches).withColumn(
        "licenses", coalesce("licenses", array())
    )


def _explode_ngrams(tokenized: DataFrame, offset_col: str) -> DataFrame:
    """Explode the words into one row per n-gram, with its hash and its start in `offset_col`."""
    last_start = size("words") - GRAM_WORDS
    exploded = tokenized.withColumn(
        offset_col, explode(when(last_start >= 0, sequence(lit(0), last_start)))
    )
    return exploded.withColumn(
        "gram", xxhash64(F.slice("words", col(offset_col) + 1, GRAM_WORDS))
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    for template in templates:
        if len(re.findall(WORD, template.text.lower())) < GRAM_WORDS:
            raise ValueError(
                f"a template needs at least {GRAM_WORDS} words: {template.text!r}"
            )
    rows = (
        {"template": index, **vars(template)}
        for index, template in enumerate(templates)
    )
    schema = "template int, label string, text string, min_similarity double"
    tokenized = literal_table(spark, rows, schema).withColumn(
        "words", extract_words(col("text"))
    )
    return tokenized.withColumn("length", size("words")).drop("text")


def _count_diagonal_votes(
    texts: DataFrame, templates: Sequence[LicenseTemplate], max_shift: int
) -> DataFrame:
    """Collect the votes and context words for each document, template and diagonal.

    Including the context words avoids shuffling the full texts for verification.
    """
    template_table = _build_template_table(texts.sparkSession, templates)
    template_ngrams = _explode_ngrams(template_table, "template_at").select(
        "gram", "template", "template_at", "length"
    )
    hits = _explode_ngrams(
        texts.select("doc", extract_words(col("text")).alias("words")), "at"
    ).join(broadcast(template_ngrams), "gram")
    diagonal = col("at") - col("template_at")
    context_start = greatest(diagonal - max_shift, lit(0))
    context = F.slice("words", context_start + 1, col("length") + 2 * max_shift)
    votes = hits.select(
        "doc",
        "template",
        "at",
        diagonal.alias("diagonal"),
        struct(context_start.alias("start"), context.alias("words")).alias("context"),
    )
    diagonals = votes.groupBy("doc", "template", "diagonal").agg(
        collect_set("at").alias("voters"), first("context").alias("context")
    )
    return diagonals.join(broadcast(template_table), "template")


def _merge_diagonals(diagonals: DataFrame, max_shift: int) -> DataFrame:
    """Keep diagonals whose vote count is a local maximum, merging in their neighbours' spans."""
    diagonal = col("diagonal")
    votes = size("voters")
    # Exact matches can be close together, so space their diagonals beyond the merge window.
    range_key = diagonal.cast("bigint") * when(col("min_similarity") < 1, 1).otherwise(
        max_shift + 1
    )
    window = (
        Window.partitionBy("doc", "template")
        .orderBy("lane")
        .rangeBetween(-max_shift, max_shift)
    )
    merged = diagonals.withColumn("lane", range_key).withColumns(
        {
            "peak": max_by(diagonal, struct(votes, -diagonal)).over(window),
            "votes": F.sum(votes).over(window),
            "start": min_by(diagonal, struct(array_min("voters"), diagonal)).over(
                window
            ),
            "end": max_by(diagonal, struct(array_max("voters"), diagonal)).over(window),
        }
    )
    has_enough_votes = col("votes") >= _MIN_VOTE_SHARE * (
        col("length") - GRAM_WORDS + 1
    )
    context_end = col("context.start") + size("context.words")
    return merged.filter((diagonal == col("peak")) & has_enough_votes).withColumns(
        {
            "start": greatest("start", lit(0)),
            "end": least(col("end") + col("length"), context_end),
        }
    )


def _verify_spans(spans: DataFrame) -> DataFrame:
    """Keep spans whose Levenshtein similarity to their template meets its `min_similarity`."""
    slice_start = col("start") - col("context.start") + 1
    n_words = greatest(col("end") - col("start"), lit(0))
    span_text = array_join(F.slice("context.words", slice_start, n_words), " ")
    template_text = array_join("words", " ")
    similarity = 1 - levenshtein(span_text, template_text) / greatest(
        length(span_text), length(template_text)
    )
    scored = spans.withColumn("similarity", similarity)
    return scored.filter(col("similarity") >= col("min_similarity"))


def _keep_best_matches(matches: Column) -> Column:
    """Keep the most similar of overlapping matches, as related notices differ by a word or two."""

    def supersedes(other: Column, match: Column) -> Column:
        overlap = least(other["end"], match["end"]) - greatest(
            other["start"], match["start"]
        )
        covers_most = 2 * overlap > match["end"] - match["start"]
        return covers_most & (other["similarity"] > match["similarity"])

    def should_keep(match: Column) -> Column:
        return (match["similarity"] == 1) | ~exists(
            matches, lambda other: supersedes(other, match)
        )

    return F.filter(matches, should_keep)
