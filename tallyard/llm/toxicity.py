"""Document toxicity scoring and toxic span detection.

A conditional random field (CRF) estimates each token's probability of being toxic. Consecutive
high-probability tokens form the toxic spans, and a calibration step converts the token
probabilities into a document score. See `toxicity_training` for model fitting.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tallyard.llm.batches import apply_text_kernel
from tallyard.llm.crf import ChainCrf
from tallyard.llm.documents import unique_column_name
from tallyard.llm.words import (
    TextBytes,
    Words,
    byte_class,
    hash_strings,
    split_words,
    segment_sum,
)

THRESHOLD = 0.3

# Token features are the whole word and its prefixes, which generalise across inflected forms.
PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)

_WORD_BYTES = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
# UTF-8 lead bytes of non-ASCII symbol and punctuation blocks, mapped to their sequence lengths.
_SYMBOL_LENGTH_BY_LEAD_BYTE = {0xC2: 2, 0xE2: 3}
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


class Tokens(NamedTuple):
    """Lowercased tokens for a batch of texts, with one feature row per vocabulary entry."""

    texts: TextBytes
    words: Words
    features: np.ndarray
    opens: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        lowercased = TextBytes.of(pc.utf8_lower(texts))
        in_word = _WORD_BYTES[lowercased.data]
        for lead_byte, length in _SYMBOL_LENGTH_BY_LEAD_BYTE.items():
            in_word[
                np.flatnonzero(lowercased.data == lead_byte)[:, None]
                + np.arange(length)
            ] = False
        words = split_words(lowercased, in_word)
        prefixes = (
            pc.utf8_slice_codeunits(words.vocabulary, 0, n) for n in PREFIX_LENGTHS
        )
        feature_groups = enumerate([*prefixes, words.vocabulary])
        features = np.column_stack(
            [hash_strings(group) + np.uint64(i) for i, group in feature_groups]
        )
        is_text_start = np.zeros(len(words.entries) + 1, dtype=bool)
        is_text_start[words.bounds] = True
        return cls(lowercased, words, features.view(np.int64), is_text_start[:-1])

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        lengths = np.diff(self.words.bounds)
        return np.repeat(np.arange(len(lengths)), lengths)

    def chances(self, tagger: ChainCrf) -> np.ndarray:
        return tagger.marginals(
            tagger.emissions(self.features)[self.words.entries], self.opens
        )

    def evidence(self, probabilities: np.ndarray) -> np.ndarray:
        """Return calibration features per text: intercept, log soft toxic count and log density.

        Probabilities are squared so that many low-probability tokens don't inflate a long text's
        score.
        """
        soft_count = segment_sum(np.square(probabilities), self.words.bounds)
        density = 100 * soft_count / (np.diff(self.words.bounds) + 20)
        return np.column_stack(
            [np.ones_like(soft_count), np.log1p(soft_count), np.log1p(density)]
        )

    def spans(self, is_flagged: np.ndarray) -> pa.ListArray:
        """Return each text's spans of consecutive flagged tokens as code point offsets."""
        continues_span = is_flagged & np.roll(is_flagged, 1) & ~self.opens
        first_tokens = np.flatnonzero(is_flagged & ~continues_span)
        last_tokens = np.flatnonzero(is_flagged & ~np.roll(continues_span, -1))
        bounds = np.searchsorted(first_tokens, self.words.bounds)
        continuation_offsets = np.flatnonzero(self.texts.data & 0xC0 == 0x80)
        text_byte_offsets = np.repeat(self.texts.bounds[:-1], np.diff(bounds))
        text_start, start, end = (
            byte_offsets - np.searchsorted(continuation_offsets, byte_offsets)
            for byte_offsets in (
                text_byte_offsets,
                self.words.starts[first_tokens],
                self.words.ends[last_tokens],
            )
        )
        flat_spans = pa.StructArray.from_arrays(
            [start - text_start, end - text_start], _SPAN_TYPE.names
        )
        return pa.ListArray.from_arrays(bounds, flat_spans.cast(_SPAN_TYPE))


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF token tagger and the logistic regression weights for `Tokens.evidence`."""

    tagger: ChainCrf
    calibration: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens.of(texts)
        probabilities = tokens.chances(self.tagger)
        scores = logistic(tokens.evidence(probabilities) @ self.calibration)
        spans = tokens.spans(probabilities >= 0.5)
        return pa.StructArray.from_arrays([scores, spans], ["score", "spans"])


def logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity` (0 to 1) and `toxic_spans`, an array of (start, end) code point offsets.

    Both depend only on the text, so no shuffle is needed. Null or empty text gets no spans and
    the intercept-only score. Every input row is returned exactly once, regardless of its id.
    """
    temp_col = unique_column_name(docs, "assessment")
    fields = {"toxicity": col(temp_col)["score"], "toxic_spans": col(temp_col)["spans"]}
    return (
        docs.withColumn(temp_col, _prediction_column(model))
        .withColumns(fields)
        .drop(temp_col)
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below the threshold, preserving the input schema."""
    return docs.filter(_prediction_column(model)["score"] < threshold)


def _prediction_column(model: ToxicityModel) -> Column:
    schema = "score double, spans array<struct<start int, end int>>"
    return apply_text_kernel(model.assess, schema, slice_bytes=1 << 20)
