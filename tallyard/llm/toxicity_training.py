"""Weakly supervised training of a toxicity model from document-level labels.

1. Draw a bounded sample of the labelled documents and remove near-duplicates.
2. Select cues: features that are far more frequent in toxic than in clean documents.
3. Label a token toxic if it has a cue and occurs in a toxic document, and clean otherwise.
4. Fit the tagger on windows of these labelled tokens, then calibrate its output against the
   document labels.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    isnotnull,
    log,
    when,
    xxhash64,
)

from tallyard.functions.decimals import coalesce_zero
from tallyard.llm.batches import map_batches, apply_text_kernel, slice_by_size
from tallyard.llm.crf import ChainCrf, minimise
from tallyard.llm.documents import literal_table, text_or_empty
from tallyard.llm.shingles import ShingleSets
from tallyard.llm.toxicity import PREFIX_LENGTHS, Tokens, ToxicityModel, logistic
from tallyard.llm.words import splitmix64
from tallyard.sources.scratch import Scratch

_MIN_CUE_DOCUMENTS = 3
_MIN_CUE_LIFT = 8
_MAX_VOTES_PER_DOCUMENT = 3
_WINDOW_TOKENS = 8
_N_DEDUP_KEYS = 4
_FEATURES_PER_TOKEN = 1 + len(PREFIX_LENGTHS)
_MEASURES = ("toxic_docs", "toxic_votes", "clean_votes", "toxic_tokens", "clean_tokens")


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 4000,
    windows_per_class: int = 12_000,
    max_cues: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents labelled 1 or 0 in `labels` (doc_id, toxic).

    Labels that are null, have no id or match no document are ignored, and a document with
    conflicting labels counts as toxic. If either class has no examples, no cues can be selected
    and every text scores near 0.

    Args:
        docs_per_class: Maximum number of training documents per class (toxic and clean).
        windows_per_class: Approximate maximum number of tagger training windows per class (with
            and without a cue).
        max_cues: Maximum number of cues to use, ranked by significance.
    """
    doc_labels = (
        labels.filter(isnotnull("toxic"))
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    with Scratch(docs.sparkSession) as scratch:
        doc_labels = scratch.keep(doc_labels)
        sample = _sample_training_texts(docs, doc_labels, docs_per_class, scratch)
        label_counts, sample_counts = (
            dict(df.groupBy("toxic").count().collect()) for df in (doc_labels, sample)
        )
        if len(sample_counts) < 2:
            return _NON_TOXIC_FALLBACK_MODEL

        feature_counts = scratch.keep(_count_features(sample))
        totals = feature_counts.agg(
            count_if(_total_votes() >= _MIN_CUE_DOCUMENTS).alias("tests"),
            *(coalesce_zero(F.sum(name)).alias(name) for name in _MEASURES),
        ).first()
        cues = _select_cues(feature_counts, totals, max_cues)
        if not cues:
            return _NON_TOXIC_FALLBACK_MODEL
        n_tokens = (totals.toxic_tokens + totals.clean_tokens) / _FEATURES_PER_TOKEN
        n_windows = np.array([n_tokens / _WINDOW_TOKENS, sum(cues.values())])
        sampling_rates = np.minimum(windows_per_class / n_windows, 1)
        tagger = _fit_tagger(sample, np.array(list(cues)), sampling_rates)
        class_weights = np.array(
            [label_counts[label] / sample_counts[label] for label in (False, True)]
        )
        return ToxicityModel(tagger, _calibrate(sample, tagger, class_weights))


_NON_TOXIC_FALLBACK_MODEL = ToxicityModel(
    ChainCrf(np.zeros(0, dtype=np.int64), np.zeros(0), bias=-10.0, transition=0.0),
    calibration=np.array([-10.0, 0.0, 0.0]),
)


def _sample_training_texts(
    docs: DataFrame, doc_labels: DataFrame, docs_per_class: int, scratch: Scratch
) -> DataFrame:
    """Sample training texts by class, each with its `toxic` label and doc_id hash (`draw`).

    Texts in a class are deduplicated on bands of two MinHash values. Otherwise every rare word
    in a heavily duplicated toxic text would be mistaken for a cue.
    """
    toxic_labels, clean_labels = (
        doc_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(docs_per_class)
        for label in (True, False)
    )

    def compute_dedup_keys(texts: pa.Array) -> pa.Array:
        keys = ShingleSets.of(texts, 3).minhashes(2 * _N_DEDUP_KEYS).view(np.int32)
        return pa.array(keys.tolist(), pa.list_(pa.int32()))

    sample = scratch.keep(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(toxic_labels.union(clean_labels)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .select("toxic", "text", xxhash64("doc_id").alias("draw"))
        .withColumn("keys", apply_text_kernel(compute_dedup_keys, "array<int>"))
    )
    retained_rows = sorted(sample.select("draw", "toxic", "keys").collect())
    for band in range(_N_DEDUP_KEYS):
        retained_rows = list(
            {(row.toxic, row["keys"][band]): row for row in retained_rows}.values()
        )
    hash_rows = ({"draw": row.draw} for row in retained_rows)
    retained_hashes = literal_table(docs.sparkSession, hash_rows, "draw bigint")
    return sample.join(broadcast(retained_hashes), "draw", "semi").drop("keys")


def _tokenise_batch(
    batch: pa.RecordBatch,
) -> Iterator[tuple[Tokens, np.ndarray, np.ndarray]]:
    """Yield the tokens, document labels and doc_id hashes for each slice of the batch."""
    for row_slice in slice_by_size(pc.binary_length(batch["text"]), 2 << 20):
        chunk = batch[row_slice]
        yield Tokens.of(chunk["text"]), np.asarray(chunk["toxic"]), chunk[
            "draw"
        ].to_numpy()


def _count_features(sample: DataFrame) -> DataFrame:
    """Aggregate `_MEASURES` by feature and stem (the next shorter prefix feature).

    A document contributes one vote per distinct word with the feature, capped at
    `_MAX_VOTES_PER_DOCUMENT`. Unlike token occurrences, which are bursty, votes can be treated as
    independent observations.
    """

    def count_batch_features(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for tokens, labels, _ in _tokenise_batch(batch):
            features, codes = np.unique(tokens.features, return_inverse=True)
            word_doc_keys = (
                tokens.words.entries.astype(np.int64) * len(labels) + tokens.owners()
            )
            word_doc_keys, term_counts = np.unique(word_doc_keys, return_counts=True)
            vocab_indices, doc_indices = np.divmod(word_doc_keys, len(labels))
            feature_doc_keys = (
                codes[vocab_indices] * len(labels) + doc_indices[:, None]
            ).ravel()
            feature_doc_keys, key_indices, n_words = np.unique(
                feature_doc_keys, return_inverse=True, return_counts=True
            )

            feature_indices, is_toxic = (
                feature_doc_keys // len(labels),
                labels[feature_doc_keys % len(labels)],
            )
            votes = np.minimum(n_words, _MAX_VOTES_PER_DOCUMENT)
            n_tokens = np.bincount(
                key_indices, np.repeat(term_counts, _FEATURES_PER_TOKEN)
            )
            counts_by_class = (
                n * mask for n in (votes, n_tokens) for mask in (is_toxic, ~is_toxic)
            )
            measures = [is_toxic, *counts_by_class]
            sums = (
                np.bincount(feature_indices, measure, len(features)).astype(np.int64)
                for measure in measures
            )
            stems = np.zeros_like(features)
            stems[codes[:, 1:]] = tokens.features[:, :-1]
            yield pa.record_batch([features, stems, *sums], columns)

    columns = ["feature", "stem", *_MEASURES]
    partial_counts = map_batches(
        sample, count_batch_features, ", ".join(f"{name} bigint" for name in columns)
    )
    return partial_counts.groupBy("feature", "stem").agg(
        *(F.sum(name).alias(name) for name in _MEASURES)
    )


def _total_votes() -> Column:
    return col("toxic_votes") + col("clean_votes")


def _select_cues(
    feature_counts: DataFrame, totals: Row, max_cues: int
) -> dict[int, int]:
    """Select high-lift features whose votes are significant after multiple-testing correction.

    Returns the toxic token count of each cue. A stem is excluded if most of its count comes from
    a single longer cue, since the other words with that stem are benign.
    """

    def log_ratio_term(votes_col: str) -> Column:
        share = totals[votes_col] / max(totals.toxic_votes + totals.clean_votes, 1)
        expected = _total_votes() * share
        return when(
            col(votes_col) > 0, col(votes_col) * log(col(votes_col) / expected)
        ).otherwise(0)

    toxic_rate, clean_rate = (
        col(name) / (totals[name] + 1) for name in ("toxic_tokens", "clean_tokens")
    )
    log_likelihood_ratio = log_ratio_term("toxic_votes") + log_ratio_term("clean_votes")
    cues = feature_counts.filter(
        (col("toxic_docs") >= _MIN_CUE_DOCUMENTS)
        & (toxic_rate >= _MIN_CUE_LIFT * clean_rate)
        & (log_likelihood_ratio > math.log(totals.tests + 1))
    )
    top_cues = (
        cues.orderBy(log_likelihood_ratio.desc(), "feature").limit(max_cues).collect()
    )
    token_counts = {cue.feature: cue.toxic_tokens for cue in top_cues}
    redundant_stems = {
        cue.stem
        for cue in top_cues
        if cue.toxic_tokens > 0.7 * token_counts.get(cue.stem, 0)
    }
    return {
        feature: n
        for feature, n in token_counts.items()
        if feature not in redundant_stems
    }


def _fit_tagger(
    sample: DataFrame, cues: np.ndarray, sampling_rates: np.ndarray
) -> ChainCrf:
    """Fit the CRF on sampled token windows, weighted by inverse sampling rate.

    `sampling_rates` holds the rates for windows without and with a cue, in that order.
    """

    def sample_windows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for tokens, labels, doc_hashes in _tokenise_batch(batch):
            doc_indices = tokens.owners()
            vocab_indices = tokens.words.entries
            positions = np.arange(len(doc_indices)) - tokens.words.bounds[doc_indices]
            is_window_start = positions % _WINDOW_TOKENS == 0
            window_ids = np.cumsum(is_window_start) - 1
            has_cue = np.isin(tokens.features, cues).any(axis=1)[vocab_indices]
            token_rates = sampling_rates[
                np.minimum(np.bincount(window_ids, has_cue), 1).astype(int)
            ][window_ids]
            uniform_draws = (
                splitmix64(doc_hashes[doc_indices] + positions // _WINDOW_TOKENS)
                / 2.0**64
            )
            sampled_indices = np.flatnonzero(uniform_draws < token_rates)
            features = tokens.features[vocab_indices[sampled_indices]]
            offsets = np.arange(len(sampled_indices) + 1) * features.shape[1]
            yield pa.record_batch(
                {
                    "draw": doc_hashes[doc_indices[sampled_indices]],
                    "place": positions[sampled_indices],
                    "features": pa.ListArray.from_arrays(offsets, features.ravel()),
                    "label": (has_cue & labels[doc_indices])[sampled_indices],
                    "importance": 1 / token_rates[sampled_indices],
                }
            )

    schema = "draw bigint, place bigint, features array<bigint>, label boolean, importance double"
    tokens = map_batches(sample, sample_windows, schema).toArrow()
    tokens = tokens.sort_by([("draw", "ascending"), ("place", "ascending")])
    return ChainCrf.fit(
        pc.list_flatten(tokens["features"]).to_numpy().reshape(-1, _FEATURES_PER_TOKEN),
        tokens["label"].to_numpy(),
        tokens["place"].to_numpy() % _WINDOW_TOKENS == 0,
        tokens["importance"].to_numpy(),
    )


def _calibrate(
    sample: DataFrame, tagger: ChainCrf, class_weights: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression on `Tokens.evidence`, reweighted to the original class balance."""

    def extract_features(texts: pa.Array) -> pa.Array:
        tokens = Tokens.of(texts)
        return pa.array(tokens.evidence(tokens.chances(tagger)).tolist())

    examples = sample.select(
        "toxic", apply_text_kernel(extract_features, "array<double>")
    )
    labels, features = zip(*sorted(examples.collect()))
    labels, features = np.array(labels, dtype=int), np.array(features)
    sample_weights = class_weights[labels] / class_weights[labels].mean()

    def objective(theta: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ theta
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        return loss, (sample_weights * (logistic(logits) - labels)) @ features

    return minimise(objective, np.zeros(features.shape[1]), l2=0.1)
