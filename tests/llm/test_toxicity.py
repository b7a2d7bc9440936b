"""Test the CRF against brute-force enumeration and toxicity scoring on held-out documents."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest

from tallyard.llm import queries
from tallyard.llm.crf import ChainCrf, forward_backward
from tallyard.llm.toxicity import THRESHOLD, ToxicityModel, drop_toxic, score_toxicity
from tallyard.llm.toxicity_training import fit_toxicity
from tests.comparing import rows
from tests.llm.corpus import (
    make_documents_df,
    empty_at_runtime,
    collect_annotations,
    generate_text,
)

# These toxic words are synthetic test data.
TOXIC_WORDS = ["zwaxy", "zwaxish", "bögbag"]
DUPLICATED_TEXT = generate_text(-1, 40)


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    toxic_texts = [
        f"{generate_text(n, 20)} {TOXIC_WORDS[n % 3]} {generate_text(100 + n, 20)}"
        for n in range(2, 50)
    ]
    toxic_texts += [f"{DUPLICATED_TEXT} zwaxy {n}" for n in range(30)]
    clean_texts = [*(generate_text(200 + n, 1 + n % 80) for n in range(200)), None, ""]
    labels = [
        (n, int(n < len(toxic_texts))) for n in range(len(toxic_texts + clean_texts))
    ]
    labels += [(0, 0), (1, 1), (2, None), (None, 1), (10**6, 1)]
    docs_df = make_documents_df(
        spark,
        [
            *enumerate(toxic_texts + clean_texts),
            (0, toxic_texts[0]),
            (None, "nameless"),
        ],
    )
    return fit_toxicity(
        docs_df.selectExpr("*", "1 AS toxic", "2 AS draw"),
        spark.createDataFrame(labels, "doc_id long, toxic int"),
    )


@pytest.mark.parametrize("length", [1, 2, 5, 8])
def test_marginals_match_brute_force_enumeration(length):
    emissions, transitions = np.random.default_rng(length).normal(0, 3, (2, length))
    transitions[::5] = 0
    label_sequences = np.array(list(product((0, 1), repeat=length)))
    pairs = label_sequences * np.pad(label_sequences, ((0, 0), (1, 0)))[:, :-1]
    weights = np.exp(label_sequences @ emissions + pairs @ transitions)
    posterior = forward_backward(emissions, transitions)
    assert posterior.single == pytest.approx(weights @ label_sequences / weights.sum())
    assert posterior.pair == pytest.approx(weights @ pairs / weights.sum())
    assert posterior.log_partition.sum() == pytest.approx(np.log(weights.sum()))


def test_crf_learns_toxicity_that_depends_on_previous_token():
    features = np.tile([1, 2, 3, 2], 200)[:, None]
    labels = np.tile([True, True, False, False], 200)
    is_sequence_start = np.tile([True, False], 400)
    tagger = ChainCrf.fit(features, labels, is_sequence_start, np.ones(800))
    probabilities = tagger.marginals(tagger.emissions(features), is_sequence_start)
    assert probabilities == pytest.approx(labels * 1.0, abs=0.05)


def test_spans_cover_toxic_words(spark, model):
    texts = [
        "Grüße İ 東京 «Zwaxy» and bögbag, ZWAXISH!",
        "zwaxy",
        generate_text(999, 5000),
        DUPLICATED_TEXT,
    ]
    scored_df = score_toxicity(make_documents_df(spark, enumerate(texts)), model)
    actual = [
        (score >= THRESHOLD, [text[start:end] for start, end in spans])
        for _, text, score, spans in rows(scored_df)
    ]
    assert actual == [
        (True, ["Zwaxy", "bögbag, ZWAXISH"]),
        (True, ["zwaxy"]),
        *[(False, [])] * 2,
    ]


def test_handles_edge_case_rows_and_empty_input(odd_docs, model):
    for *_, score, spans in collect_annotations(
        score_toxicity(odd_docs, model), "toxicity", "toxic_spans"
    ):
        assert 0 <= score < THRESHOLD and spans == []
    collect_annotations(drop_toxic(odd_docs, model))
    assert score_toxicity(empty_at_runtime(odd_docs), model).collect() == []


@pytest.mark.parametrize("verdict", ["CAST(NULL AS int)", "1", "int(doc_id = 4)"])
def test_uninformative_labels_drop_no_documents(odd_docs, verdict):
    labels_df = odd_docs.selectExpr("doc_id", f"{verdict} AS toxic")
    collect_annotations(drop_toxic(odd_docs, fit_toxicity(odd_docs, labels_df)))


def test_query_is_accurate_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    held_out_df = scores_df.filter("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    predicted, labels = np.array(held_out_df.select("predicted", "toxic").collect()).T
    assert predicted[labels == 1].mean() > 0.9 and predicted[labels == 0].mean() < 0.01
