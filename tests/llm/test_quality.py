"""Tests for the co-trained quality classifier on unlabelled pages."""

import random

import numpy as np
import pytest

from plumeline.llm.logistic import Logistic, sigmoid
from plumeline.llm.quality import CoTrainingConfig, score_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, make_labels
from tests.support import make_df, collect_sorted


def test_logistic_regression_recovers_known_weights():
    rng = np.random.default_rng(14)
    features = rng.normal([0, 50], [1, 10], (20_000, 2))
    labels = rng.random(len(features)) < sigmoid(features @ [2, -0.1] + 4)
    model = Logistic.fit(features, labels, penalty=0.01)
    assert [*model.weights, model.bias] == pytest.approx([2, -0.1, 4], rel=0.06)


def test_co_training_generalizes_content_view_to_unlabelled_topics(spark):
    # Four topics with disjoint vocabularies. Only the first two are labelled; the other two share
    # their sources with the labelled topics.
    rng = random.Random(15)
    sources = ["library", "farm"]
    topics = [WORDS[start : start + 98] for start in range(1000, 1400, 100)]
    rows = [
        (n, " ".join(rng.choices(topics[n % 4], k=80)), sources[n % 2])
        for n in range(800)
    ]
    pages_df = make_df(spark, "doc_id long, text string, source string", rows)
    labels_df = make_labels(spark, [(n, 1 - n % 2) for n in range(600) if n % 4 < 2])

    def compute_scores(exchanges: int):
        scores_df = score_quality(
            pages_df, labels_df, training=CoTrainingConfig(exchanges=exchanges)
        )
        return scores_df.toPandas().set_index("doc_id").sort_index()

    baseline = compute_scores(0)
    co_trained = compute_scores(2)
    assert co_trained.kept.tolist() == [True, False] * 400
    assert (
        co_trained.content_score[3::4].max()
        < 0.1
        < baseline.content_score[3::4].median()
    )
    assert (
        co_trained.content_score[2::4].min()
        > 0.9
        > baseline.content_score[2::4].median()
    )


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    labels_df = make_labels(
        spark, [(4, 1), (7, 1), (8, 0), (0, 0), (None, 0), (2, None)]
    )
    actual = collect_sorted(
        score_quality(odd_docs, labels_df, training=CoTrainingConfig(exchanges=1))
    )
    assert [row[0] for row in actual] == list(EDGE_CASE_TEXTS)
    assert all(0 < score < 1 for row in actual for score in row[1:4])
    assert score_quality(no_docs, labels_df).isEmpty()


def test_single_class_labels_keep_all_pages(spark, odd_docs):
    scores_df = score_quality(
        odd_docs.select("doc_id", "text"), make_labels(spark, [(8, 0)])
    )
    assert set(collect_sorted(scores_df, "score", "kept")) == {(1.0, True)}
