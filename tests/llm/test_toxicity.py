"""Tests for maximal segment search against brute force, and toxicity scores on held-out documents."""

import os
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm.documents import load_documents
from plumeline.llm.queries import toxicity_scores
from plumeline.llm.ragged import Ragged
from plumeline.llm.toxicity import (
    ChanceLaw,
    Lexicon,
    ToxicityTrainingConfig,
    find_maximal_segments,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_labels, generate_text
from tests.support import make_df, collect_sorted

# Synthetic toxic terms for testing.
INSULTS = ["zorkface", "zorking", "zorked", "blargh", "snivvel"]


def reference_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    best = max(((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=[0])
    if best[0] <= 0:
        return []
    score, _, a, b = best
    return [
        *reference_segments(scores, start, a),
        (a, b, score),
        *reference_segments(scores, b, end),
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_reference(scores):
    hits = [position for position, score in enumerate(scores) if score > 0]
    actual = find_maximal_segments(hits, [scores[position] for position in hits], gap=2)
    assert actual == reference_segments(scores, 0, len(scores))


def test_null_distribution_gives_calibrated_p_values_on_random_scores():
    rng = np.random.default_rng(12)
    config = ToxicityTrainingConfig(max_p_value=0.02)

    def sample_segments() -> list[tuple]:
        hits = np.flatnonzero(rng.random(500) < 0.0004)
        scores = np.log(config.min_odds) + rng.exponential(2, len(hits))
        return find_maximal_segments(hits, scores, 0.05)

    max_scores = [
        max(score for *_, score in segments)
        for _ in range(4000)
        if (segments := sample_segments())
    ]
    null_dist = ChanceLaw.fit(np.array(max_scores), 4000 * 500, config)
    assert (
        0.01
        < np.mean(
            [bool(null_dist.significant(500, sample_segments())) for _ in range(4000)]
        )
        < 0.03
    )


def test_unlabelled_and_edge_case_documents_are_scored_on_text_only(spark, odd_docs):
    rng = random.Random(13)

    def generate_toxic_text() -> str:
        return " ".join(
            f"{rng.choice(INSULTS)} {generate_text(rng, 3)}" for _ in range(3)
        )

    texts = {
        n: f"{generate_text(rng, 80)} {generate_toxic_text() if n % 5 == 0 else ''}"
        for n in range(100, 500)
    }
    texts[500] = (
        f"{generate_text(rng, 3000)} BLARGH, zorkish! {generate_text(rng, 3000)} snivvel snivvel"
    )
    texts[505] = texts[100]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(100, 400)),
        (None, 1),
        (2, None),
        (3, 0),
        (3, 1),
    ]
    docs_df = odd_docs.unionByName(documents(spark, texts), allowMissingColumns=True)

    rows_by_id = {
        row.doc_id: row
        for row in score_toxicity(docs_df, make_labels(spark, labels)).collect()
    }

    assert rows_by_id.keys() == texts.keys() | EDGE_CASE_TEXTS.keys()
    assert {n for n, row in rows_by_id.items() if row.score >= 0.5} == set(
        range(100, 506, 5)
    )
    assert [passage[:2] for passage in rows_by_id[500].passages] == [
        (3000, 3002),
        (6002, 6004),
    ]
    assert rows_by_id[505].score == rows_by_id[100].score < 1
    assert 0 < rows_by_id[-1].score == rows_by_id[0].score < 0.1


def test_leave_one_out_scores_match_lexicon_fitted_without_the_example(spark):
    rng = random.Random(18)
    config = ToxicityTrainingConfig(min_odds=2)
    insults = [" ".join(rng.choices(INSULTS, k=4)) for _ in range(8)]
    rows = [(f"{generate_text(rng, 30)} {insult}", 1) for insult in insults]
    rows += [
        ("zorkish zorky zorkish", 0),
        *((generate_text(rng, 30), 0) for _ in range(40)),
        ("", 0),
    ]

    def fit_lexicon(examples: list[tuple]) -> Lexicon:
        return Lexicon.fit(make_df(spark, "text string, label int", examples), config)

    full_lexicon = fit_lexicon(rows)
    texts, labels = zip(*rows)
    leave_one_out = list(
        full_lexicon.segments(Ragged.of_bytes(pa.array(texts)), np.array(labels))
    )
    for n in (0, 8):
        refit_lexicon = fit_lexicon(rows[:n] + rows[n + 1 :])
        refit_lexicon = replace(
            refit_lexicon, base_odds=full_lexicon.base_odds, tested=full_lexicon.tested
        )
        (expected,) = refit_lexicon.segments(Ragged.of_bytes(pa.array([texts[n]])))
        assert expected == leave_one_out[n] and expected[1]


def test_high_recall_and_low_false_positive_rate_with_400_labels(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = pd.read_parquet(f"{data_dir}/labels.parquet", columns=["doc_id", "toxic"])
    train_labels = labels.sample(400, random_state=0)
    scores_df = score_toxicity(
        load_documents(spark, data_dir),
        make_labels(spark, train_labels.values.tolist()),
    )
    eval_set = (
        scores_df.select("doc_id", "score")
        .toPandas()
        .merge(labels.drop(train_labels.index))
    )
    positive_rates = (eval_set.score >= 0.5).groupby(eval_set.toxic).mean()
    assert positive_rates[1] >= 0.85 and positive_rates[0] <= 0.015


def test_meets_minimum_recall_with_ten_toxic_examples(spark, sample_dir):
    scores = toxicity_scores(spark, sample_dir).toPandas()
    eval_set = scores.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    positive_rates = eval_set.predicted.groupby(eval_set.toxic).mean()
    assert positive_rates[1] >= 0.4 and positive_rates[0] <= 0.03


@pytest.mark.parametrize(
    "labels", [[], [(2, 1), (9, 1)]], ids=["no labels", "one class"]
)
def test_scores_are_zero_when_no_toxic_terms_are_learned(spark, odd_docs, labels):
    scores_df = score_toxicity(odd_docs, make_labels(spark, labels))
    assert collect_sorted(scores_df) == [
        (doc_id, 0.0, []) for doc_id in EDGE_CASE_TEXTS
    ]


def test_handles_empty_input(spark, no_docs):
    assert score_toxicity(no_docs, make_labels(spark, [(1, 1)])).isEmpty()
