"""Tests for Bloom filter error bounds and language model scores against an exact-count model."""

import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumeline.llm.bloom import LogFrequencyFilter, LogScale
from plumeline.llm.language_model import LanguageModel
from plumeline.llm.queries import language_model_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, WORDS, documents
from tests.support import assert_same_rows, collect_sorted

END = None


class ReferenceModel:
    """In-memory n-gram model that applies the `LanguageModel` formulas to exact counts."""

    def __init__(self, texts, order: int = 2, strength: float = 20.0):
        self.order, self.strength = order, strength
        self.after: dict[tuple, Counter] = {(): Counter()}
        for text in texts:
            for contexts, word in self.events(text):
                for context in contexts:
                    self.after.setdefault(context, Counter())[word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }

    def events(self, text: str):
        tokens = [END, *text.encode().lower().split(), END]
        for position in range(1, len(tokens)):
            lengths = range(min(self.order, position + 1))
            yield [tuple(tokens[position - n : position]) for n in lengths], tokens[
                position
            ]

    def row(self, text: str) -> tuple[int, int, float, float]:
        """Return `(n_tokens, n_known, base_score, score)` for the text."""
        unigrams, rows = self.after[()], []
        for (_, *contexts), word in self.events(text):
            base_prob = prob = (unigrams[word] + 0.1) / (
                self.totals[()] + 0.1 * (len(unigrams) + 1)
            )
            for context in filter(self.after.get, contexts):
                next_word_counts = self.after[context]
                backoff_mass = (len(next_word_counts) + self.strength) * prob
                discounted_count = max(next_word_counts[word] - 1, 0)
                prob = (discounted_count + backoff_mass) / (
                    self.totals[context] + self.strength
                )
            rows.append((1, word in unigrams, math.log10(base_prob), math.log10(prob)))
        return tuple(map(sum, zip(*rows)))


def generate_markov_texts(count: int) -> list[str]:
    """Generate texts from a Markov chain in which each word has three likely successors."""
    rng, texts = random.Random(11), []
    for _ in range(count):
        word_ids = [rng.randrange(300)]
        for _ in range(60):
            if rng.random() < 0.9:
                word_ids.append((7 * word_ids[-1] + rng.randrange(3)) % 300)
            else:
                word_ids.append(rng.randrange(2900))
        texts.append(" ".join(WORDS[word_id] for word_id in word_ids))
    return texts


@pytest.mark.parametrize("precision", [0, 2])
def test_log_scale_round_trips_counts_within_quantization_error(spark, precision):
    scale, count = LogScale(precision), F.col("id")
    counts_df = spark.range(1, 2000).union(spark.range(2**50 - 2, 2**50 + 2))
    rows = collect_sorted(
        counts_df.select(count, scale.level(count), scale.rounded(count))
    )
    exact, levels, rounded = map(np.array, zip(*rows))
    assert np.array_equal(scale.count(levels), rounded)
    assert np.abs(rounded / exact - 1).max() <= 0.5 ** (precision + 1)
    assert set(np.diff(levels[:1999], prepend=0)) == {0, 1}


def test_bloom_filter_never_undercounts_and_rarely_overcounts(spark):
    entries_df = spark.range(600_000).selectExpr(
        "xxhash64(id) AS key", "int(id % 3 + 1) AS level"
    )
    bloom = LogFrequencyFilter.build(entries_df, items=1_200_000)
    keys, levels = (column.to_numpy() for column in entries_df.toArrow())
    assert len(bloom.cells) > 1 and (bloom.levels(keys) >= levels).all()
    assert (
        np.mean(bloom.levels(keys) > levels)
        < 0.007
        > np.mean(bloom.levels(keys + 1) > 0)
    )


@pytest.mark.parametrize(
    ("order", "bounds"),
    [(2, {}), (3, {"max_filter_bytes": 8000, "max_common_words": 100})],
)
def test_scores_approximate_reference_regardless_of_broadcast_limits(
    spark, order, bounds
):
    texts = generate_markov_texts(330)
    model = LanguageModel.train(documents(spark, texts[30:]), order, **bounds)
    assert model.counts.value.cells.nbytes <= bounds.get("max_filter_bytes", math.inf)
    assert (model.overflow is not None) == bool(bounds)

    reference = ReferenceModel(texts[30:], order)
    expected = np.array([reference.row(text) for text in texts[:30]])
    actual = np.array(collect_sorted(model.score(documents(spark, texts[:30]))))[:, 1:]
    assert actual[:, :3] == pytest.approx(expected[:, :3], rel=1e-12)
    assert actual[:, 3] == pytest.approx(expected[:, 3], rel=0.08)
    assert actual[:, 3].sum() > 0.7 * actual[:, 2].sum()


@pytest.mark.parametrize("order", [2, 3])
def test_overflow_join_and_filter_lookup_give_same_scores(spark, order):
    texts = generate_markov_texts(120)
    join_model = LanguageModel.train(
        documents(spark, texts[2:]), order, max_filter_bytes=0
    )
    entries = join_model.overflow.toArrow()
    large_filter = LogFrequencyFilter(np.zeros((1, 1 << 20), np.uint64))
    large_filter.add(entries["key"].to_numpy(), entries["level"].to_numpy())
    filter_model = replace(
        join_model, counts=spark.sparkContext.broadcast(large_filter), overflow=None
    )
    docs_df = documents(spark, texts[:3])
    assert_same_rows(
        collect_sorted(join_model.score(docs_df)),
        collect_sorted(filter_model.score(docs_df)),
    )


def test_filter_false_positives_do_not_mask_overflow_counts(spark):
    docs_df = documents(spark, generate_markov_texts(100))
    model = LanguageModel.train(docs_df, max_filter_bytes=0)
    keys = model.overflow.toArrow()["key"].to_numpy()
    false_positive_filter = LogFrequencyFilter(np.zeros((1, 1 << 20), np.uint64))
    false_positive_filter.add(keys, np.ones(len(keys), int))
    patched_model = replace(
        model, counts=spark.sparkContext.broadcast(false_positive_filter)
    )
    assert_same_rows(
        collect_sorted(patched_model.score(docs_df)),
        collect_sorted(model.score(docs_df)),
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = LanguageModel.train(odd_docs)
    reference = ReferenceModel(EDGE_CASE_TEXTS.values(), order=1)
    actual = collect_sorted(model.score(odd_docs))
    assert_same_rows(
        [row[:4] for row in actual],
        [(n, *reference.row(t)[:3]) for n, t in EDGE_CASE_TEXTS.items()],
    )
    assert all(-math.inf < row[4] < 0 for row in actual)
    assert model.score(no_docs).isEmpty()

    untrained_scores_df = LanguageModel.train(no_docs).score(
        odd_docs.where("doc_id = 2")
    )
    assert_same_rows(untrained_scores_df.collect(), [(2, 2, 0, 0.0, 0.0)])


def test_ngram_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    scores = language_model_scores(spark, sample_dir).toPandas()
    assert (scores.train_tokens == scores.n_tokens[~scores.held_out].sum()).all()
    held_out = scores[scores.held_out]
    assert held_out.score.sum() > held_out.base_score.sum()
