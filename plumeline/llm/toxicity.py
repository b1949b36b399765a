"""Toxic passage detection using maximal-scoring segments of token log-odds.

1. Words and stems that indicate toxicity (markers) are scored by log-odds under a Dirichlet prior
   (Monroe, Colaresi and Quinn, "Fightin' words", 2008). All other tokens score slightly negative.
2. A single pass finds every maximal-scoring segment of a text (Ruzzo and Tompa, ISMB 1999), so a
   short passage is found regardless of the length of the surrounding text.
3. Segment scores in clean texts follow an extreme-value distribution (Karlin and Altschul,
   PNAS 1990 and 1993). This null distribution tests significance and makes segments comparable.
4. The sum over a document's significant passages is calibrated into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.llm.batches import Columns, map_texts
from plumeline.llm.documents import sample_labels, select_texts
from plumeline.llm.logistic import Logistic, sigmoid
from plumeline.llm.minhash import Banding, signatures
from plumeline.llm.ragged import Ragged, distinct, find_sorted, run_starts
from plumeline.llm.words import ALPHANUMERIC_TABLE, Words, hash_spans
from plumeline.workspace import Workspace, checkpoint

# Prefix lengths in bytes, used as stems in addition to the full word to cover inflected forms.
STEM_BYTES = (4, 5, 6)

_PASSAGES_TYPE = "array<struct<start: int, end: int, score: double, p_value: double>>"
_COUNTS = ("clean", "toxic", "toxic_documents")

Segment = tuple[int, int, float]


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training on at most `max_labels` labelled documents.

    The model keeps the top `max_markers` markers, whose toxicity odds must be at least `min_odds`
    times the base odds. `chance_markers` bounds the expected number of false-positive markers.
    `prior` is the Dirichlet prior's weight, in pseudocounts per form. `gap` is the penalty for
    each non-marker token, and `max_p_value` is the significance threshold for passages.
    """

    max_labels: int = 50_000
    max_markers: int = 200_000
    min_odds: float = 10.0
    chance_markers: float = 20.0
    prior: float = 2.0
    gap: float = 0.05
    max_p_value: float = 0.2


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> DataFrame:
    """Return each `doc_id` with its toxicity probability `score` and its significant `passages`.

    `labels` has `doc_id` and `label` (1 for toxic); see `sample_labels` for invalid labels. A score
    depends only on the text. Each passage has `start` and `end` token offsets, a `score` and a
    `p_value`. Tokens are runs of letters, digits and non-ASCII characters. Ties between segments
    go to the shorter one. If training finds no markers, all scores are 0.

    Null and empty texts have no passages and get the lowest score. Long texts are not truncated.
    Rows are deduplicated by `doc_id`, rows with a null id are dropped, and other columns are
    ignored. Empty input produces no rows.
    """
    texts = select_texts(docs).withColumn("text", F.lower("text"))
    with Workspace(docs.sparkSession) as workspace:
        sampled_labels = checkpoint(sample_labels(labels, texts, config.max_labels))
        labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
        examples = _drop_near_duplicates(workspace.stage(labelled, "examples"))
        lexicon = docs.sparkSession.sparkContext.broadcast(
            Lexicon.fit(examples, config)
        )
        null_model, calibration = _calibrate(examples, lexicon, config)

    def score_chunk(chunk: pa.RecordBatch, texts: Ragged) -> Columns:
        passages = [
            null_model.significant(*result) for result in lexicon.value.segments(texts)
        ]
        features = np.array(
            [[_log_total_surprisal(doc_passages)] for doc_passages in passages]
        )
        return chunk["doc_id"], sigmoid(calibration.log_odds(features)), passages

    return map_texts(
        texts, score_chunk, f"doc_id long, score double, passages {_PASSAGES_TYPE}"
    )


def find_maximal_segments(
    positions: list[int], scores: list[float], gap: float
) -> list[Segment]:
    """Return all maximal-scoring segments as `(start, end, score)`, in linear time.

    Tokens at the ascending `positions` have the given positive `scores`; all others score `-gap`.
    """
    # Each entry holds a segment's start and end, the cumulative scores at both, and the index of
    # the nearest earlier entry with a lower starting total, so the search can skip those between.
    stack: list[tuple[int, int, float, float, int]] = []
    total, cursor = 0.0, 0
    for position, score in zip(positions, scores):
        low = total - gap * (position - cursor)
        start, total, cursor = position, low + score, position + 1
        link = len(stack) - 1
        while True:
            while link >= 0 and stack[link][2] >= low:
                link = stack[link][4]
            if link < 0 or stack[link][3] >= total:
                break
            start, _, low, _, next_link = stack[link]
            del stack[link:]
            link = next_link
        stack.append((start, cursor, low, total, link))
    return [(start, end, high - low) for start, end, low, high, _ in stack]


@dataclass(frozen=True)
class Lexicon:
    """Candidate toxicity markers: sorted word and stem hashes (`forms`), out of `tested` in total.

    The rows of `counts` are each form's clean count, toxic count and toxic document frequency. A
    document contributes one count per distinct word with that form, so all inflections count
    towards their stem while repeating a word adds nothing.
    """

    forms: np.ndarray
    counts: np.ndarray
    base_odds: float
    tested: int
    training: ToxicityTrainingConfig

    @classmethod
    def fit(cls, examples: DataFrame, config: ToxicityTrainingConfig) -> "Lexicon":
        schema = (
            "form long, clean long, toxic long, toxic_documents long, most_clean long"
        )
        sums = [F.sum(name).alias(name) for name in _COUNTS]
        by_form = map_texts(examples, _count_forms, schema).groupBy("form")
        totals = by_form.agg(*sums, F.max("most_clean").alias("most_clean"))
        totals = checkpoint(totals.where("clean + toxic > 1"))
        has_support = F.col("toxic_documents") > 1
        total_clean, total_toxic, _, n_tested = totals.agg(
            *sums, F.count_if(has_support)
        ).first()
        if not total_clean or not n_tested:
            return cls(
                np.empty(0, np.int64), np.empty((3, 0), np.int64), 1.0, 1, config
            )

        # For leave-one-out scoring, also keep forms that qualify with one clean example held out.
        base_odds = total_toxic / total_clean
        min_toxic = (F.col("clean") - F.col("most_clean")) * base_odds * config.min_odds
        candidates = totals.where(has_support & (F.col("toxic") > min_toxic))
        top_candidates = candidates.orderBy(F.desc("toxic"), "form").limit(
            config.max_markers
        )
        table = top_candidates.toArrow().sort_by("form")
        counts = np.array([table[name].to_numpy() for name in _COUNTS])
        return cls(table["form"].to_numpy(), counts, base_odds, n_tested, config)

    @property
    def n_markers(self) -> int:
        return int(np.count_nonzero(self._log_odds(*self.counts)))

    def segments(
        self, texts: Ragged, train_labels: np.ndarray | None = None
    ) -> Iterator[tuple[int, list[Segment]]]:
        """Yield each text's token count and segments. A token takes the top score of its forms.

        With `train_labels`, scoring is leave-one-out: each example's own counts are excluded.
        """
        tokens, forms = _tokenise(texts)
        form_indices = np.array([find_sorted(self.forms, form) for form in forms])
        in_lexicon = (form_indices >= 0).any(axis=0)[tokens.values]
        matched = tokens.where(in_lexicon)
        max_scores = np.zeros(len(matched.values))
        for indices in form_indices[:, matched.values]:
            found = indices >= 0
            counts = self.counts[:, indices[found]]
            if train_labels is not None:
                counts = counts - _per_document_counts(
                    matched.where(found), indices[found], train_labels
                )
            max_scores[found] = np.maximum(max_scores[found], self._log_odds(*counts))

        log_odds = np.zeros(len(in_lexicon))
        log_odds[in_lexicon] = max_scores
        for scores in Ragged(log_odds, tokens.offsets):
            hits = scores.nonzero()[0]
            segments = find_maximal_segments(
                hits.tolist(), scores[hits].tolist(), self.training.gap
            )
            yield len(scores), segments

    def _log_odds(
        self, clean: np.ndarray, toxic: np.ndarray, toxic_docs: np.ndarray
    ) -> np.ndarray:
        """Return log-odds ratios, or 0 if weak, insignificant or in under two toxic documents."""
        prior = self.training.prior
        base_rate = self.base_odds / (1 + self.base_odds)
        odds_ratio = (
            (toxic + prior * base_rate)
            / (clean + prior * (1 - base_rate))
            / self.base_odds
        )
        total = clean + toxic
        log_likelihood_ratio = toxic * np.log(toxic / (total * base_rate))
        log_likelihood_ratio += clean * np.log(
            np.maximum(clean, 1) / (total * (1 - base_rate))
        )
        is_significant = log_likelihood_ratio >= math.log(
            self.tested / self.training.chance_markers
        )
        is_marker = (
            is_significant & (odds_ratio >= self.training.min_odds) & (toxic_docs > 1)
        )
        return np.where(is_marker, np.log(odds_ratio), 0.0)


@dataclass(frozen=True)
class ChanceLaw:
    """The null distribution of segment scores in clean text.

    The expected number of segments per token above a score is
    `rate * exp(-decay * (score - floor))`. The maximum score of a clean text therefore follows a
    Gumbel distribution whose location depends on the text's length.
    """

    rate: float
    decay: float
    floor: float
    max_p_value: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, n_tokens: int, config: ToxicityTrainingConfig
    ) -> "ChanceLaw":
        """Fit to clean segment scores plus a pseudo-observation with decay 1, as log-odds imply."""
        floor = math.log(config.min_odds)
        count = len(scores) + 1
        decay = count / (np.sum(scores - floor) + 1)
        return cls(count / (n_tokens + 1), float(decay), floor, config.max_p_value)

    def significant(self, n_tokens: int, segments: list[Segment]) -> list[tuple]:
        """Return the segments that are significant for a text of this length, with p-values."""
        passages = []
        for start, end, score in segments:
            expected = (
                self.rate * n_tokens * math.exp(-self.decay * (score - self.floor))
            )
            passages.append((start, end, score, -math.expm1(-expected)))
        return [passage for passage in passages if passage[3] <= self.max_p_value]


def _log_total_surprisal(passages: list[tuple]) -> float:
    """Return the total surprisal, log-scaled because long passages have extreme p-values."""
    return math.log1p(sum(-math.log(max(p_value, 1e-300)) for *_, p_value in passages))


def _calibrate(
    examples: DataFrame, lexicon: Broadcast, config: ToxicityTrainingConfig
) -> tuple[ChanceLaw, Logistic]:
    """Fit the null distribution and the probability calibration on leave-one-out scores."""

    def find_segments(chunk: pa.RecordBatch, texts: Ragged) -> Columns:
        results = list(lexicon.value.segments(texts, chunk["label"].to_numpy()))
        return chunk["doc_id"], chunk["label"], *map(list, zip(*results))

    segments_type = "array<struct<start: int, end: int, score: double>>"
    schema = f"doc_id long, label int, n_tokens long, segments {segments_type}"
    scored = checkpoint(map_texts(examples, find_segments, schema))
    clean = scored.where("label = 0")
    max_scores = (
        clean.select(F.array_max("segments.score")).toArrow()[0].drop_null().to_numpy()
    )
    null_model = ChanceLaw.fit(
        np.sort(max_scores), clean.agg(F.sum("n_tokens")).first()[0] or 0, config
    )
    n_markers = lexicon.value.n_markers
    log_event(
        "toxicity_learned",
        markers=n_markers,
        rate=null_model.rate,
        decay=null_model.decay,
    )
    if not n_markers:
        return null_model, Logistic(np.zeros(1), -math.inf)

    # Safe to collect: there are at most `max_labels` examples.
    rows = sorted(
        (
            row.doc_id,
            row.label,
            _log_total_surprisal(null_model.significant(row.n_tokens, row.segments)),
        )
        for row in scored.collect()
    )
    _, labels, features = map(np.array, zip(*rows))
    return null_model, Logistic.calibration(features[:, None], labels)


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier examples, whose rare words would become false markers."""
    signatures_df = signatures(
        examples, shingle_words=5, banding=Banding(parts=8, hashes_per_part=3)
    )
    bands = signatures_df.select("doc_id", F.explode("parts").alias("part"))
    with_min_id = bands.withColumn(
        "first", F.min("doc_id").over(Window.partitionBy("part"))
    )
    duplicates = checkpoint(
        with_min_id.where("first < doc_id").select("doc_id").distinct()
    )
    return examples.join(F.broadcast(duplicates), "doc_id", "left_anti")


def _tokenise(texts: Ragged) -> tuple[Ragged, list[np.ndarray]]:
    """Return the tokens as indices into the distinct words, and those words' hashed forms."""
    words = Words.of(texts, ALPHANUMERIC_TABLE)
    word_hashes, tokens = distinct(words.hashes().values)
    word_positions = np.empty(len(word_hashes), np.int64)
    word_positions[tokens] = np.arange(len(tokens))
    starts = words.starts[word_positions]
    lengths = words.lengths[word_positions]
    stem_hashes = [
        hash_spans(words.data, starts, np.minimum(lengths, n)) + n for n in STEM_BYTES
    ]
    return Ragged(tokens, words.offsets), [
        form.view(np.int64) for form in (word_hashes, *stem_hashes)
    ]


def _count_forms(chunk: pa.RecordBatch, texts: Ragged) -> Columns:
    """Return each form with its `Lexicon.counts` and its maximum count in any one clean text."""
    tokens, forms = _tokenise(texts)
    labels, results = chunk["label"].to_numpy(), []
    words = np.sort(tokens.rows() << 32 | tokens.values)
    rows, words = np.divmod(words[run_starts(words)], 1 << 32)
    for form in forms:
        unique_forms, word_to_form = distinct(form)
        pairs, occurrences = np.unique(
            word_to_form[words].astype(np.int64) << 32 | rows, return_counts=True
        )
        is_toxic = labels[pairs & 0xFFFFFFFF]
        starts = run_starts(pairs >> 32)
        counts = _counts_by_label(occurrences, is_toxic)
        totals = np.add.reduceat(counts, starts, axis=1)
        results.append((unique_forms, *totals, np.maximum.reduceat(counts[0], starts)))
    return [np.concatenate(column) for column in zip(*results)]


def _per_document_counts(
    tokens: Ragged, forms: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return, for each token, its document's contribution to the counts of its form."""
    rows = tokens.rows()
    _, first_indices = np.unique(rows << 32 | tokens.values, return_index=True)
    _, pair_ids = np.unique(rows << 32 | forms, return_inverse=True)
    return _counts_by_label(
        np.bincount(pair_ids[first_indices])[pair_ids], labels[rows]
    )


def _counts_by_label(occurrences: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Split per-document `occurrences` of a form by label, in the layout of `Lexicon.counts`."""
    return np.array([occurrences * (1 - is_toxic), occurrences * is_toxic, is_toxic])
