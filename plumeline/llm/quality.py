"""Document quality classifier, co-trained on two feature views.

See Blum and Mitchell, "Combining labeled and unlabeled data with co-training" (COLT 1998). The
*content* view uses bag-of-words features. The *metadata* view has no lexical features: only source,
language, size and layout. In each round, each view pseudo-labels its high-confidence documents to
train the other. The text is scanned once; all later passes read compact feature vectors.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.llm.batches import Columns, map_batches, map_texts
from plumeline.llm.documents import sample_rows, sample_labels, select_texts
from plumeline.llm.logistic import Logistic, sigmoid
from plumeline.llm.ragged import Ragged
from plumeline.llm.words import GOLDEN_GAMMA, Words, translate
from plumeline.schemas import quoted
from plumeline.workspace import Workspace, checkpoint

# Feature vector size for each view, at one byte per feature.
VIEW_DIMENSIONS = {"content": 1024, "metadata": 256}

_PENALTIES = {"content": 0.01 * 255**2, "metadata": 0.3 * 255**2}
_FOLDS = 4
_BINS_PER_MEASURE = 16

# Byte lookup tables for the layout ratios: newlines, uppercase letters, digits and punctuation.
_CHAR_CLASS_TABLES = [
    bytes(chr(code) in char_class for code in range(256))
    for char_class in ("\n", string.ascii_uppercase, string.digits, string.punctuation)
]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training parameters. The limits bound the training data collected to the driver.

    At most `max_labels` labelled documents are used, and `exchanges` is the number of rounds. In
    each round, a view samples from all documents whose predicted class has a probability of at
    least `confidence`. The sample is capped at both `max_pseudo_labels` and the number of
    ground-truth labels, and follows the ground-truth class distribution.
    """

    max_labels: int = 10_000
    exchanges: int = 3
    max_pseudo_labels: int = 1_000
    confidence: float = 0.9


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    metadata_columns: Sequence[str] = ("source", "lang"),
    training: CoTrainingConfig = CoTrainingConfig(),
) -> DataFrame:
    """Return each `doc_id` with its probability of good quality, overall (`score`) and per view.

    `labels` has `doc_id` and `label` (1 for good, 0 for bad); see `sample_labels` for edge cases.
    `kept` is true for scores of at least 0.5. If either class has no labels, no model can be
    trained and all scores are 1.

    Null, empty and long texts are scored normally. Null or missing `metadata_columns` are treated
    as a separate category. Rows are deduplicated by id, null ids are dropped, other columns are
    ignored, and empty input returns no rows.
    """
    values = [
        F.col(quoted(name)) if name in docs.columns else F.lit(None)
        for name in metadata_columns
    ]
    tags = [
        F.xxhash64(F.lit(name), value.cast("string"))
        for name, value in zip(metadata_columns, values)
    ]
    tagged_docs = select_texts(docs, F.array(*tags).cast("array<long>").alias("tags"))
    with Workspace(docs.sparkSession) as workspace:
        extracted = map_texts(
            tagged_docs,
            _extract_features,
            "doc_id long, content binary, metadata binary",
        )
        features = workspace.stage(extracted, "features")
        labelled = _Examples.fetch(
            features, sample_labels(labels, features, training.max_labels)
        )
        if len(set(labelled.labels)) < 2:
            log_event("quality_not_learned", labels=len(labelled.labels))
            defaults = [
                F.lit(1.0).alias(name)
                for name in ("score", "content_score", "metadata_score")
            ]
            scores = features.select("doc_id", *defaults)
        else:
            scores = _compute_calibrated_scores(
                features, _co_train(features, labelled, training)
            )
        return checkpoint(scores.withColumn("kept", F.col("score") >= 0.5))


def _extract_features(chunk: pa.RecordBatch, texts: Ragged) -> Columns:
    words = Words.of(texts)
    tags = chunk["tags"].flatten().to_numpy().reshape(len(texts), -1)
    views = _content_features(words), _metadata_features(texts, words, tags)
    quantized = [np.rint(255 * view).astype(np.uint8) for view in views]
    ragged_views = [
        Ragged.of_lengths(view.ravel(), np.full(*view.shape)) for view in quantized
    ]
    return chunk["doc_id"], *(view.to_binary() for view in ragged_views)


def _content_features(words: Words) -> np.ndarray:
    """Return square-root term frequencies of hashed words and suffixes.

    Bucket 0 is reserved for consecutive repeats of a word.
    """
    n_features = VIEW_DIMENSIONS["content"]
    hashes = words.hashes()
    ends = words.starts + words.lengths
    last_byte = words.data[ends - 1]
    prev_byte = words.data[np.maximum(ends - 2, words.starts)]
    suffixes = prev_byte.astype(np.uint64) << 8 | last_byte
    rows = hashes.rows()
    counts = np.zeros(len(hashes) * n_features, np.int64)
    for terms in (hashes.values, suffixes * GOLDEN_GAMMA):
        buckets = ((terms >> 32) * np.uint64(n_features - 1) >> 32).astype(np.int64) + 1
        counts += np.bincount(rows * n_features + buckets, minlength=len(counts))
    is_repeat = (np.diff(hashes.values) == 0) & (np.diff(rows) == 0)
    counts[::n_features] = np.bincount(rows[1:][is_repeat], minlength=len(hashes))
    frequencies = (
        counts.reshape(-1, n_features) / np.maximum(hashes.lengths, 1)[:, None]
    )
    return np.sqrt(np.minimum(frequencies, 1))


def _metadata_features(texts: Ragged, words: Words, tags: np.ndarray) -> np.ndarray:
    """Return layout features and hashed metadata tags.

    Layout measures are piecewise-linearly encoded over [0, 1] to allow nonlinear effects.
    """
    sizes = np.maximum(texts.lengths, 1)
    char_ratios = [
        texts.sums(translate(texts.values, table)) / sizes
        for table in _CHAR_CLASS_TABLES
    ]
    codec = pa.Codec("lz4_raw")
    measures = np.column_stack(
        [
            np.log2(sizes) / 20,
            np.log2(sizes / np.maximum(np.diff(words.offsets), 1)) / 6,
            [codec.compress(text).size for text in texts] / sizes,
            *np.sqrt(char_ratios),
        ]
    )
    bins = np.arange(_BINS_PER_MEASURE)
    binned = np.clip(len(bins) * measures[:, :, None] - bins, 0, 1)
    binned = binned.reshape(len(texts), -1)
    tag_features = np.zeros((len(texts), VIEW_DIMENSIONS["metadata"] - binned.shape[1]))
    np.put_along_axis(tag_features, tags % tag_features.shape[1], 0.25, axis=1)
    return np.hstack([binned, tag_features])


def _to_feature_matrix(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return Ragged.of_bytes(array).values.reshape(-1, VIEW_DIMENSIONS[view])


@dataclass(frozen=True)
class _Examples:
    """A bounded set of training examples with labels and both feature views, sorted by id."""

    table: pa.Table

    @classmethod
    def fetch(cls, features: DataFrame, labels: DataFrame) -> "_Examples":
        table = features.join(F.broadcast(labels), "doc_id").toArrow()
        return cls(table.sort_by([(name, "ascending") for name in labels.columns]))

    @property
    def labels(self) -> np.ndarray:
        return self.table["label"].to_numpy()


class _Learner:
    """Classifier for one view, fitted on ground-truth labels and the other view's pseudo-labels."""

    def __init__(self, view: str, labelled: _Examples):
        self.view = view
        self.real_labels = labelled.labels
        self._features = _to_feature_matrix(labelled.table[view], view)
        self._labels = labelled.labels
        self.model = self._fit(slice(None))

    def learn(self, pseudo_labelled: _Examples) -> None:
        vectors = _to_feature_matrix(pseudo_labelled.table[self.view], self.view)
        self._features = np.concatenate([self._features, vectors])
        self._labels = np.concatenate([self._labels, pseudo_labelled.labels])
        self.model = self._fit(slice(None))

    def unseen_log_odds(self) -> np.ndarray:
        """Return out-of-fold log-odds for each document with a ground-truth label."""
        folds = np.full(len(self._labels), -1)
        by_label = np.argsort(self.real_labels, kind="stable")
        folds[by_label] = np.arange(len(by_label)) % _FOLDS
        logits = np.zeros(len(folds))
        for fold in range(_FOLDS):
            logits[folds == fold] = self._fit(folds != fold).log_odds(
                self._features[folds == fold]
            )
        return logits[folds >= 0]

    def _fit(self, rows: slice | np.ndarray) -> Logistic:
        return Logistic.fit(
            self._features[rows], self._labels[rows], _PENALTIES[self.view]
        )


def _co_train(
    features: DataFrame, labelled: _Examples, training: CoTrainingConfig
) -> list[_Learner]:
    learners = [_Learner(view, labelled) for view in VIEW_DIMENSIONS]
    used_ids = labelled.table["doc_id"].to_numpy()
    scale = min(1, training.max_pseudo_labels / len(used_ids))
    class_quotas = (np.bincount(labelled.labels) * scale).astype(int).tolist()
    for round_num in range(1, training.exchanges + 1):
        candidates = checkpoint(
            _select_pseudo_labels(features, learners, used_ids, training.confidence)
        )
        samples = [
            sample_rows(
                candidates.where(
                    (candidates.teacher == view) & (candidates.label == label)
                ),
                total,
                class_quotas[label],
                round_num,
            )
            for view, label, total in candidates.groupBy("teacher", "label")
            .count()
            .collect()
        ]
        if not samples:
            break
        examples = _Examples.fetch(features, reduce(DataFrame.union, samples)).table
        for learner in learners:
            learner.learn(
                _Examples(
                    examples.filter(examples["teacher"].to_numpy() != learner.view)
                )
            )
        used_ids = np.append(used_ids, examples["doc_id"].to_numpy())
        log_event(
            "pseudo_labels_exchanged", exchange=round_num, labels=examples.num_rows
        )
    return learners


def _select_pseudo_labels(
    features: DataFrame,
    learners: list[_Learner],
    used_ids: np.ndarray,
    min_confidence: float,
) -> DataFrame:
    """Return each `teacher` view's high-confidence `label` for documents not in `used_ids`.

    Documents with conflicting high-confidence predictions are excluded for both views.
    """
    models = {learner.view: learner.model for learner in learners}

    def predict_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            logits = np.array(
                [
                    model.log_odds(_to_feature_matrix(batch[v], v))
                    for v, model in models.items()
                ]
            )
            votes = np.sign(logits) * (sigmoid(np.abs(logits)) >= min_confidence)
            votes[:, np.isin(ids, used_ids) | (votes.prod(axis=0) < 0)] = 0
            for view, view_votes in zip(models, votes):
                confident = view_votes.nonzero()[0]
                yield ids[confident], [view] * len(confident), (
                    view_votes[confident] > 0
                ).astype(np.int32)

    return map_batches(
        features, predict_labels, "doc_id long, teacher string, label int"
    )


def _compute_calibrated_scores(
    features: DataFrame, learners: list[_Learner]
) -> DataFrame:
    """Score documents, calibrating each view and then their mean log-odds on out-of-fold data."""
    labels = learners[0].real_labels
    view_models = {}
    oof_logits = []
    for learner in learners:
        logits = learner.unseen_log_odds()[:, None]
        view_models[learner.view] = learner.model, (
            calibrator := Logistic.calibration(logits, labels)
        )
        oof_logits.append(calibrator.log_odds(logits))
    ensemble_calibrator = Logistic.calibration(
        np.mean(oof_logits, axis=0)[:, None], labels
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            logits = [
                calibrator.log_odds(
                    model.log_odds(_to_feature_matrix(batch[view], view))[:, None]
                )
                for view, (model, calibrator) in view_models.items()
            ]
            combined = ensemble_calibrator.log_odds(np.mean(logits, axis=0)[:, None])
            yield batch["doc_id"], *map(sigmoid, [combined, *logits])

    schema = "doc_id long, score double, content_score double, metadata_score double"
    return map_batches(features, score_batches, schema)
