"""Document scoring with an n-gram language model stored in a log-frequency Bloom filter.

Texts are split on ASCII whitespace, with A-Z lower-cased. Each document gets one end token, which
also serves as the context for its first word. Tokens are represented by 64-bit hashes.

The model discounts every count by one and assigns the discounted mass to the next lower order:

    P(w)     = (c(w) + 0.1) / (N + 0.1 * (V + 1))
    P(w | h) = (c(hw) - 1 + (t(h) + s) * P(w | shorter h)) / (r(h) + t(h) + s)

`t(h)` counts the distinct words following `h`, `r(h)` sums their `c(hw) - 1`, and `s` is a fixed
smoothing strength. Singleton n-grams therefore need no entry. All four kinds of counts are read by
probing the filter. `N` and `r(h)` sum the quantised counts, so that probabilities still sum to
approximately one.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.events import log_event
from plumeline.llm.batches import Columns, map_texts
from plumeline.llm.bloom import BITS_PER_ITEM, LogFrequencyFilter, LogScale, bit_length
from plumeline.llm.documents import select_texts
from plumeline.llm.ragged import Ragged, distinct, find_sorted, run_starts, span_indices
from plumeline.llm.shuffles import shuffles_freed
from plumeline.llm.words import Words
from plumeline.operators.joins import salted_join
from plumeline.workspace import Workspace

SMOOTHING = 0.1

_END_TOKEN = 0x454E442D4F462D54

# The key of an n-gram is 36 bits of its context followed by 28 bits of its last word.
_WORD_BITS = 28
_WORD_MASK = (1 << _WORD_BITS) - 1
_CONTEXT_MASK = (1 << 64 - _WORD_BITS) - 1


@dataclass(frozen=True)
class _CountKind:
    """A kind of count, with a `tag` that namespaces its keys and a quantisation `scale`."""

    tag: int
    scale: LogScale

    def entries(self, df: DataFrame, count_col: Column) -> DataFrame:
        """Build Bloom filter entries, each with its source `gram` and that n-gram's `magnitude`."""
        key = F.col("key").bitwiseXOR(self.tag)
        level = self.scale.level(count_col)
        return df.select(key.alias("key"), level.alias("level"), "gram", _magnitude())


_WORD = _CountKind(0, LogScale(1))
_NGRAM = _CountKind(1 << 60, LogScale(0))
_VARIETY = _CountKind(2 << 60, LogScale(0))
_REPEATS = _CountKind(3 << 60, LogScale(2))

_CountReader = Callable[[_CountKind, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model. Counts beyond the broadcast limits are joined from DataFrames."""

    order: int
    strength: float
    n_tokens: int
    n_words: int
    rounded_tokens: float
    counts: Broadcast
    overflow: DataFrame | None
    common_words: Broadcast
    rare_words: DataFrame

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 2,
        strength: float = 20.0,
        max_filter_bytes: int = 128 << 20,
        max_common_words: int = 1 << 20,
    ) -> "LanguageModel":
        """Train a model by counting all n-grams in `docs` up to `order`, which must be 2 or 3.

        The Bloom filter holds the most frequent entries that fit in `max_filter_bytes`. Exact
        counts for up to `max_common_words` words are also broadcast. Neither limit discards counts.
        Empty input gives a model that treats every token as unknown, with probability 1.
        """
        if order not in (2, 3):
            raise ValueError(f"the order must be 2 or 3, not {order}")
        spark = docs.sparkSession
        workspace = Workspace(docs.sparkSession)
        with shuffles_freed(spark):
            ngrams = workspace.stage(_count_ngrams(select_texts(docs), order), "grams")
            entries = _build_filter_entries(
                ngrams,
                workspace.stage(_compute_context_stats(ngrams, order), "contexts"),
            )
        capacity = 8 * max_filter_bytes // BITS_PER_ITEM
        min_magnitude, n_items, all_fit = _find_pruning_threshold(
            entries, F.sum("level"), capacity
        )
        bloom_filter = LogFrequencyFilter.build(
            entries.where(F.col("magnitude") >= min_magnitude), n_items
        )

        words = ngrams.where("n = 1").select("key", "count", _magnitude())
        is_common = (
            F.col("magnitude")
            >= _find_pruning_threshold(words, F.count("*"), max_common_words)[0]
        )
        common_words = (
            words.where(is_common).select("key", "count").toArrow().sort_by("key")
        )
        agg_exprs = (
            F.sum("count"),
            F.count("*"),
            F.sum(_WORD.scale.rounded(F.col("count"))),
        )
        n_tokens, n_words, rounded_tokens = (
            total or 0 for total in words.agg(*agg_exprs).first()
        )
        filter_bytes = bloom_filter.cells.nbytes
        log_event(
            "language_model_trained",
            tokens=n_tokens,
            filter_bytes=filter_bytes,
            whole=all_fit,
        )
        return cls(
            order,
            strength,
            n_tokens,
            n_words,
            rounded_tokens,
            counts=spark.sparkContext.broadcast(bloom_filter),
            overflow=(
                None if all_fit else entries.where(F.col("magnitude") < min_magnitude)
            ),
            common_words=spark.sparkContext.broadcast(
                [column.to_numpy() for column in common_words]
            ),
            rare_words=words.where(~is_common),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with its `score`, the log10 probability of its full text.

        Also returns `n_tokens`, `n_known` (tokens seen in training) and `base_score`, the unigram
        score from exact counts, which is a baseline for measuring the effect of context.

        A null or empty text contains only the end token. As in training, rows are deduplicated by
        id. Rows with a null id are dropped, and other columns are ignored. Empty input returns no
        rows.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        schema = """
            doc_id long, n_tokens long, n_known long, log_counts double, rare array<long>,
            score double
        """
        with Workspace(spark) as temp_workspace, shuffles_freed(spark):
            if self.overflow is not None:
                # No broadcast: the entries grow with the input and are already partitioned by id.
                texts = texts.join(
                    self._overflow_by_document(texts, temp_workspace), "doc_id", "left"
                )
            scored = Workspace(spark).stage(
                map_texts(texts, self._scorer(), schema), "scores"
            )

        rare_tokens = scored.select("doc_id", F.explode("rare").alias("key"))
        matched = salted_join(
            rare_tokens, self.rare_words, ["key"], ["doc_id"], "inner"
        )
        # Cast to decimal so that the sum does not depend on row order.
        gain = F.log10(F.col("count") / SMOOTHING + 1).cast("decimal(18, 15)")
        rare_stats = matched.groupBy("doc_id").agg(
            F.count("*").alias("n_rare"), F.sum(gain).alias("gain")
        )
        log_total = np.log10(self.n_tokens + SMOOTHING * (self.n_words + 1))
        log_counts = F.col("log_counts") + F.coalesce(
            F.col("gain").cast("double"), F.lit(0.0)
        )
        return scored.join(rare_stats, "doc_id", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            (log_counts - F.col("n_tokens") * float(log_total)).alias("base_score"),
            "score",
        )

    def _scorer(self) -> Callable[[pa.RecordBatch, Ragged], Columns]:
        order = self.order
        strength = self.strength
        bloom_filter = self.counts
        common_words = self.common_words
        total = self.rounded_tokens + SMOOTHING * (self.n_words + 1)

        def score_batch(batch: pa.RecordBatch, texts: Ragged) -> Columns:
            tokens = _tokenise(texts)
            read_counts = _reader(bloom_filter.value, batch)
            words, word_idx = distinct(tokens.values)
            counts = read_counts(_WORD, words)[word_idx]
            probs = (counts + SMOOTHING) / total
            for keys, in_bounds in _iter_ngram_keys(tokens, order):
                contexts, context_idx = distinct(keys >> _WORD_BITS & _CONTEXT_MASK)
                n_successors = read_counts(_VARIETY, contexts)
                repeats = (read_counts(_REPEATS, contexts) * (n_successors > 0))[
                    context_idx
                ] * in_bounds
                # An n-gram is stored only if its parts are; checking them reduces false positives.
                candidate_idx = np.flatnonzero((repeats > 0) & (counts > 0))
                ngrams, ngram_idx = distinct(keys[candidate_idx])
                counts = np.zeros(len(keys))
                counts[candidate_idx] = np.minimum(
                    read_counts(_NGRAM, ngrams)[ngram_idx], repeats[candidate_idx]
                )
                backoff_mass = n_successors[context_idx] + strength
                probs = (counts + backoff_mass * probs) / (repeats + backoff_mass)

            keys, exact_counts = common_words.value
            exact_counts = np.append(exact_counts, 0)[find_sorted(keys, words)][
                word_idx
            ]
            return (
                batch["doc_id"],
                tokens.lengths,
                tokens.sums(exact_counts > 0),
                tokens.sums(np.log10(exact_counts + SMOOTHING)),
                tokens.where(exact_counts == 0).to_lists(),
                tokens.sums(np.log10(probs)),
            )

        return score_batch

    def _overflow_by_document(
        self, texts: DataFrame, workspace: Workspace
    ) -> DataFrame:
        """Collect the entries each document needs that did not fit in the Bloom filter.

        An n-gram's own count and its context counts overflow together, so one lookup fetches
        them all.
        """
        order, bloom_filter = self.order, self.counts

        def find_missing_ngrams(batch: pa.RecordBatch, texts: Ragged) -> Columns:
            tokens = _tokenise(texts)
            ngrams = [
                tokens.values,
                *(keys for keys, _ in _iter_ngram_keys(tokens, order)),
            ]
            ngrams = np.column_stack(ngrams)
            tags = [_WORD.tag, *[_NGRAM.tag] * (order - 1)]
            keys, key_idx = distinct((ngrams ^ tags).ravel())
            # A single successful probe may be a false positive that masks an overflow entry.
            needs_lookup = bloom_filter.value.levels(keys) <= 1
            lookup_keys = Ragged(ngrams.ravel(), tokens.offsets * order).where(
                needs_lookup[key_idx]
            )
            return batch["doc_id"], lookup_keys.to_lists()

        requests = map_texts(
            texts, find_missing_ngrams, "doc_id long, grams array<long>"
        )
        requests = workspace.stage(requests, "requests")
        doc_ngrams = requests.select(
            "doc_id", F.explode(F.array_distinct("grams")).alias("gram")
        )
        matched = salted_join(doc_ngrams, self.overflow, ["gram"], ["doc_id"], "inner")
        entries = F.collect_list(F.struct("key", "level"))
        return matched.groupBy("doc_id").agg(entries.alias("overflow"))


def _reader(bloom_filter: LogFrequencyFilter, batch: pa.RecordBatch) -> _CountReader:
    """Return a function that reads counts from the filter or the batch's `overflow` column."""
    overflow = np.empty((2, 0), np.int64)
    if "overflow" in batch.schema.names:
        overflow = np.array(
            [field.to_numpy() for field in batch["overflow"].flatten().flatten()]
        )
    overflow_keys, overflow_levels = overflow[:, np.argsort(overflow[0])]

    def read_counts(kind: _CountKind, keys: np.ndarray) -> np.ndarray:
        keys = keys ^ kind.tag
        matched_levels = np.append(overflow_levels, 0)[find_sorted(overflow_keys, keys)]
        return kind.scale.count(np.maximum(bloom_filter.levels(keys), matched_levels))

    return read_counts


def _tokenise(texts: Ragged) -> Ragged:
    word_hashes = Words.of(texts).hashes()
    return Ragged(word_hashes.values.view(np.int64), word_hashes.offsets).append(
        _END_TOKEN
    )


def _iter_ngram_keys(tokens: Ragged, order: int):
    """For n from 2 to `order`, yield the n-gram key ending at each token and an in-bounds mask."""
    keys = tokens.values
    positions = span_indices(0, tokens.lengths)
    for n in range(2, order + 1):
        # Rolling puts an end token before each text's first word.
        prev_keys = np.roll(keys, 1)
        contexts = (prev_keys ^ prev_keys >> _WORD_BITS) & _CONTEXT_MASK
        keys = contexts << _WORD_BITS | tokens.values & _WORD_MASK
        yield keys, positions >= n - 2


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count n-grams by `n` and `key`, keeping all unigrams but dropping higher-order singletons."""

    def count_batch(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        tokens, counts_by_order = _tokenise(texts), []
        ngrams = [
            tokens.values,
            *(keys[in_bounds] for keys, in_bounds in _iter_ngram_keys(tokens, order)),
        ]
        for n, keys in enumerate(map(np.sort, ngrams), start=1):
            starts = run_starts(keys)
            counts = np.diff(starts, append=len(keys))
            counts_by_order.append((np.full(len(starts), n), keys[starts], counts))
        return [np.concatenate(column) for column in zip(*counts_by_order)]

    partial_counts = map_texts(texts, count_batch, "n int, key long, count long")
    totals = partial_counts.groupBy("n", "key").agg(F.sum("count").alias("count"))
    return totals.where("n = 1 OR count > 1")


def _compute_context_stats(ngrams: DataFrame, order: int) -> DataFrame:
    """Compute `count`, `variety` and `repeats` for each context `gram` with a repeated successor.

    Every occurrence of a context is followed by a word, so its count minus its successors'
    repeats equals the number of distinct successors (`variety`).
    """
    key, count = F.col("key"), F.col("count")
    high_bits = F.shiftrightunsigned(key, _WORD_BITS)
    higher_order = ngrams.where("n > 1")
    successor_stats = higher_order.groupBy("n", high_bits.alias("key")).agg(
        F.sum(count - 1).alias("repeats"),
        F.sum(_NGRAM.scale.rounded(count - 1)).alias("rounded"),
    )
    context_key = key.bitwiseXOR(high_bits).bitwiseAND(_CONTEXT_MASK)
    lower_order = ngrams.where(F.col("n") < order).withColumn("gram", key)
    lower_order = lower_order.withColumns({"n": F.col("n") + 1, "key": context_key})
    n_successors = count - F.col("repeats")
    repeats = F.ceil("rounded")
    contexts = successor_stats.join(lower_order, ["n", "key"]).where(n_successors > 0)
    return contexts.select(
        key, "gram", count, n_successors.alias("variety"), repeats.alias("repeats")
    )


def _build_filter_entries(ngrams: DataFrame, contexts: DataFrame) -> DataFrame:
    ngrams = ngrams.withColumn("gram", F.col("key"))
    count = F.col("count")
    entries_by_kind = [
        _WORD.entries(ngrams.where("n = 1"), count),
        _NGRAM.entries(ngrams.where("n > 1"), count - 1),
        _VARIETY.entries(contexts, F.col("variety")),
        _REPEATS.entries(contexts, F.col("repeats")),
    ]
    return reduce(DataFrame.union, entries_by_kind)


def _magnitude() -> Column:
    return bit_length(F.col("count")).alias("magnitude")


def _find_pruning_threshold(
    df: DataFrame, size_expr: Column, capacity: int
) -> tuple[int, int, bool]:
    """Return the minimum `magnitude` to fit `capacity`, the retained size, and whether all rows fit."""
    total_size = 0
    # Safe to collect: there are at most 64 magnitudes.
    for magnitude, group_size in sorted(
        df.groupBy("magnitude").agg(size_expr).collect(), reverse=True
    ):
        if total_size + group_size > capacity:
            return magnitude + 1, total_size, False
        total_size += group_size
    return 0, total_size, True
