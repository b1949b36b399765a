"""Exact substring deduplication using sharded suffix arrays.

A *window* is a substring of exactly `min_bytes` bytes within one document. A byte is removed if a
window covering it also occurs earlier in the corpus (Lee et al., "Deduplicating training data makes
language models better", ACL 2022). The result matches that of a single corpus-wide suffix array:

1. Winnowing selects an *anchor*, a third of each window's bytes, by content alone, so identical
   windows have identical anchors. Consecutive windows that share an anchor form a *segment*.
2. A segment whose anchor occurs only once has no duplicate windows, so its text is not sharded.
3. All segments of an anchor get the same *route*, a partition key derived from one location of the
   anchor. The anchors of a duplicated passage thus share a route, and it is shuffled in one piece.
4. Whole routes are packed into shards, and a suffix array finds each shard's duplicate windows.

A *hot* anchor would cause skew by making its route too large. Its segments are deduplicated before
the shuffle, and the rest are split using progressively more of the bytes around the anchor.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plumeline.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    iter_text_chunks,
    iter_group_chunks,
)
from plumeline.llm.documents import join_by_id, select_texts
from plumeline.llm.ragged import Ragged, run_starts, span_indices
from plumeline.llm.shuffles import shuffles_freed
from plumeline.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from plumeline.llm.words import GOLDEN_GAMMA, LOW_BYTE_MASKS, hash_spans, sliding_uint64
from plumeline.operators.joins import Lookup
from plumeline.operators.partitioning import repartition_by_keys
from plumeline.schemas import quoted
from plumeline.workspace import Workspace, checkpoint

# Fraction of documents sampled to detect frequent anchors. Affects performance, not the result.
_PROBE_SHARE = 1 / 64
_MAX_FREQUENT_ANCHORS = 200_000

# A regular route covers the anchors in this many bytes of one document. A route of individual
# segments holds far less data per duplicate, so its segment limit is higher by the factor below.
_ROUTE_BYTES = 4096
_HOT_ANCHORS_PER_ROUTE = 16

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PASSAGES_SCHEMA = (
    "route long, doc_id long, start int, windows int, lead int, bytes binary"
)

_WINDOWS_PER_BATCH = 1 << 15
_PASSAGES_PER_BATCH = 1 << 12


def remove_repeats(docs: DataFrame, min_bytes: int = 100, **limits: int) -> DataFrame:
    """Return each `doc_id` with its `n_bytes`, the removed byte `spans`, and the `kept` bytes.

    Windows are ordered by document id, then by start offset. They may overlap, never cross
    documents, and are matched against the original input. `spans` lists the maximal removed ranges
    as `start` and `end`. `limits` sets the remaining fields of `RepeatFinder`.

    Nothing is removed from null, empty or short texts, and long texts are searched in full. Rows
    are deduplicated by id, null ids are dropped, other columns are ignored, and empty input
    returns no rows.
    """
    texts = select_texts(docs)
    with_spans = join_by_id(
        texts, RepeatFinder(min_bytes, **limits).spans(texts), "left"
    )

    def remove_spans(chunk: pa.RecordBatch, texts: Ragged) -> Columns:
        kept_bytes = [b"".join(parts) for parts in _remaining_parts(chunk, texts)]
        return chunk["doc_id"], texts.lengths, chunk["spans"].fill_null([]), kept_bytes

    return map_texts(
        with_spans,
        remove_spans,
        f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary",
    )


def strip_repeats(docs: DataFrame, min_bytes: int = 100, **limits: int) -> DataFrame:
    """Strip the passages that `remove_repeats` finds from each text, preserving all columns.

    Partially removed UTF-8 characters are dropped entirely, and `n_chars` is updated if present.
    Documents emptied by the removal are dropped; documents without repeats are unchanged.
    """
    spans = RepeatFinder(min_bytes, **limits).spans(select_texts(docs))
    # Pass the other columns through in a struct, with the text replaced by an is-null flag.
    fields = [
        F.isnull("text") if name == "text" else F.col(quoted(name))
        for name in docs.columns
    ]
    row = F.struct(*(field.alias(name) for field, name in zip(fields, docs.columns)))
    with_spans = join_by_id(select_texts(docs, row.alias("row")), spans, "left")

    def remove_spans(chunk: pa.RecordBatch, texts: Ragged) -> Columns:
        remaining = _remaining_parts(chunk, texts)
        kept_texts = [
            "".join(str(part, "utf-8", "ignore") for part in parts)
            for parts in remaining
        ]
        return kept_texts, chunk["spans"].is_valid(), chunk["row"]

    schema = StructType.fromDDL("text string, changed boolean").add(
        with_spans.schema["row"]
    )
    stripped = map_texts(with_spans, remove_spans, schema).where(
        "NOT changed OR text != ''"
    )
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.when(~columns["text"], F.col("text"))
    if "n_chars" in columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(F.col("changed"), length).otherwise(
            columns["n_chars"]
        )
    return stripped.select(*(column.alias(name) for name, column in columns.items()))


@dataclass(frozen=True)
class RepeatFinder:
    """Finds duplicate windows of `window` bytes.

    An anchor with more than `crowd` segments is treated as hot, and `shard_bytes` is the target
    shard size. Neither affects the result.
    """

    window: int
    crowd: int = 256
    shard_bytes: int = 1 << 20

    def __post_init__(self):
        if self.window < 3:
            raise ValueError(f"a repeat must have at least 3 bytes, not {self.window}")

    @property
    def _last_lead(self) -> int:
        """The maximum offset of an anchor within its window."""
        return self.window - self.window // 3

    def spans(self, texts: DataFrame) -> DataFrame:
        """Return the sorted `spans` to remove for each `doc_id` that has any."""
        with Workspace(texts.sparkSession) as workspace, shuffles_freed(
            texts.sparkSession
        ):
            # No broadcast: the passages scale with the corpus and are already partitioned by id.
            candidates = texts.join(self._routed_passages(texts), "doc_id")
            extracted = map_batches(candidates, self._cut_passages, _PASSAGES_SCHEMA)
            passages = workspace.stage(extracted, "passages")
            hot_runs = passages.where("route IS NULL").select(
                "doc_id", "start", "windows"
            )
            with_bytes = passages.where("route IS NOT NULL").drop("windows")
            deduplicated = self._thin_crowds(
                with_bytes.where("lead IS NOT NULL"), workspace
            )

            routed = with_bytes.where("lead IS NULL").union(deduplicated)
            shards = repartition_by_keys(routed, "route").sortWithinPartitions("route")
            repeats = map_batches(
                shards, self._search_shards, "doc_id long, start int, windows int"
            )
            # Any hot window that was not searched was dropped as a duplicate of an earlier one.
            searched = deduplicated.select(
                "doc_id", "start", F.length("bytes") - self.window + 1
            )
            return checkpoint(self._merge(repeats.union(hot_runs), less=searched))

    def _routed_passages(self, texts: DataFrame) -> DataFrame:
        """Return each document's `passages`: runs of windows with recurring anchors, by route.

        Runs with hot anchors have a null route at this stage.
        """
        schema = "anchor long, doc_id long, start int, windows int, segments int"
        frequent = (
            map_texts(texts.sample(_PROBE_SHARE, seed=0), self._anchors, schema)
            .groupBy("anchor")
            .agg(F.sum("segments").alias("probed"))
            .where(F.col("probed") > self.crowd)
            .orderBy(F.desc("probed"), "anchor")
            .limit(_MAX_FREQUENT_ANCHORS)
        )
        anchors = map_texts(texts, self._anchors, schema)
        flagged = anchors.join(F.broadcast(checkpoint(frequent)), "anchor", "left")
        # Frequent anchors are already known to be hot, so they can be salted across tasks.
        is_frequent = F.col("probed").isNotNull()
        salted = flagged.withColumn(
            "salt", F.when(is_frequent, F.hash("doc_id", "start"))
        )
        by_anchor = Window.partitionBy("anchor", "salt")
        counted = salted.withColumn("count", F.sum("segments").over(by_anchor))
        route_key = F.min(
            F.xxhash64("doc_id", F.expr(f"start div {_ROUTE_BYTES}"))
        ).over(by_anchor)
        route = F.when(~is_frequent & (F.col("count") <= self.crowd), route_key).alias(
            "route"
        )
        recurring = counted.where(is_frequent | (F.col("count") > 1))
        routed = recurring.select("doc_id", "start", "windows", route)

        # Gaps and islands: within a contiguous run, start advances with the running window count.
        by_document = Window.partitionBy("doc_id").orderBy("route", "start")
        run_id = F.col("start") + F.col("windows") - F.sum("windows").over(by_document)
        return (
            routed.withColumn("run", run_id)
            .groupBy("doc_id", "route", "run")
            .agg(F.min("start").alias("start"), F.sum("windows").alias("windows"))
            .groupBy("doc_id")
            .agg(
                F.collect_list(F.struct("route", "start", "windows")).alias("passages")
            )
        )

    def _anchors(self, chunk: pa.RecordBatch, texts: Ragged) -> Columns:
        """Return one row per segment, collapsing runs with equal anchors (as in periodic text)."""
        hashes, rows, starts, n_windows, _ = self._segments(texts)
        first_idx = np.union1d(run_starts(hashes), run_starts(rows))
        counts = np.add.reduceat(n_windows, first_idx), np.diff(
            first_idx, append=len(rows)
        )
        return (
            hashes[first_idx],
            chunk["doc_id"].take(rows[first_idx]),
            starts[first_idx],
            *counts,
        )

    def _segments(self, texts: Ragged) -> tuple[np.ndarray, ...]:
        """Return each segment's anchor hash, row, start, window count and anchor offset (`lead`).

        A window's anchor starts at the byte n-gram with the minimum hash, the leftmost on ties.
        """
        data = texts.values
        anchor_bytes = self.window // 3
        ngrams = sliding_uint64(data)
        n_positions = max(0, len(data) - self.window + 1)
        anchors = np.full(len(data), -1, np.int32)
        for start in range(0, n_positions, _WINDOWS_PER_BATCH):
            end = min(start + _WINDOWS_PER_BATCH, n_positions)
            ranks = (
                ngrams[start : end + self._last_lead]
                & LOW_BYTE_MASKS[min(anchor_bytes, 8)]
            ) * GOLDEN_GAMMA
            ranks.view("<u4")[::2] = np.arange(start, end + self._last_lead)
            anchors[start:end] = _sliding_minimum(ranks, self._last_lead + 1).view(
                "<u4"
            )[::2]
        anchors[self._too_late(texts)] = -1

        starts = run_starts(anchors)
        n_windows = np.diff(starts, append=len(data))[anchors[starts] >= 0]
        starts = starts[anchors[starts] >= 0]
        hashes = hash_spans(data, anchors[starts], np.full(len(starts), anchor_bytes))
        rows = np.searchsorted(texts.offsets, starts, "right") - 1
        return (
            hashes,
            rows,
            starts - texts.offsets[rows],
            n_windows,
            anchors[starts] - starts,
        )

    def _too_late(self, texts: Ragged) -> np.ndarray:
        """Return the positions too close to the end of their text to start a full window."""
        tail_lengths = np.minimum(texts.lengths, self.window - 1)
        return span_indices(texts.offsets[1:] - tail_lengths, tail_lengths)

    def _cut_passages(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Extract each passage's bytes. Hot passages yield null bytes, then their segments."""
        for chunk, texts in iter_text_chunks(batches):
            routes, starts, n_windows = chunk["passages"].flatten().flatten()
            rows = np.repeat(np.arange(len(texts)), chunk["passages"].value_lengths())
            ids = chunk["doc_id"].to_numpy()[rows]
            starts = starts.to_numpy()
            n_windows = n_windows.to_numpy()
            offsets = texts.offsets[rows] + starts
            has_route = np.asarray(routes.is_valid())

            for idx in _batch_passages(np.flatnonzero(has_route)):
                payloads = self._bytes_of(
                    texts, offsets[idx], n_windows[idx]
                ).to_binary()
                nulls = pa.nulls(len(idx))
                yield routes.take(idx), ids[idx], starts[idx], n_windows[
                    idx
                ], nulls, payloads

            for idx in _batch_passages(np.flatnonzero(~has_route)):
                nulls = pa.nulls(len(idx))
                yield nulls, ids[idx], starts[idx], n_windows[idx], nulls, nulls
                hot_passages = self._bytes_of(texts, offsets[idx], n_windows[idx])
                yield from self._different_segments(hot_passages, ids[idx], starts[idx])

    def _different_segments(
        self, passages: Ragged, doc_ids: np.ndarray, starts: np.ndarray
    ) -> Iterator[Columns]:
        """Yield the segments of hot passages, deduplicated per batch by keeping the earliest."""
        for hashes, rows, offsets, n_windows, leads in zip(
            *map(_batch_passages, self._segments(passages))
        ):
            payloads = self._bytes_of(
                passages, passages.offsets[rows] + offsets, n_windows
            ).to_binary()
            content_ids = payloads.dictionary_encode().indices.to_numpy()
            ids, doc_offsets = doc_ids[rows], starts[rows] + offsets
            order = np.lexsort((doc_offsets, ids, content_ids))
            first_idx = order[run_starts(content_ids[order])]
            yield [
                column.take(first_idx)
                for column in (hashes, ids, doc_offsets, n_windows, leads, payloads)
            ]

    def _bytes_of(
        self, texts: Ragged, offsets: np.ndarray, n_windows: np.ndarray
    ) -> Ragged:
        return Ragged.of_spans(texts.values, offsets, n_windows + self.window - 1)

    def _thin_crowds(self, segments: DataFrame, workspace: Workspace) -> DataFrame:
        """Deduplicate hot segments, keeping the earliest, and split oversized routes."""
        completed, bucket_width = [], self._last_lead + 1
        while True:
            earliest = F.min(F.struct("doc_id", "start")).alias("first")
            deduplicated = segments.groupBy("route", "lead", "bytes").agg(earliest)
            deduplicated = workspace.stage(
                deduplicated.select("route", "first.*", "lead", "bytes"), "firsts"
            )

            route_sizes = deduplicated.groupBy("route").count()
            oversized = route_sizes.where(
                F.col("count") > _HOT_ANCHORS_PER_ROUTE * self.crowd
            )
            hot_routes = Lookup(oversized.select("route"), ["route"])
            if hot_routes.is_empty or bucket_width == 1:
                return reduce(DataFrame.union, completed, deduplicated)
            completed.append(
                hot_routes.attach(deduplicated, ["doc_id", "start"], "left_anti")
            )
            bucket_width = math.ceil(bucket_width / 4)
            segments = self._split(
                hot_routes.attach(deduplicated, ["doc_id", "start"], "left_semi"),
                bucket_width,
            )

    def _split(self, segments: DataFrame, bucket_width: int) -> DataFrame:
        """Split each segment's windows by anchor offset, into buckets of `bucket_width` offsets.

        All windows in a bucket share a substring around the anchor, which is hashed into their new
        route. With a bucket width of 1, that substring is the whole window.
        """
        lead = F.col("lead")
        min_lead = F.col("lead") - F.length("bytes") + self.window
        lower_bounds = F.sequence(
            min_lead - min_lead % bucket_width, lead, F.lit(bucket_width)
        )
        lower = F.col("floor")
        upper = F.least(F.col("floor") + bucket_width - 1, F.lit(self._last_lead))
        shared_bytes = F.substring(
            "bytes", lead - lower + 1, lower + self.window - upper
        )
        first_lead = F.least(lead, upper)
        last_lead = F.greatest(min_lead, lower)
        return segments.withColumn("floor", F.explode(lower_bounds)).select(
            F.xxhash64("route", "floor", shared_bytes).alias("route"),
            "doc_id",
            (F.col("start") + lead - first_lead).alias("start"),
            first_lead.alias("lead"),
            F.substring(
                "bytes", lead - first_lead + 1, first_lead - last_lead + self.window
            ).alias("bytes"),
        )

    def _search_shards(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the runs of windows that also occur earlier, sorting each shard in corpus order."""
        for shard in iter_group_chunks(batches, "route", self.shard_bytes):
            shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            passages = Ragged.of_bytes(shard["bytes"].combine_chunks())
            suffix_array = build_suffix_array(passages.values)
            lcp = compute_permuted_lcp(passages.values, suffix_array)[suffix_array]
            content_ids = np.cumsum(lcp < self.window, dtype=np.int32)

            is_repeat = np.ones(len(suffix_array), bool)
            is_repeat[self._too_late(passages)] = False
            is_window = is_repeat[suffix_array]
            is_repeat[
                np.minimum.reduceat(
                    suffix_array[is_window], run_starts(content_ids[is_window])
                )
            ] = False

            starts, ends = (
                np.flatnonzero(np.diff(is_repeat, prepend=False)).reshape(-1, 2).T
            )
            rows = np.searchsorted(passages.offsets, starts, "right") - 1
            doc_offsets = (
                shard["start"].to_numpy()[rows] + starts - passages.offsets[rows]
            )
            yield shard["doc_id"].take(rows), doc_offsets, ends - starts

    def _merge(self, runs: DataFrame, less: DataFrame) -> DataFrame:
        """Merge the windows in `runs`, minus those in `less`, into maximal spans per document."""

        def merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for table in iter_group_chunks(batches, "doc_id", self.shard_bytes):
                ids, starts, n_windows, signs = (
                    column.to_numpy() for column in table.columns
                )
                ids, rows = np.unique(ids, return_inverse=True)
                # Pack the document index into the high bits to sweep all documents in one pass.
                starts = rows << 32 | starts
                endpoints, inverse = np.unique(
                    np.append(starts, starts + n_windows), return_inverse=True
                )
                covered = np.cumsum(np.bincount(inverse, np.append(signs, -signs))) > 0
                starts, ends = (
                    endpoints[np.diff(covered, prepend=False)].reshape(-1, 2).T
                )
                ends = ends + self.window - 1
                is_span_start = starts > np.append(-1, ends)[:-1]
                starts = starts[is_span_start]
                ends = ends[np.roll(is_span_start, -1)]

                first_idx = run_starts(starts >> 32)
                bounds = [starts & 0xFFFFFFFF, ends & 0xFFFFFFFF]
                spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
                span_lists = pa.ListArray.from_arrays(
                    np.append(first_idx, len(spans)), spans
                )
                yield ids[starts[first_idx] >> 32], span_lists

        signed = runs.withColumn("sign", F.lit(1)).union(
            less.withColumn("sign", F.lit(-1))
        )
        by_document = signed.repartition("doc_id").sortWithinPartitions("doc_id")
        return map_batches(
            by_document, merge_spans, f"doc_id long, spans {_SPANS_TYPE}"
        )


def _batch_passages(passages: np.ndarray) -> list[np.ndarray]:
    """Batch passages to limit memory, since overlapping ones are far larger than their text."""
    starts = range(0, len(passages), _PASSAGES_PER_BATCH)
    return [passages[start : start + _PASSAGES_PER_BATCH] for start in starts]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of `width` values, doubling the width each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _remaining_parts(
    chunk: pa.RecordBatch, texts: Ragged
) -> Iterator[list[np.ndarray]]:
    """Yield the byte slices of each text that lie outside its `spans`."""
    for text, spans in zip(texts, chunk["spans"].to_pylist()):
        bounds = [
            0,
            *(bound for span in spans or () for bound in span.values()),
            len(text),
        ]
        yield [text[start:end] for start, end in zip(bounds[::2], bounds[1::2])]
