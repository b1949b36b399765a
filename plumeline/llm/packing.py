"""Document packing into fixed-length sequences using hierarchical best-fit bin packing.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language
modeling", ICML 2024). The pieces are hash-partitioned across the leaves of a tree. Each node packs
its input by best fit, emits its nearly full bins, and passes the rest to its parent as items. Only
lengths are shuffled through the tree, never token ids.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, map_batches, map_texts, iter_group_chunks
from plumeline.llm.documents import select_texts
from plumeline.llm.ragged import Ragged, lengths_to_offsets, span_indices
from plumeline.llm.tokenization import LibraryEncoder
from plumeline.operators.joins import Lookup
from plumeline.operators.partitioning import repartition_by_keys
from plumeline.workspace import Workspace, checkpoint

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = """
    doc_id long, piece int, length long, sequence_id long, offset long, node long, open boolean
"""


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 1024,
    **tree_options: int,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document),
    `length`, `ids` (little-endian unsigned 32-bit), `sequence_id` and `offset` in that sequence.
    `tree_options` are forwarded to `place_pieces`.

    Each document ends with `end_id`, so a null or empty text yields a single one-token piece. If a
    document exceeds `capacity`, its first piece holds the remainder and the rest are full. Rows are
    deduplicated by id, rows with a null id are dropped, and other columns are ignored. Empty input
    returns no rows. Among pieces of equal length, the one with the smaller id is placed first.
    """
    split_docs = split_into_pieces(docs, tokenizer_path, end_id, capacity)
    pieces = Workspace(docs.sparkSession).stage(split_docs, "pieces")
    placements = Lookup(
        place_pieces(pieces, capacity, **tree_options), ["doc_id", "piece"]
    )
    return placements.attach(pieces, ["doc_id", "piece"])


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenise and split documents as in `pack_documents`, without assigning sequences."""
    encoder = docs.sparkSession.sparkContext.broadcast(LibraryEncoder(tokenizer_path))

    def split_batch(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        token_ids = encoder.value.encode(texts).append(end_id)
        piece_counts = -(-token_ids.lengths // capacity)
        piece_idx = span_indices(0, piece_counts)
        ends = (
            np.repeat(token_ids.lengths - (piece_counts - 1) * capacity, piece_counts)
            + piece_idx * capacity
        )
        starts = np.maximum(ends - capacity, 0)
        pieces = Ragged.of_lengths(
            token_ids.values.astype("<u4", copy=False), ends - starts
        )
        return (
            np.repeat(batch["doc_id"], piece_counts),
            piece_idx,
            starts,
            pieces.lengths,
            pieces.to_binary(),
        )

    return map_texts(select_texts(docs), split_batch, _PIECES_SCHEMA)


def place_pieces(
    pieces: DataFrame,
    capacity: int,
    slack: int = 4,
    pieces_per_node: int = 100_000,
    fan_in: int = 16,
) -> DataFrame:
    """Assign a `sequence_id` and `offset` to each (`doc_id`, `piece`) based on its `length`.

    A bin with at most `slack` free slots counts as nearly full. Each node passes its other bins to
    its parent, emptiest first, as long as the parent stays within `pieces_per_node`, and emits the
    rest unchanged. This bounds task size regardless of input size, even if no two pieces fit together.
    """
    n_nodes = max(1, math.ceil(pieces.count() / pieces_per_node))
    pending = pieces.select(
        "doc_id",
        "piece",
        "length",
        F.lit(None).cast("long").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        F.pmod(F.xxhash64("doc_id", "piece"), F.lit(n_nodes)).alias("node"),
    )
    level_outputs = []
    while True:
        may_pass_up = pieces_per_node // fan_in if n_nodes > 1 else 0
        pack = partial(
            _pack_nodes, capacity=capacity, slack=slack, may_pass_up=may_pass_up
        )
        partitioned = repartition_by_keys(pending, "node").sortWithinPartitions(
            "node", "doc_id", "piece"
        )
        placements = checkpoint(map_batches(partitioned, pack, _PLACEMENT_SCHEMA))
        level_outputs.append(
            placements.where("NOT open").select(
                "doc_id", "piece", "sequence_id", "offset"
            )
        )
        if n_nodes == 1:
            return reduce(DataFrame.union, level_outputs)
        pending = placements.where("open").withColumn(
            "node", F.expr(f"node div {fan_in}")
        )
        n_nodes = math.ceil(n_nodes / fan_in)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_documents` output into `ids`, `doc_ids` and `offsets` for each sequence.

    Group size is bounded because a sequence cannot have more pieces than tokens.
    """
    members = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            F.aggregate(
                "members.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("members.doc_id").alias("doc_ids"),
            F.col("members.offset").alias("offsets"),
        )
    )


def pack_best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack items by best-fit decreasing: largest first, into the fullest bin with enough space.

    Returns each item's bin, identified by the index of the bin's first item, and its offset in it.
    """
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_free_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_space_mask = 0  # Bit r is set while some bin has exactly r free slots.
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space, bin_id = capacity, item
        bins[item], offsets[item] = bin_id, capacity - free_space
        bins_by_free_space[free_space - size].append(bin_id)
        free_space_mask |= 1 << (free_space - size)
    return bins, offsets


def _pack_nodes(batches, capacity: int, slack: int, may_pass_up: int):
    """Pack each node's items: individual pieces at a leaf, or child bins at an internal node."""
    for node in iter_group_chunks(batches, "node"):
        if node["sequence_id"].null_count:
            item_ids = node["node"].to_numpy() << 32 | np.arange(node.num_rows)
        else:
            item_ids = node["sequence_id"].to_numpy()
        item_ids, item_idx = np.unique(item_ids, return_inverse=True)
        lengths = node["length"].to_numpy()
        bins, item_offsets = pack_best_fit(
            np.bincount(item_idx, lengths).astype(np.int64), capacity
        )

        piece_bins = bins[item_idx]
        token_counts = np.bincount(piece_bins, lengths)
        piece_counts = np.bincount(piece_bins)
        emptiest_first = np.argsort(token_counts, kind="stable")
        is_open = token_counts < capacity - slack
        is_open[emptiest_first] &= (
            lengths_to_offsets(piece_counts[emptiest_first])[1:] <= may_pass_up
        )
        placements = (
            item_ids[piece_bins],
            node["offset"].to_numpy() + item_offsets[item_idx],
        )
        yield node["doc_id"], node["piece"], lengths, *placements, node[
            "node"
        ], is_open[piece_bins]
