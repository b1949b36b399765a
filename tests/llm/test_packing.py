"""Tests for sequence packing: best fit against a linear search, and document round trips."""

import random

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumeline.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    pack_documents,
    place_pieces,
)
from plumeline.llm.queries import BYTE_TOKENIZER
from plumeline.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import make_df


def count_valid_sequences(pieces: pd.DataFrame, capacity: int) -> int:
    pieces = pieces.sort_values(["sequence_id", "offset"])
    end_offsets = pieces.groupby("sequence_id").length.cumsum()
    assert (
        pieces.offset == end_offsets - pieces.length
    ).all() and end_offsets.max() <= capacity
    return pieces.sequence_id.nunique()


@pytest.fixture
def sequences_for(spark):
    """Return a function that packs pieces into 100-token sequences and counts the sequences."""

    def pack_and_count(lengths: list[int], **tree_options: int) -> int:
        rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
        pieces_df = make_df(spark, "doc_id long, piece int, length long", rows)
        placements = (
            place_pieces(pieces_df, 100, **tree_options)
            .toPandas()
            .sort_values("doc_id")
        )
        assert placements.doc_id.tolist() == list(range(len(lengths)))
        return count_valid_sequences(placements.assign(length=lengths), 100)

    return pack_and_count


@settings(deadline=None)
@given(st.lists(st.integers(1, 20)))
def test_pack_best_fit_matches_naive_best_fit_decreasing(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        bin_loads.append(0)
        bin_loads[
            bin_loads.index(max(load for load in bin_loads if load + size <= 20))
        ] += size
    bins, _ = pack_best_fit(np.array(sizes, int), 20)
    assert sorted(filter(None, np.bincount(bins, sizes))) == sorted(
        filter(None, bin_loads)
    )


def test_tree_packing_merges_underfilled_leaf_bins(sequences_for):
    rng = random.Random(6)
    lengths = [rng.randint(1, 6) for _ in range(12_000)]
    # Unmerged, 30 leaves would waste about 15 sequences. Each may pass one whole bin to its parent.
    assert (
        sequences_for(lengths, pieces_per_node=400, fan_in=4) <= sum(lengths) / 100 + 8
    )


def test_pieces_over_half_capacity_each_get_a_sequence(sequences_for):
    assert sequences_for([51] * 500, pieces_per_node=40, fan_in=4) == 500


def test_edge_case_documents_round_trip_through_packing(odd_docs, no_docs):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    packed_df = pack_documents(odd_docs, path, end_id=2, capacity=128)
    pieces = packed_df.toPandas().sort_values(["doc_id", "piece"])
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    assert (
        count_valid_sequences(pieces, 128)
        == len(sequences)
        <= pieces.length.sum() / 128 + 2
    )
    assert (pieces.length[pieces.piece > 0] == 128).all()

    tokenizer = Tokenizer.from_file(path)
    encodings = tokenizer.encode_batch(
        [*EDGE_CASE_TEXTS.values()], add_special_tokens=False
    )
    for (_, doc_pieces), encoding in zip(
        pieces.groupby("doc_id"), encodings, strict=True
    ):
        parts = [
            sequences[p.sequence_id][p.offset : p.offset + p.length]
            for p in doc_pieces.itertuples()
        ]
        assert np.concatenate(parts).tolist() == [*encoding.ids, 2]
        assert (
            doc_pieces.start == doc_pieces.length.cumsum() - doc_pieces.length
        ).all()
    assert pack_documents(no_docs, path, end_id=2).isEmpty()
