"""Tests for SimHash fingerprints and block-table search against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from plumeline.llm.simhash import (
    MAX_TERM_WEIGHT,
    find_similar_fingerprints,
    compute_fingerprints,
    with_neighbours,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import make_df, collect_sorted


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_simhash(text: str) -> int:
    bit_sums = [0] * 64
    for term in set(text.lower().encode().split()):
        term_hash = xxhash.xxh64_intdigest(term, 42)
        weight = min(len(term.decode()), MAX_TERM_WEIGHT)
        for bit in range(64):
            bit_sums[bit] += weight if term_hash >> bit & 1 else -weight
    return to_signed_int64(
        sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = {
        doc_id: reference_simhash(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    assert dict(compute_fingerprints(odd_docs).collect()) == expected
    assert with_neighbours(compute_fingerprints(no_docs)).isEmpty()


def test_hamming_distance_is_small_for_minor_edit_and_large_for_unrelated_text(
    spark, capsys
):
    rng = random.Random(2)
    text = generate_text(rng, 400)
    fingerprints_df = compute_fingerprints(
        documents(spark, [text, f"{text} one more word", generate_text(rng, 400)])
    )
    (_, original), (_, edited), (_, unrelated) = collect_sorted(fingerprints_df)
    assert (
        hamming_distance(original, edited) <= 6
        and hamming_distance(original, unrelated) >= 16
    )
    fingerprints_df.explain()
    assert "Arrow" not in capsys.readouterr().out


@pytest.fixture(scope="module")
def clustered() -> list[int]:
    """Return fingerprints within a few bits of several cluster centres, with many duplicates."""
    rng = random.Random(3)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        for _ in range(400)
    )
    return [to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks]


@pytest.mark.parametrize(("radius", "blocks"), [(3, 6), (5, 6)])
def test_finds_each_pair_within_radius_exactly_once(
    spark, clustered, no_broadcast, radius, blocks
):
    fingerprints_df = make_df(
        spark, "doc_id long, fingerprint long", list(enumerate(clustered))
    )
    pairs = [
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(clustered)), 2)
    ]
    expected = [
        (low, high, distance) for low, high, distance in pairs if distance <= radius
    ]
    assert (
        collect_sorted(find_similar_fingerprints(fingerprints_df, radius, blocks))
        == expected
    )


def test_neighbours_include_duplicate_fingerprints(spark, clustered):
    fingerprints_df = make_df(
        spark, "doc_id long, fingerprint long", list(enumerate(clustered))
    )
    neighbour_ids = [
        [
            n
            for n, other in enumerate(clustered)
            if hamming_distance(fingerprint, other) <= 3
        ]
        for fingerprint in clustered
    ]
    expected = [
        (n, clustered[n], len(ids) - 1, ids[0]) for n, ids in enumerate(neighbour_ids)
    ]
    assert collect_sorted(with_neighbours(fingerprints_df)) == expected
    with pytest.raises(ValueError, match="more than 3 blocks"):
        find_similar_fingerprints(fingerprints_df, radius=3, blocks=3)
