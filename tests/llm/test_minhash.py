"""Tests for near-duplicate groups and connected components against brute-force references."""

import random
from itertools import combinations

import numpy as np
import pytest

from plumeline.llm import components, minhash
from plumeline.llm.components import find_connected_components
from plumeline.llm.documents import load_documents
from plumeline.llm.minhash import Banding, find_near_duplicates, signatures
from plumeline.llm.queries import near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    run_reference_sql,
)
from tests.support import reference_components, make_df, collect_sorted


def reference_groups(texts: dict[int, str], shingle_words: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = text.encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, 1) if words else 0)
        shingles[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(shingles.items(), 2)
        if left and 9 * len(left & right) >= 4 * (len(left) + len(right))
    ]
    groups = reference_components(texts, edges)
    return sorted(
        (n, len(shingles[n]), group[0], n == group[0])
        for group in groups
        for n in group
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "near_duplicate_groups", load_documents(spark, sample_dir)
    )
    assert collect_sorted(near_duplicate_groups(spark, sample_dir)) == expected


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_sorted(find_near_duplicates(odd_docs)) == reference_groups(
        EDGE_CASE_TEXTS, 5
    )
    assert find_near_duplicates(no_docs).isEmpty()


def test_clusters_chains_threshold_ties_and_large_group_without_comparing_all_pairs(
    spark, monkeypatch
):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(400)]
    base_text = generate_text(rng, 150)
    chain = [" ".join(words[start : start + 104]) for start in range(0, 200, 10)]
    boundary_texts = [
        " ".join(words[start : start + size])
        for start, size in [(310, 14), (310, 12), (350, 13), (350, 11)]
    ]
    texts = [
        *chain,
        *boundary_texts,
        *[f"{base_text} {generate_text(rng, 2)}" for _ in range(400)],
    ]
    rng.shuffle(texts)

    candidate_counts = []
    original_verify = minhash._verify

    def verify_spy(*args):
        candidate_counts.append(args[-1].count())
        return original_verify(*args)

    monkeypatch.setattr(minhash, "_verify", verify_spy)
    monkeypatch.setattr(minhash, "CHUNK_DOCUMENTS", 20)
    actual = collect_sorted(find_near_duplicates(documents(spark, texts)))
    assert actual == reference_groups(dict(enumerate(texts)), 5)
    assert sum(is_kept for *_, is_kept in actual) == 5
    assert sum(candidate_counts) < 10 * len(texts)


@pytest.mark.usefixtures("no_broadcast")
def test_finds_matches_across_tiles_when_most_pairs_are_just_below_threshold(
    spark, monkeypatch
):
    monkeypatch.setattr(minhash, "CHUNK_DOCUMENTS", 12)
    rng = random.Random(17)
    edits = [rng.sample(range(72), 3) for _ in range(150)]
    texts = [
        " ".join(
            f"{n}/{position}" if position in doc_edits else f"w{position}"
            for position in range(72)
        )
        for n, doc_edits in enumerate(edits)
    ]
    expected = reference_groups(dict(enumerate(texts)), 2)
    assert 100 < sum(is_kept for *_, is_kept in expected) < 148
    assert (
        collect_sorted(find_near_duplicates(documents(spark, texts), shingle_words=2))
        == expected
    )


def test_signature_collision_rate_follows_jaccard_similarity(spark):
    words = [[f"{pair}-{i}" for i in range(100)] for pair in range(300)]
    texts = [
        " ".join(subset)
        for pair_words in words
        for subset in (pair_words[:90], pair_words[10:])
    ]
    signatures_df = signatures(documents(spark, texts), 1, Banding())
    parts = np.array(
        [doc_parts for _, doc_parts in collect_sorted(signatures_df, "doc_id", "parts")]
    )
    match_counts = (parts[::2] == parts[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(24 * 0.8**4, rel=0.05)
    assert match_counts.var() == pytest.approx(24 * 0.8**4 * (1 - 0.8**4), rel=0.25)
    assert Banding().miss_probability(0.8) < 1 / 17_000


@pytest.mark.parametrize("links_per_task", [10_000, 40])
def test_connected_components_of_path_and_star_graphs_with_and_without_contraction(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    nodes = random.Random(10).sample(range(-500, 500), 400)
    edges = [
        *zip(nodes[:150], nodes[1:150]),
        *((nodes[150], leaf) for leaf in nodes[150:398]),
        tuple(nodes[398:]),
    ]
    expected = sorted(
        (node, group[0])
        for group in reference_components(nodes, edges)
        for node in group
    )
    assert (
        collect_sorted(
            find_connected_components(make_df(spark, "a long, b long", edges))
        )
        == expected
    )
