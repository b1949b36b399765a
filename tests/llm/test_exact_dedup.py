"""Tests for exact deduplication against the reference SQL query."""

import pytest

from plumeline.llm.documents import load_documents
from plumeline.llm.exact_dedup import find_exact_duplicates
from plumeline.llm.queries import exact_duplicate_groups
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, run_reference_sql
from tests.support import collect_sorted


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(
        "exact_duplicate_groups", load_documents(spark, sample_dir)
    )
    assert collect_sorted(exact_duplicate_groups(spark, sample_dir)) == expected


def test_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    actual = collect_sorted(find_exact_duplicates(odd_docs))
    assert actual == run_reference_sql(
        "exact_duplicate_groups", documents(spark, EDGE_CASE_TEXTS)
    )
    duplicates = [
        (doc_id, keep_id, size)
        for doc_id, keep_id, size, is_kept, _ in actual
        if not is_kept
    ]
    assert duplicates == [(0, -1, 2), (4, -(2**63), 3), (5, -(2**63), 3)]
    assert find_exact_duplicates(no_docs).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_handles_hash_collisions_and_skewed_groups(spark):
    docs_df = documents(
        spark, ["the  same" if n % 3 else f"text {n % 900}" for n in range(1200)]
    )
    expected = run_reference_sql("exact_duplicate_groups", docs_df)
    assert collect_sorted(find_exact_duplicates(docs_df, hash_bytes=1)) == expected
