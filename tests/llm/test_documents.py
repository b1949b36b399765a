"""Tests for the utilities shared by all corpus operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm.batches import CHUNK_BYTES, iter_text_chunks, iter_group_chunks
from plumeline.llm.documents import sample_labels, select_texts, exclude_documents
from plumeline.llm.id_ranges import IdRanges
from plumeline.llm.ragged import Ragged
from plumeline.llm.words import Words
from tests.llm.corpus import EDGE_CASE_TEXTS, make_labels
from tests.support import collect_sorted


def test_select_texts_returns_one_valid_utf8_text_per_id(spark, odd_docs):
    assert dict(select_texts(odd_docs).collect()) == EDGE_CASE_TEXTS
    # Synthetic row with deliberately invalid UTF-8.
    invalid_utf8_df = spark.sql("SELECT 1 AS doc_id, CAST(X'61FF' AS STRING) AS text")
    assert collect_sorted(select_texts(invalid_utf8_df)) == [(1, "a�")]


def test_exclude_documents_preserves_remaining_rows(spark, odd_docs):
    remaining_df = exclude_documents(odd_docs, spark.range(0, 9).toDF("doc_id"))
    assert remaining_df.dtypes == odd_docs.dtypes
    assert collect_sorted(
        remaining_df.where("abs(doc_id / 10) < 1"), "doc_id", "text", "score"
    ) == [
        (-1, None, "extra"),
        (9, EDGE_CASE_TEXTS[9], "extra"),
    ]


def test_sample_labels_respects_limit_and_ignores_invalid_labels(spark):
    ids_df = spark.range(1000).toDF("doc_id")
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 1),
        (5000, 1),
        (6, 0),
    ]
    assert collect_sorted(
        sample_labels(make_labels(spark, label_rows), ids_df, 10)
    ) == [(1, 1), (6, 0)]
    assert (
        sample_labels(ids_df.selectExpr("doc_id", "1 AS label"), ids_df, 50).count()
        == 50
    )


def test_id_ranges_are_ordered_and_balanced_for_sparse_ids(spark):
    docs_df = spark.range(1000).selectExpr("id * id * id - 500 AS doc_id")
    ranges = IdRanges.of(docs_df, 5)
    indices = [
        index for _, index in collect_sorted(docs_df.select("doc_id", ranges.index()))
    ]
    assert indices == sorted(indices)
    assert np.abs(np.bincount(indices) - 200).max() <= 1


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x0b\x00\x1c", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_match(texts):
    hashes = Words.of(Ragged.of_bytes(pa.array(texts))).hashes()
    words = [text.encode().lower().split() for text in texts]
    assert hashes.lengths.tolist() == [len(doc_words) for doc_words in words]
    pairs = set(zip(sum(words, []), hashes.values))
    assert len(pairs) == len(dict(pairs)) == len(set(hashes.values))


def test_text_chunks_are_bounded_and_do_not_split_texts():
    texts = ["x" * 1000] * 3000 + ["y" * 3 * CHUNK_BYTES] + [""] * 5000
    batch = pa.record_batch({"text": texts})
    chunks = [chunk["text"].to_pylist() for chunk, _ in iter_text_chunks([batch])]
    assert sum(chunks, []) == texts
    assert all(sum(map(len, chunk[:-1])) < CHUNK_BYTES for chunk in chunks)


def test_group_spanning_batches_is_not_split():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    groups = [group["key"].to_pylist() for group in iter_group_chunks(batches, "key")]
    assert groups == [[1], [2] * 3, [3]]
