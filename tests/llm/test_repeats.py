"""Tests for suffix arrays and repeated substring removal against brute-force references."""

import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from plumeline.llm import repeats
from plumeline.llm.repeats import remove_repeats, strip_repeats
from plumeline.llm.suffix_array import compute_permuted_lcp, build_suffix_array
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted

PERIODIC_TEXTS = st.lists(
    st.tuples(st.text("ab\0", max_size=4), st.integers(1, 30))
).map(lambda runs: "".join(pattern * count for pattern, count in runs).encode())


def reference_remove_repeats(texts: dict[int, str], window_size: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = text.encode()
        duplicate_mask = np.zeros(len(data), bool)
        for start in range(len(data) - window_size + 1):
            if (window := data[start : start + window_size]) in seen:
                duplicate_mask[start : start + window_size] = True
            seen.add(window)
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        kept_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        rows.append((doc_id, len(data), list(map(tuple, spans)), kept_bytes))
    return rows


@settings(deadline=None, max_examples=200)
@given(st.binary() | PERIODIC_TEXTS)
def test_suffix_array_and_lcp_match_naive_sort(data):
    order = sorted(range(len(data)), key=lambda start: data[start:])
    lcp = [
        len(commonprefix([data[a:], data[b:]]))
        for a, b in zip([len(data), *order], order)
    ]
    symbols = np.frombuffer(data, np.uint8)
    assert build_suffix_array(symbols).tolist() == order
    assert compute_permuted_lcp(symbols, np.array(order, int))[order].tolist() == lcp


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    assert collect_sorted(remove_repeats(odd_docs)) == reference_remove_repeats(
        EDGE_CASE_TEXTS, 100
    )
    assert remove_repeats(no_docs).isEmpty()


@pytest.mark.parametrize(
    ("size", "limits"),
    [(100, {"shard_bytes": 4000}), (30, {"crowd": 1}), (9, {"crowd": 2})],
)
def test_finds_all_repeats_with_sharding_and_skewed_anchors(
    spark, monkeypatch, size, limits
):
    monkeypatch.setattr(repeats, "_PROBE_SHARE", 0.3)
    rng = random.Random(7)
    passage = generate_text(rng, 120)
    line = generate_text(rng, 5)

    def sample_excerpt() -> str:
        start = rng.randrange(len(passage))
        return passage[start : start + rng.choice([size - 1, size, size + 1, 3 * size])]

    texts = {
        doc_id: f"{generate_text(rng, 8)}{sample_excerpt()}{generate_text(rng, 3)} {line} {generate_text(rng, 8)}"
        for doc_id in rng.sample(range(10**9), 150)
    }
    # These two documents form a full window, but matches must not cross document boundaries.
    texts |= {10**9: passage[: size // 2], 10**9 + 1: passage[size // 2 : size]}
    result_df = remove_repeats(documents(spark, texts), size, **limits)
    assert collect_sorted(result_df) == reference_remove_repeats(texts, size)


def test_periodic_texts_longer_than_window_keep_only_first_period(spark):
    repeat_counts = {"a": 300_000, "word ": 100, "word": 25, "é": 51, "z": 100}
    texts = dict(enumerate(pattern * count for pattern, count in repeat_counts.items()))
    result_df = remove_repeats(documents(spark, texts))
    deduplicated_texts = [
        text.decode() for _, text in collect_sorted(result_df, "doc_id", "kept")
    ]
    assert deduplicated_texts == ["a", "word ", texts[2], "é", texts[4]]


def test_anchors_are_shuffled_once(spark, capsys):
    repeats.RepeatFinder(100)._routed_passages(documents(spark, ["text"])).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(anchor") == 1


def test_strip_repeats_preserves_schema_and_utf8_boundaries(spark, odd_docs):
    passage = generate_text(random.Random(8), 40)
    # The characters on either side of the shared passage match in one of their two UTF-8 bytes.
    pair_df = documents(
        spark, {20: f"first ɩ{passage}é", 21: f"second é{passage}è end"}
    )
    docs_df = odd_docs.where("NOT doc_id <=> 7").unionByName(
        pair_df, allowMissingColumns=True
    )
    stripped_df = strip_repeats(docs_df)
    assert stripped_df.dtypes == docs_df.dtypes
    actual = {
        row.doc_id: (row.text, row.n_chars, row["dotted.name"])
        for row in stripped_df.collect()
    }
    assert actual.keys() == {*EDGE_CASE_TEXTS, 20, 21} - {4, 7}
    assert actual[21] == ("second  end", 11, None)
    assert actual[-1] == (None, None, "extra")
    assert actual[0] == ("", None, "extra")
    assert actual[8] == ("ab", 2, "extra")
