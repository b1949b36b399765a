"""Tests for both encoders and the decoder against the `tokenizers` library on unsplit texts."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from plumeline.llm.bpe import (
    MAX_SHORT_WORD_LENGTH,
    BytePairCodec,
    decode_documents,
    encode_documents,
)
from plumeline.llm.queries import BYTE_TOKENIZER
from plumeline.llm.ragged import Ragged
from plumeline.llm.tokenization import (
    Encoder,
    FragmentMemory,
    LibraryEncoder,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import make_df, collect_sorted

EDGE_CASE_FRAGMENTS = [
    *[
        "a",
        "The",
        "é",
        "é",
        "́",
        "İ",
        "Σ",
        "漢",
        "😀",
        "1",
        "23",
        "'",
        "'s",
        "'ll",
        "\x00",
    ],
    *[" ", " ", "  ", "\n", "\n\n", "\t", " ", " ", "\x85", "\x1c", ",", ".", "!", "<"],
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "aaaaaaa",
        "x" * MAX_SHORT_WORD_LENGTH,
    ],
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
    ).map("".join)
)


def encode_texts(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    return [
        ids.tolist()
        for ids in encoder.encode(Ragged.of_bytes(pa.array(texts, pa.string())))
    ]


def encode_with_library(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


@pytest.fixture(scope="module")
def library(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="module", params=[LibraryEncoder, BytePairCodec])
def encoder(request, tokenizer_path) -> Encoder:
    return request.param(tokenizer_path)


@settings(deadline=None)
@given(TEXTS)
def test_token_ids_match_reference_tokenizer(encoder, library, texts):
    assert encode_texts(encoder, texts) == encode_with_library(library, texts)


def test_bpe_merges_match_reference_for_short_and_long_words(tokenizer_path, library):
    letters = generate_text(random.Random(4), 3000).replace(" ", "")
    words = [
        base[:size]
        for base in (letters, "a" * 999, "=" * 999)
        for size in [*range(70), 999]
    ]
    assert encode_texts(BytePairCodec(tokenizer_path), words) == encode_with_library(
        library, words
    )


def test_fragment_cache_eviction_does_not_change_token_ids(tokenizer_path, library):
    encoder = LibraryEncoder(tokenizer_path)
    rng = random.Random(5)
    encoder._memory = FragmentMemory(slot_bits=4, max_ids=300)
    for size in (5, 20, 20, 2000, 20, 20):
        texts = [generate_text(rng, size)]
        assert encode_texts(encoder, texts) == encode_with_library(library, texts)


def test_custom_tokenizer_encodes_texts_without_splitting_or_truncation(tmp_path):
    config = json.loads(
        Path(resolve_tokenizer_path(BYTE_TOKENIZER)).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["one, two.\nthree"]
    expected = encode_with_library(Tokenizer.from_str(json.dumps(config)), texts)
    config["truncation"] = {"max_length": 2, "stride": 0, "strategy": "LongestFirst"}
    path = tmp_path / "tokenizer.json"
    path.write_text(json.dumps(config))
    assert (
        encode_texts(LibraryEncoder(path), texts)
        == encode_texts(BytePairCodec(path), texts)
        == expected
    )

    path.write_text(json.dumps(config | {"pre_tokenizer": None}))
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(path)


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, tokenizer_path, library):
    ids = encode_with_library(library, EDGE_CASE_TEXTS.values())
    expected = zip(
        EDGE_CASE_TEXTS, ids, library.decode_batch(ids, skip_special_tokens=False)
    )
    assert collect_sorted(
        encode_documents(odd_docs, tokenizer_path, decode=True)
    ) == list(expected)
    assert encode_documents(no_docs, tokenizer_path).isEmpty()


def test_byte_level_decoding_is_lossless_and_skips_invalid_ids(spark, odd_docs):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert (
        dict(decode_documents(encode_documents(odd_docs, path), path).collect())
        == EDGE_CASE_TEXTS
    )
    edge_case_rows = [
        (None, [64]),
        (1, None),
        (2, [64, None, -1, 10**6, 65]),
        (3, [127]),
    ]
    decoded_df = decode_documents(
        make_df(spark, "doc_id long, ids array<int>", edge_case_rows), path
    )
    assert collect_sorted(decoded_df) == [(None, "a"), (1, ""), (2, "ab"), (3, "�")]
