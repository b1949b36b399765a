"""Tests for token files: round trips, zero-copy random access and orphan files from failed tasks."""

from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from plumeline.llm import token_files
from plumeline.llm.queries import WORD_TOKENIZER
from plumeline.llm.token_files import TokenDataset, read_token_files, write_token_files
from plumeline.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def expected() -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for text in EDGE_CASE_TEXTS.values()
    ]


@pytest.fixture(scope="module")
def folder(odd_docs, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(token_files, "TOKENS_PER_BATCH", 5000)
        write_token_files(
            odd_docs,
            str(output_dir),
            resolve_tokenizer_path(WORD_TOKENIZER),
            1,
            500,
            shards=3,
        )
    # Simulate a partial file left by a task whose executor was lost.
    (output_dir / "shard-0000000-lost.arrow").write_bytes(b"ARROW1")
    return output_dir


def test_edge_case_documents_round_trip_in_id_order(spark, folder, expected):
    offsets = accumulate(map(len, expected), initial=0)
    token_bytes = [np.array(ids, "<u4").tobytes() for ids in expected]
    rows = zip(EDGE_CASE_TEXTS, offsets, map(len, expected), token_bytes)
    assert collect_sorted(read_token_files(spark, str(folder))) == list(rows)


def test_random_access_returns_zero_copy_views(folder, expected):
    dataset = TokenDataset(str(folder))
    allocated_before = pa.total_allocated_bytes()
    sequences = [dataset[index] for index in reversed(range(len(dataset)))][::-1]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        len(ids) == len(mask) == 500 and not ids.flags.owndata
        for ids, mask in sequences
    )
    unpadded = [ids[np.array(mask)] for ids, mask in sequences]
    assert np.concatenate(unpadded).tolist() == sum(expected, [])
    assert sum(mask.false_count > 0 for _, mask in sequences) <= len(dataset.files) == 3
    with pytest.raises(IndexError):
        dataset[len(dataset)]


def test_shard_is_readable_as_arrow_ipc_stream(folder):
    with pa.memory_map(TokenDataset(str(folder)).files[0]) as file:
        file.seek(8)
        assert pa.ipc.open_stream(file).read_all()["input_ids"].type == pa.list_(
            pa.uint16(), 500
        )


def test_write_overwrites_dataset_and_supports_large_token_ids(
    spark, no_docs, tmp_path
):
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    write_token_files(
        documents(spark, ["", ""]), str(tmp_path), path, 70_000, sequence_length=1
    )
    assert [ids.tolist() for ids, _ in TokenDataset(str(tmp_path))] == [[70_000]] * 2
    write_token_files(no_docs, str(tmp_path), path, 1)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
