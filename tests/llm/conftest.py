"""Shared document and tokenizer fixtures for the corpus tests."""

import pytest
from pyspark.sql import DataFrame

from plumeline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from plumeline.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import make_edge_case_documents


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "odd")
    make_edge_case_documents(spark).repartition(2).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def no_docs(spark, odd_docs, tmp_path_factory) -> DataFrame:
    path = str(tmp_path_factory.mktemp("corpus") / "empty")
    odd_docs.limit(0).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session", params=[BYTE_TOKENIZER, WORD_TOKENIZER])
def tokenizer_path(request) -> str:
    return resolve_tokenizer_path(request.param)
