"""Tests for query-specific output columns on the sample corpus and for each pipeline stage."""

import os
import random
import zlib
from hashlib import sha256

import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from plumeline.llm import queries
from plumeline.llm.tokenization import resolve_tokenizer_path
from plumeline.workspace import Workspace
from tests.llm.corpus import documents, generate_text
from tests.llm.test_repeats import reference_remove_repeats
from tests.support import make_df, collect_sorted


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    return docs.set_index("doc_id").text.sort_index().to_dict()


def test_token_id_and_decoded_text_digests_match_reference(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    expected_round_trips, expected_index = [], []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digest_inputs = " ".join(map(str, ids)), tokenizer.decode(
            ids, skip_special_tokens=False
        )
        digests = [sha256(value.encode()).hexdigest() for value in digest_inputs]
        expected_round_trips.append((doc_id, len(ids), *digests))
        start = sum(expected_index[-1][1:3]) if expected_index else 0
        expected_index.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
    assert (
        collect_sorted(queries.bpe_round_trip(spark, sample_dir))
        == expected_round_trips
    )
    assert collect_sorted(queries.token_file_index(spark, sample_dir)) == expected_index


def test_repeated_passage_counts_and_digests_match_reference(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in reference_remove_repeats(texts, 100)
    ]
    assert collect_sorted(queries.repeated_passages(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    ("query", "label", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.9),
    ],
)
def test_classifiers_meet_per_class_recall_on_held_out_documents(
    spark, query, label, least_recall
):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = query(spark, data_dir).where("held_out").toPandas()
    eval_set = scores.merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    is_correct = (eval_set.score >= 0.5) == eval_set[label]
    assert is_correct.groupby(eval_set[label]).mean().min() >= least_recall
    assert is_correct.mean() >= 0.98


def test_each_stage_removes_only_expected_content(spark, odd_docs, tmp_path):
    rng = random.Random(16)
    texts = {n: generate_text(rng, 200) for n in range(100, 160)}
    texts |= {n: "$$$ ".join(generate_text(rng, 200).split()) for n in range(160, 180)}
    passage = " ".join(texts[102].split()[50:110])
    texts |= {180: texts[100].replace(" ", "  ", 1), 181: f"{texts[101]} again"}
    texts[182] = f"{generate_text(rng, 70)}#{passage}#{generate_text(rng, 70)}"
    labels = [(n, int(n < 160)) for n in range(100, 180) if n % 4]
    make_df(spark, "doc_id long, quality int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = odd_docs.unionByName(documents(spark, texts), allowMissingColumns=True)

    changes = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = Workspace(spark).stage(stage(spark, docs_df, str(tmp_path)), name)
        assert output_df.dtypes == docs_df.dtypes
        docs_df, previous_texts = output_df, texts
        texts = dict(
            collect_sorted(
                output_df.where("doc_id BETWEEN 100 AND 200"), "doc_id", "text"
            )
        )
        changes.append(
            {
                n: texts.get(n)
                for n in previous_texts
                if texts.get(n) != previous_texts[n]
            }
        )
    assert changes == [
        dict.fromkeys(range(160, 180)),
        {180: None},
        {181: None},
        {182: previous_texts[182].replace(passage, "")},
    ]
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_sorted(packed_df.select("doc_id").distinct()) == collect_sorted(
        docs_df, "doc_id"
    )


def test_pipeline_runs_all_stages_on_empty_corpus(spark, no_docs, tmp_path, events):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, quality int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    written_stages = [event["stage"] for event in events("corpus_stage_written")]
    assert written_stages == [name for name, _ in corpus_pipeline.STAGES]
