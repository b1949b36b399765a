"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. All but the last
preserve the input columns, regardless of name, and their null values. Rows are deduplicated by
`doc_id`, rows with a null `doc_id` are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from plumeline.events import log_event
from plumeline.llm.documents import load_documents, load_labels, exclude_documents
from plumeline.llm.exact_dedup import find_exact_duplicates
from plumeline.llm.minhash import find_near_duplicates
from plumeline.llm.packing import pack_documents
from plumeline.llm.quality import score_quality
from plumeline.llm.queries import BYTE_END_ID, BYTE_TOKENIZER
from plumeline.llm.repeats import strip_repeats
from plumeline.llm.tokenization import resolve_tokenizer_path
from plumeline.workspace import Workspace


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on the labels in `sf_dir`."""
    scores = score_quality(docs, load_labels(spark, sf_dir, "quality"))
    return exclude_documents(docs, scores.where("NOT kept"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts differing only in whitespace, keeping the lowest ID. Null counts as empty."""
    return exclude_documents(docs, find_exact_duplicates(docs).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return exclude_documents(
        docs,
        find_near_duplicates(docs, shingle_words=5, threshold=0.8).where("NOT kept"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of any 100-byte substring and drop the documents this empties."""
    return strip_repeats(docs, min_bytes=100)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's token IDs and position."""
    return pack_documents(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), BYTE_END_ID, capacity=1024
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, writing each result as Parquet for the next."""
    workspace = Workspace(spark)
    docs = load_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = workspace.stage(stage(spark, docs, sf_dir), name)
        log_event("corpus_stage_written", stage=name, rows=docs.count())
    return docs
