"""Corpus jobs that read a data directory's `documents` table and return compact results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.llm.bpe import encode_documents
from plumeline.llm.documents import is_held_out, load_documents, load_labels
from plumeline.llm.exact_dedup import find_exact_duplicates
from plumeline.llm.language_model import LanguageModel
from plumeline.llm.minhash import find_near_duplicates
from plumeline.llm.packing import pack_documents
from plumeline.llm.quality import score_quality
from plumeline.llm.repeats import remove_repeats
from plumeline.llm.token_files import read_token_files, write_token_files
from plumeline.llm.tokenization import resolve_tokenizer_path
from plumeline.llm.toxicity import score_toxicity
from plumeline.workspace import output_folder

BYTE_TOKENIZER = "byte_bpe_50k.json"
BYTE_END_ID = 2
WORD_TOKENIZER = "word_bpe_49k.json"
WORD_END_ID = 1


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    packed = pack_documents(
        load_documents(spark, data_dir), tokenizer_path, BYTE_END_ID
    )
    position_columns = "sequence_id", "offset"
    return packed.select(
        "doc_id", "piece", "start", "length", _ids_crc32(), *position_columns
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Arrow token files, then read them back to build a per-document index."""
    output_path = output_folder(spark, output_dir)
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    write_token_files(
        load_documents(spark, data_dir), output_path, tokenizer_path, WORD_END_ID
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", _ids_crc32()
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    encoded = encode_documents(
        load_documents(spark, data_dir), tokenizer_path, decode=True
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and return per-document removal statistics."""
    n_removed = F.col("n_bytes") - F.length("kept")
    return remove_repeats(load_documents(spark, data_dir), min_bytes=100).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams, with a similarity threshold of 0.8."""
    return find_near_duplicates(
        load_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the corpus."""
    docs = load_documents(spark, data_dir)
    held_out = is_held_out(10)
    model = LanguageModel.train(docs.where(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic passage count, holding out 20% of labels."""
    held_out = is_held_out(5)
    labels = load_labels(spark, data_dir, "toxic").where(~held_out)
    return score_toxicity(load_documents(spark, data_dir), labels).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("passages").alias("n_passages"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality, holding out 20% of labels."""
    held_out = is_held_out(5)
    labels = load_labels(spark, data_dir, "quality").where(~held_out)
    return score_quality(load_documents(spark, data_dir), labels).withColumn(
        "held_out", held_out
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(load_documents(spark, data_dir))


def _ids_crc32() -> Column:
    return F.crc32("ids").alias("ids_crc32")
