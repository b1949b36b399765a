"""Loaders and shared transformations for the documents and labels tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumeline.filesystem import Location
from plumeline.operators.dedup import drop_copies
from plumeline.operators.joins import Lookup
from plumeline.schemas import quoted, require_columns

# Minimum input split size that Spark assigns to a task.
_MIN_SPLIT_BYTES = 4 << 20


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning it if it is too small to use all cores."""
    path = f"{data_dir}/documents.parquet"
    parallelism = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    is_small = Location(spark, path).size() < parallelism * _MIN_SPLIT_BYTES
    return docs.repartition(parallelism) if is_small else docs


def load_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    """Read `doc_id` and `label_column`, aliased as `label`, from the `labels` table."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.select("doc_id", F.col(label_column).alias("label"))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the lexicographically greatest text per `doc_id`, dropping null IDs."""
    require_columns(docs.columns, ["doc_id", "text"], "the documents table")

    def keep_max_text(duplicates: DataFrame) -> DataFrame:
        row = F.struct(*map(quoted, duplicates.columns))
        max_row = F.max_by(row, F.struct("text", row.cast("string")))
        return duplicates.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")

    return drop_copies(docs.where(F.col("doc_id").isNotNull()), "doc_id", keep_max_text)


def sanitised_text() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )


def select_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select a unique `doc_id` and sanitised `text`, both non-null, plus any `extra_columns`."""
    return deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), sanitised_text(), *extra_columns
    )


def join_by_id(docs: DataFrame, attributes: DataFrame, how: str = "inner") -> DataFrame:
    """Join `docs` to `attributes`, which has one row per `doc_id`.

    If `attributes` is small enough, it is broadcast to avoid shuffling the texts.
    """
    lookup = Lookup(attributes, ["doc_id"])
    right = F.broadcast(lookup.rows) if lookup.fits_broadcast else lookup.rows
    return docs.join(right, "doc_id", how)


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the documents whose `doc_id` is not in `excluded`, with all columns unchanged."""
    remaining = join_by_id(
        deduplicate_by_id(docs), excluded.select("doc_id"), "left_anti"
    )
    return remaining.select(*map(quoted, docs.columns))


def is_held_out(modulus: int) -> Column:
    """Flag a deterministic holdout: the CRC-32 of the `doc_id` string is divisible by `modulus`."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus == 0


def lot(seed: int = 0) -> Column:
    """Hash `doc_id` to a pseudorandom number between 0 and 1 that is stable across retries."""
    return F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5


def sample_rows(
    df: DataFrame, total_rows: int, sample_size: int, seed: int = 0
) -> DataFrame:
    """Deterministically sample at most `sample_size` of the `total_rows` rows in `df`."""
    if total_rows <= sample_size:
        return df
    # Prefilter to keep the final sort small, regardless of the number of upstream tasks.
    candidates = df.where(lot(seed) < (1.2 * sample_size + 100) / total_rows)
    return candidates.orderBy(lot(seed), "doc_id").limit(sample_size)


def sample_labels(labels: DataFrame, doc_ids: DataFrame, sample_size: int) -> DataFrame:
    """Sample at most `sample_size` rows of `doc_id` and `label` for the documents in `doc_ids`.

    Labels other than 0 and 1 are ignored, as are documents labelled both 0 and 1.
    """
    label = F.col("label").try_cast("double")
    valid_labels = (
        labels.where(label.isin(0, 1))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.avg(label).alias("mean"))
        .where(F.col("mean").isin(0, 1))
        .join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", F.col("mean").cast("int").alias("label"))
    )
    return sample_rows(valid_labels, valid_labels.count(), sample_size)
