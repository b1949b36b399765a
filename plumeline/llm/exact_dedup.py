"""Exact deduplication, with built-in functions only.

Documents are grouped by a 128-bit hash, which moves no text. Only the texts of documents that
share a hash are then compared, so a collision never merges different texts. Both steps are
aggregations: each task reduces its own copies first, however large their group is.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.llm.documents import join_by_id, select_texts
from plumeline.operators.joins import Lookup, salted_join
from plumeline.workspace import checkpoint


def collapse_whitespace(text: Column) -> Column:
    """Each run of ASCII white space as one space. Lone spaces need no replacing and are skipped."""
    return F.regexp_replace(text, r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = collapse_whitespace,
    hash_bytes: int = 16,
) -> DataFrame:
    """Group the documents whose texts are identical after `normalise`; the smallest id stays.

    Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` of
    the normalised text, whose first `hash_bytes` are the content hash.

    Null and empty texts form one group, and long ones are compared whole. Rows that share an id
    count once, rows without one are left out, other columns are ignored, and an empty table gives
    no rows.
    """
    texts = select_texts(docs)
    content = normalise(F.col("text")).cast("binary").alias("content")
    digests = checkpoint(
        texts.select("doc_id", F.sha2(content, 256).alias("text_sha256"))
    )
    hashed = digests.withColumn(
        "hash", F.unhex(F.substring("text_sha256", 1, 2 * hash_bytes))
    )

    shared = Lookup(
        hashed.groupBy("hash").count().where("count > 1").select("hash"), ["hash"]
    )
    suspects = shared.attach(hashed.select("doc_id", "hash"), ["doc_id"], "left_semi")
    contents = join_by_id(texts, suspects).select("doc_id", "hash", content)
    grouped = digests.join(
        _verify_candidate_groups(suspects, contents), "doc_id", "left"
    )

    keep_id = F.coalesce("keep_id", "doc_id")
    return grouped.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )


def _verify_candidate_groups(suspects: DataFrame, contents: DataFrame) -> DataFrame:
    """`keep_id` and `group_size` of each suspect, by its bytes.

    Where all texts of a hash prove equal, the hash alone leads each document to its group. Texts
    are joined only where they collide.
    """
    summary = _group_by_content(contents).groupBy("hash")
    by_hash = Lookup(
        summary.agg(
            F.min("keep_id").alias("keep_id"),
            F.sum("group_size").alias("group_size"),
            (F.count("*") > 1).alias("collides"),
        ),
        ["hash"],
    )
    columns = ["doc_id", "keep_id", "group_size"]
    confirmed = (
        by_hash.attach(suspects, ["doc_id"], "inner")
        .where("NOT collides")
        .select(columns)
    )
    if by_hash.rows.where("collides").isEmpty():
        return confirmed
    marked = by_hash.attach(contents, ["doc_id"], "inner")
    colliding = checkpoint(marked.where("collides").select(contents.columns))
    resolved = salted_join(
        colliding,
        _group_by_content(colliding),
        ["hash", "content"],
        ["doc_id"],
        "inner",
    )
    return confirmed.union(resolved.select(columns))


def _group_by_content(contents: DataFrame) -> DataFrame:
    measures = F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    return contents.groupBy("hash", "content").agg(*measures)
