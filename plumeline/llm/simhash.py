"""SimHash fingerprints and the search for close ones, with built-in functions only.

See Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002), and Manku,
Jain and Das Sarma, "Detecting near-duplicates for web crawling" (WWW 2007).
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.llm.documents import select_texts
from plumeline.operators.joins import Lookup, salted_join
from plumeline.workspace import checkpoint

BITS = 64

# No single blob of characters may outvote the words around it.
MAX_TERM_WEIGHT = 24

_HALF_BITS = BITS // 2


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """`doc_id` and a 64-bit `fingerprint`, which differs in few bits between similar texts.

    The terms are a text's different lower-cased words. Each votes on every bit, for or against as
    its hash says, with its length as its weight: long words are rarer and say more. Nothing else
    enters, so fingerprints from different corpora can be compared.

    A tied vote gives a 0 bit, so null, empty and blank texts have fingerprint 0. Long texts vote
    whole. Rows that share an id count once, rows without one are left out, other columns are
    ignored, and an empty table gives no rows.
    """
    terms = F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+")))
    votes = select_texts(docs).select("doc_id", terms.alias("term"))
    weight = F.least(F.length("term"), F.lit(MAX_TERM_WEIGHT)).cast("long")
    votes = votes.select(
        "doc_id", F.xxhash64("term").alias("hash"), weight.alias("weight")
    )

    # One sum holds the weight in favour of two bits, as a text weighs less than 2^31 in all.
    tallies = [
        F.expr(
            f"sum((shiftrightunsigned(hash, {bit}) & {1 << _HALF_BITS | 1}) * weight) AS for_{bit}"
        )
        for bit in range(_HALF_BITS)
    ]
    in_favour = [f"(for_{bit} & {(1 << _HALF_BITS) - 1})" for bit in range(_HALF_BITS)]
    in_favour += [f"shiftright(for_{bit}, {_HALF_BITS})" for bit in range(_HALF_BITS)]
    won = [
        f"if({ayes} > total - {ayes}, shiftleft(1L, {bit}), 0L)"
        for bit, ayes in enumerate(in_favour)
    ]
    counted = votes.groupBy("doc_id").agg(F.sum("weight").alias("total"), *tallies)
    return counted.select("doc_id", F.expr(" | ".join(won)).alias("fingerprint"))


def distance(one: str, other: str) -> Column:
    """The number of bits in which two fingerprint columns differ."""
    return F.bit_count(F.col(one).bitwiseXOR(F.col(other)))


def hamming_similarity(one: str, other: str) -> Column:
    """The share of bits that agree: 1 for equal texts, about 0.5 for unrelated ones."""
    return 1 - distance(one, other) / BITS


def find_similar_fingerprints(
    prints: DataFrame, radius: int = 3, blocks: int = 6
) -> DataFrame:
    """Every pair of different fingerprints within `radius` bits: `low`, `high` and `distance`.

    The bits are cut into `blocks`, of which such a pair can differ in `radius` at most. There is
    one table for each choice of the other blocks, keyed by them, so the pair meets in at least one
    table; the first of those reports it. Masking the key's blocks has the effect of permuting
    them to the front. Copies enter as one fingerprint, and crowded keys are salted.
    """
    masks = _table_masks(radius, blocks)
    entries = checkpoint(prints.select("fingerprint").dropna().distinct()).select(
        "fingerprint", F.posexplode(F.array(*masks)).alias("table", "mask")
    )
    key = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("key")
    keyed = entries.select("table", key, "fingerprint")
    low, high = (keyed.withColumnRenamed("fingerprint", end) for end in ("low", "high"))
    met = salted_join(low, high, ["table", "key"], ["low"], "inner")

    differing = F.col("low").bitwiseXOR(F.col("high"))
    first_table = F.coalesce(
        *[
            F.when(differing.bitwiseAND(mask) == 0, table)
            for table, mask in enumerate(masks)
        ]
    )
    close = (F.col("low") < F.col("high")) & (distance("low", "high") <= radius)
    pairs = met.where(close & (F.col("table") == first_table))
    return pairs.select("low", "high", distance("low", "high").alias("distance"))


def with_neighbours(prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """Each `doc_id` and `fingerprint` with the documents within `radius` bits of it.

    `n_neighbours` counts the other such documents, copies included. `first_neighbour_id` is the
    smallest id among them and the document itself. No pair of documents is ever built.
    """
    prints = checkpoint(prints.select("doc_id", "fingerprint"))
    measures = F.count("*").alias("size"), F.min("doc_id").alias("first_id")
    copies = checkpoint(prints.groupBy("fingerprint").agg(*measures))
    pairs = find_similar_fingerprints(copies, radius, blocks)
    both_ways = F.stack(F.lit(2), "low", "high", "high", "low")
    links = pairs.select(both_ways.alias("centre", "fingerprint"))
    reached = links.join(copies, "fingerprint").select("centre", "size", "first_id")
    around = copies.union(reached).groupBy("fingerprint")
    totals = around.agg(
        (F.sum("size") - 1).alias("n_neighbours"),
        F.min("first_id").alias("first_neighbour_id"),
    )
    attached = Lookup(totals, ["fingerprint"]).attach(prints, ["doc_id"])
    return attached.select(
        "doc_id", "fingerprint", "n_neighbours", "first_neighbour_id"
    )


def _table_masks(radius: int, blocks: int) -> list[Column]:
    """The bits of each table's key."""
    if not 0 <= radius < blocks <= BITS:
        raise ValueError(
            f"a radius of {radius} needs more than {radius} blocks, not {blocks}"
        )
    edges = [BITS * block // blocks for block in range(blocks + 1)]
    block_masks = [(1 << end) - (1 << start) for start, end in zip(edges, edges[1:])]
    masks = map(sum, combinations(block_masks, blocks - radius))
    return [F.lit(mask - (mask >> (BITS - 1) << BITS)).cast("long") for mask in masks]
