"""Near-duplicate detection using MinHash LSH with tensored banding.

A document's signature is split into short *parts*, and each pair of parts is one hash table's key
(Andoni and Indyk; Sundaram et al., "Streaming similarity search over one billion tweets", VLDB
2013). So 24 parts of 4 minhashes give 276 tables with 8-hash keys, from 96 minhashes, not 2,208.

Buckets are never expanded into pairs. Each picks a pseudo-random *centre* document, and buckets
with the same centre merge into a *candidate group* (the `hood` column), so documents that collide
in many tables are compared only a few times. A task verifies one *tile* (comparison block) of a
group against the full texts and returns at most one edge per document. A large group is first split
into tiles that each include its centre, which resolves a near-duplicate cluster of any size. Only
documents left outside the group's largest connected component are then compared with the rest.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, map_batches, map_texts, iter_group_chunks
from plumeline.llm.components import find_connected_components
from plumeline.llm.documents import join_by_id, select_texts
from plumeline.llm.ragged import Ragged, run_starts, span_indices
from plumeline.llm.shuffles import shuffles_freed
from plumeline.llm.words import GOLDEN_GAMMA, Words, mix64
from plumeline.operators.joins import Lookup, salted_join
from plumeline.operators.partitioning import repartition_by_keys
from plumeline.workspace import Workspace, checkpoint

# Approximate document and shingle limits per chunk. A tile contains one or two chunks.
CHUNK_DOCUMENTS = 750
CHUNK_SHINGLES = 150_000

_SMALL_GROUP_SIZE = 8
_SHINGLES_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Banding:
    """LSH parameters. Longer parts reduce false positives; more parts reduce false negatives."""

    parts: int = 24
    hashes_per_part: int = 4

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that fewer than two parts match at this Jaccard similarity."""
        match_prob = similarity**self.hashes_per_part
        return (1 - match_prob) ** (self.parts - 1) * (
            1 - match_prob + self.parts * match_prob
        )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: Banding = Banding(),
) -> DataFrame:
    """Cluster near duplicates, returning each `doc_id` with `n_shingles`, `component_id` and `kept`.

    Texts are split on ASCII whitespace, with A-Z lower-cased. Two documents share an edge if the
    Jaccard similarity of their shingle sets is at least `threshold` (inclusive). Each edge is
    verified against the actual words. The default banding misses one pair in 18,000 at 0.8, and
    one in a million at 0.85. Each component is labelled with its smallest id, which is kept.

    A text shorter than `shingle_words` is one shingle, and long texts are not truncated. Null, empty
    and blank texts have no shingles and never match. Rows are deduplicated by id, rows with a null
    id are dropped, and other columns are ignored. Empty input returns no rows.
    """
    texts = select_texts(docs)
    threshold = Fraction(threshold).limit_denominator(10**6)
    with Workspace(docs.sparkSession) as workspace, shuffles_freed(docs.sparkSession):
        doc_signatures = workspace.stage(
            signatures(texts, shingle_words, banding), "signatures"
        )
        representatives, duplicates = _split_exact_duplicates(
            doc_signatures.where("n_shingles > 0")
        )
        bucket_entries = _assign_lsh_buckets(
            checkpoint(_keep_shared_parts(representatives))
        )
        members = workspace.stage(
            _find_candidate_groups(bucket_entries).union(duplicates), "members"
        )
        candidate_texts = join_by_id(texts, members.select("doc_id").distinct())
        verify = partial(
            _verify,
            workspace.stage(candidate_texts, "candidates"),
            shingle_words,
            threshold,
        )

        chunk_counts = members.groupBy("hood").agg(
            _chunk_count(F.sum(_document_weight())).alias("chunks")
        )
        large_groups = Lookup(chunk_counts.where("chunks > 1"), ["hood"])
        edges = verify(_tiles_around_centres(large_groups.attach(members, ["doc_id"])))
        labels = Lookup(find_connected_components(edges), ["doc_id"])
        if not large_groups.is_empty:
            unresolved = labels.attach(
                large_groups.attach(members, ["doc_id"], "left_semi"), ["hood"]
            )
            edges = edges.union(verify(_tiles_across_components(unresolved)))
            labels = Lookup(find_connected_components(edges), ["doc_id"])

        component = F.coalesce("component", "doc_id")
        labelled = labels.attach(doc_signatures, ["doc_id"]).select(
            "doc_id",
            "n_shingles",
            component.alias("component_id"),
            (component == F.col("doc_id")).alias("kept"),
        )
        return checkpoint(labelled)


def signatures(texts: DataFrame, shingle_words: int, banding: Banding) -> DataFrame:
    """Compute `n_shingles`, a shingle set `digest` and the MinHash `parts` for each `doc_id`."""
    n_hashes = banding.parts * banding.hashes_per_part
    multipliers = (
        mix64(np.arange(1, n_hashes + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
            np.uint32
        )
        | 1
    )

    def compute_signatures(batch: pa.RecordBatch, texts: Ragged) -> Columns:
        shingles = _distinct_shingles(Words.of(texts).hashes(), shingle_words)
        non_empty_idx = np.flatnonzero(shingles.lengths)
        values = shingles.values.astype(np.uint32)
        starts = shingles.starts[non_empty_idx]
        minhashes = np.zeros((n_hashes, len(texts)), np.uint64)
        for row, multiplier in zip(minhashes, multipliers):
            row[non_empty_idx] = np.minimum.reduceat(values * multiplier, starts)

        parts = np.arange(1, banding.parts + 1, dtype=np.uint64)[:, None]
        for hash_slice in minhashes.reshape(banding.hashes_per_part, banding.parts, -1):
            parts = mix64(parts * GOLDEN_GAMMA + hash_slice)
        part_lists = pa.FixedSizeListArray.from_arrays(
            parts.T.ravel().view(np.int64), banding.parts
        )
        digests = shingles.sums(shingles.values.view(np.int64))
        return batch["doc_id"], shingles.lengths, digests, part_lists

    return map_texts(
        texts,
        compute_signatures,
        "doc_id long, n_shingles long, digest long, parts array<long>",
    )


def _distinct_shingles(words: Ragged, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text."""
    counts = np.maximum(words.lengths - width + 1, np.minimum(words.lengths, 1))
    shingle_starts = span_indices(words.starts, counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    hashes = words.values[shingle_starts]
    for offset in range(1, width):
        next_words = words.values.take(shingle_starts + offset, mode="clip")
        hashes = hashes * GOLDEN_GAMMA + next_words * (
            shingle_starts + offset < text_ends
        )
    shingles = Ragged.of_lengths(mix64(hashes), counts)
    for doc_shingles in shingles:
        doc_shingles.sort()
    is_first = shingles.values != np.roll(shingles.values, 1)
    is_first[shingles.starts[counts > 0]] = True
    return shingles.where(is_first)


def _split_exact_duplicates(doc_signatures: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the lowest-id document per shingle set, and the duplicates as candidate groups."""
    keyed = doc_signatures.withColumn("signature", F.xxhash64("parts"))
    keys = ["digest", "signature"]
    groups = keyed.groupBy(keys).agg(
        F.min("doc_id").alias("first"), F.count("*").alias("size")
    )
    flagged = Lookup(groups.where("size > 1").drop("size"), keys).attach(
        keyed, ["doc_id"]
    )
    is_first = F.coalesce("first", "doc_id") == F.col("doc_id")
    representatives = flagged.where(is_first).select(doc_signatures.columns)
    duplicates = flagged.where(F.col("first").isNotNull())
    return representatives, duplicates.select(
        F.xxhash64(*keys), "first", "doc_id", "n_shingles"
    )


def _keep_shared_parts(doc_signatures: DataFrame) -> DataFrame:
    """Keep only parts shared with another document, as unique parts cannot form a matching key."""
    parts = doc_signatures.select(
        "doc_id", "n_shingles", F.explode("parts").alias("part")
    )
    shared_parts = Lookup(
        parts.groupBy("part").count().where("count > 1").select("part"), ["part"]
    )
    return (
        shared_parts.attach(parts, ["doc_id"], "left_semi")
        .groupBy("doc_id", "n_shingles")
        .agg(F.sort_array(F.collect_list("part")).alias("parts"))
        .where(F.size("parts") > 1)
    )


def _assign_lsh_buckets(doc_signatures: DataFrame) -> DataFrame:
    """Assign each document to one `bucket` per pair of its signature parts."""
    exploded = doc_signatures.select("*", F.posexplode("parts").alias("place", "one"))
    remaining_parts = F.slice("parts", F.col("place") + 2, F.size("parts"))
    part_pairs = exploded.select(
        "doc_id", "n_shingles", "one", F.explode(remaining_parts).alias("other")
    )
    return part_pairs.select(
        F.xxhash64("one", "other").alias("bucket"), "doc_id", "n_shingles"
    )


def _find_candidate_groups(bucket_entries: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets with their group id (`hood`) and `centre`."""
    centre = F.min_by("doc_id", F.xxhash64("doc_id")).alias("centre")
    buckets = bucket_entries.groupBy("bucket").agg(centre, F.count("*").alias("size"))
    centres = checkpoint(buckets.where("size > 1").drop("size"))
    with_centres = salted_join(bucket_entries, centres, ["bucket"], ["doc_id"], "inner")
    members = with_centres.drop("bucket").distinct()
    return members.select(
        F.xxhash64("centre").alias("hood"), "centre", "doc_id", "n_shingles"
    )


def _document_weight() -> Column:
    """Return how much of a chunk's `CHUNK_SHINGLES` capacity a document uses."""
    min_weight = F.lit(CHUNK_SHINGLES // CHUNK_DOCUMENTS)
    return F.least(F.greatest("n_shingles", min_weight), F.lit(CHUNK_SHINGLES))


def _chunk_count(load: Column) -> Column:
    return F.ceil(load / CHUNK_SHINGLES)


def _tiles_around_centres(members: DataFrame) -> DataFrame:
    """Hash-partition each candidate group into `chunks` tiles, replicating its centre to each."""
    n_chunks = F.coalesce("chunks", F.lit(1))
    assigned_chunk = F.array(F.pmod(F.hash("doc_id"), n_chunks))
    all_chunks = F.sequence(F.lit(0), n_chunks - 1)
    chunk = F.explode(
        F.when(F.col("doc_id") == F.col("centre"), all_chunks).otherwise(assigned_chunk)
    )
    chunked = members.withColumn("chunk", chunk)
    tile = F.xxhash64("hood", "chunk").alias("tile")
    return chunked.select(tile, "doc_id", F.col("doc_id").alias("component"))


def _tiles_across_components(members: DataFrame) -> DataFrame:
    """Pair each chunk outside a group's largest component with every other chunk in the group."""
    members = checkpoint(
        members.withColumn("component", F.coalesce("component", "doc_id"))
    )
    components = members.groupBy("hood", "component").agg(
        F.sum(_document_weight()).alias("load")
    )
    group_stats = components.groupBy("hood").agg(
        F.max_by("component", "load").alias("largest"),
        _chunk_count(F.max("load")).alias("inner"),
        _chunk_count(F.sum("load") - F.max("load")).alias("outer"),
    )
    unresolved = Lookup(group_stats.where("outer > 0"), ["hood"]).attach(
        members, ["doc_id"], "inner"
    )

    n_inner, n_outer = F.col("inner"), F.col("outer")
    outside_largest = F.col("component") != F.col("largest")
    id_hash = F.hash("doc_id")
    chunk = F.when(outside_largest, F.pmod(id_hash, n_outer)).otherwise(
        n_outer + F.pmod(id_hash, n_inner)
    )
    partner_chunks = F.sequence(
        F.lit(0), F.when(outside_largest, n_outer + n_inner).otherwise(n_outer) - 1
    )
    paired = unresolved.withColumn("chunk", chunk).withColumn(
        "partner", F.explode(partner_chunks)
    )
    tile = F.xxhash64(
        "hood", F.least("chunk", "partner"), F.greatest("chunk", "partner")
    )
    return paired.where("chunk != partner").select(
        tile.alias("tile"), "doc_id", "component"
    )


def _verify(
    texts: DataFrame, width: int, threshold: Fraction, tiles: DataFrame
) -> DataFrame:
    """Return enough component edges (`a`, `b`) to connect the verified matches in each `tile`."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles in iter_group_chunks(batches, "tile", CHUNK_SHINGLES):
            texts, components = tiles["text"].to_pylist(), tiles["component"].to_numpy()
            bounds = [*run_starts(tiles["tile"].to_numpy()), len(texts)]
            edges = set()
            for start, end in zip(bounds, bounds[1:]):
                shingle_sets = [_shingle_set(text, width) for text in texts[start:end]]
                sizes = np.array([*map(len, shingle_sets)])
                intersections = _intersection_sizes(shingle_sets)
                unions = sizes[:, None] + sizes - intersections
                roots = _find_component_roots(
                    intersections * threshold.denominator
                    >= unions * threshold.numerator
                )
                tile_components = components[start:end]
                edges.update(
                    edge
                    for edge in zip(tile_components[roots], tile_components)
                    if edge[0] != edge[1]
                )
            yield np.array(sorted(edges), np.int64).reshape(-1, 2).T

    texts = texts.withColumn("text", F.col("text").cast("binary"))
    tile_texts = salted_join(checkpoint(tiles), texts, ["doc_id"], ["tile"], "inner")
    partitioned = repartition_by_keys(tile_texts, "tile").sortWithinPartitions("tile")
    return checkpoint(map_batches(partitioned, find_edges, "a long, b long"))


def _shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _intersection_sizes(sets: list[set]) -> np.ndarray:
    """Compute off-diagonal intersection sizes, using binary matrix products for large groups."""
    intersections = np.zeros((len(sets), len(sets)), np.int64)
    if len(sets) <= _SMALL_GROUP_SIZE:
        for (i, left), (j, right) in combinations(enumerate(sets), 2):
            intersections[i, j] = intersections[j, i] = len(left & right)
        return intersections

    shared_shingles = (
        shingle for shingle, count in Counter(chain(*sets)).items() if count > 1
    )
    shingle_ids = {shingle: index for index, shingle in enumerate(shared_shingles)}
    columns = np.fromiter(map(shingle_ids.get, chain(*sets), repeat(-1)), np.int64)
    rows = np.repeat(np.arange(len(sets)), [*map(len, sets)])
    for start in range(0, len(shingle_ids), _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_PRODUCT, len(shingle_ids) - start)),
            np.float32,
        )
        in_block = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int32)
    return intersections


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the lowest node index in each node's connected component of an adjacency matrix."""
    roots = np.full(len(adjacency), -1)
    for node in range(len(adjacency)):
        frontier = [node] if roots[node] < 0 else []
        while len(frontier):
            roots[frontier] = node
            frontier = (adjacency[frontier].any(axis=0) & (roots < 0)).nonzero()[0]
    return roots
