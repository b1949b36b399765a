"""Connected components for skewed document graphs, where one node may have most of the edges.

Until the edges fit in a single task, each node is contracted into its lowest-hash neighbour
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020). This step is an
aggregation, so high-degree nodes are partially aggregated in each task before the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumeline.llm.batches import Columns, map_batches
from plumeline.operators.joins import Lookup
from plumeline.workspace import checkpoint, checkpoint_with_metric

LINKS_PER_TASK = 500_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each `doc_id` in the (`a`, `b`) edge list with its `component`'s minimum ID."""
    contractions = []
    edges, num_edges = checkpoint_with_metric(edges.select("a", "b"))
    while num_edges > LINKS_PER_TASK:
        leaders = checkpoint(_select_leaders(edges, seed=len(contractions)))
        contractions.append(leaders)
        for endpoint, other_endpoint in ("ab", "ba"):
            joined = Lookup(leaders.toDF(endpoint, "leader"), [endpoint]).attach(
                edges, [other_endpoint]
            )
            edges = checkpoint(
                joined.select(
                    F.col("leader").alias(endpoint), other_endpoint
                ).distinct()
            )
        edges, num_edges = checkpoint_with_metric(
            edges.where("a != b").select("a", "b")
        )

    labels = map_batches(
        edges.repartition(1), _label_components, "doc_id long, component long"
    )
    if not contractions:
        return labels
    for leaders in reversed(contractions):
        joined = Lookup(labels.toDF("leader", "component"), ["leader"]).attach(
            leaders, ["doc_id"]
        )
        labels = joined.select(
            "doc_id", F.coalesce("component", "leader").alias("component")
        )
    labels = checkpoint(labels)
    min_ids = labels.groupBy("component").agg(F.min("doc_id").alias("first"))
    min_id_lookup = Lookup(min_ids, ["component"])
    return min_id_lookup.attach(labels, ["doc_id"]).select(
        "doc_id", F.col("first").alias("component")
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the lowest hash among itself and its neighbours."""
    node_hash = partial(F.xxhash64, F.lit(seed))
    candidate = F.when(node_hash("a") < node_hash("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("doc_id"), candidate.alias("offer")
    )
    return candidates.groupBy("doc_id").agg(
        F.min_by("offer", node_hash("offer")).alias("leader")
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Label connected components in memory.

    Hook each root to its smallest neighbouring root and compress paths until no edges remain.
    """
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    node_ids, edges = np.unique(np.concatenate(edge_arrays), return_inverse=True)
    edges = edges.reshape(-1, 2)
    parents = np.arange(len(node_ids))
    while len(edges):
        np.minimum.at(parents, edges.max(axis=1), edges.min(axis=1))
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
        edges = parents[edges]
        edges = edges[edges[:, 0] != edges[:, 1]]
    yield node_ids, node_ids[parents]
