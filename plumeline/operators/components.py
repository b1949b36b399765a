"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). In each
iteration, every node is merged into the lowest-hash node in its neighbourhood. This roughly halves
even a long chain, so the iteration count is logarithmic in component size, and no component has to
be collected in one place.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumeline.workspace import checkpoint_with_metric


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a `component` label for each `node`, given `edges` with endpoint columns `a` and `b`.

    Self-loops are ignored. A single task processes all edges of a node, so this is best suited to
    low-degree graphs, such as spatial adjacency graphs.
    """
    mappings = []
    while True:
        directed_edges, edge_count = checkpoint_with_metric(
            _with_leaders(edges, seed=len(mappings))
        )
        leaders = directed_edges.select(
            "node", F.col("leader").alias("component")
        ).distinct()
        if not edge_count:
            break
        mappings.append(leaders)
        edge_key = F.least("node", "neighbour"), F.greatest("node", "neighbour")
        edges = directed_edges.groupBy(*edge_key).agg(
            F.min("leader").alias("a"), F.max("leader").alias("b")
        )

    labels = mappings.pop() if mappings else leaders
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        joined = mapping.join(final_labels, "component", "left")
        labels = joined.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _with_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return each edge in both directions, with the `leader` that its `node` is merged into."""
    both_directions = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    directed_edges = edges.where(F.col("a") != F.col("b")).select(
        F.inline(both_directions)
    )
    node_rank, neighbour_rank = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "neighbour")
    )
    leader = F.min(F.least(node_rank, neighbour_rank)).over(Window.partitionBy("node"))[
        "id"
    ]
    # Repartition by node so that deduplication and the window share a single shuffle.
    by_node = directed_edges.toDF("node", "neighbour").repartition("node")
    return by_node.distinct().withColumn("leader", leader)
