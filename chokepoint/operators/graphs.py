"""Graph algorithms over edge tables with `source` and `target` columns.

Each runs as iterative joins and aggregations, regardless of graph size. High-degree nodes are partially aggregated
before the shuffle, and joins are structured so that adaptive query execution can split skewed partitions. Lineage is
truncated by staging to the shared directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from chokepoint.functions.numbers import sum_columns
from chokepoint.operators.joins import attach
from chokepoint.session import stage

_ROUNDS_PER_STAGE = 5


def pagerank(
    edges: DataFrame, graph: str, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank (`rank`) and in-degree (`incoming`) of every `node` in each `graph`.

    Edges must be distinct and have a positive `weight`. Ranks are initialized uniformly and sum to 1 per graph.
    Dangling nodes (those without outgoing edges) distribute their rank uniformly.

    The total dangling rank is tracked by a virtual node with a null id and an edge to every other node. Each
    contribution to a dangling node is also sent to the virtual node, so an iteration needs one join and one sum.
    """
    edges = stage(edges.select(graph, "source", "target", "weight"))
    endpoints = edges.selectExpr(
        graph,
        "stack(2, source, weight, 0, target, NULL, 1) AS (node, outflow, incoming)",
    )
    nodes = stage(
        endpoints.groupBy(graph, "node").agg(*sum_columns("outflow", "incoming"))
    )
    nodes = attach(
        nodes, nodes.groupBy(graph).agg((1 / count("*")).alias("even")), [graph]
    )

    outgoing = edges.join(
        nodes.selectExpr(graph, "node AS source", "outflow"), [graph, "source"]
    )
    edge_transitions = outgoing.selectExpr(
        graph, "source", "target", "weight / outflow AS share"
    )
    transitions = edge_transitions.union(
        nodes.selectExpr(graph, "NULL", "node", "even")
    )
    receivers = nodes.selectExpr(
        graph,
        "node AS target",
        "explode(IF(outflow IS NULL, array(node, NULL), array(node))) AS receiver",
    )
    src, dst = (
        struct(graph, col(endpoint).alias("id")) for endpoint in ("source", "receiver")
    )
    transitions = stage(
        transitions.join(receivers, [graph, "target"]).select(
            src.alias("origin"), dst.alias("node"), "share"
        )
    )

    uniform_rank = F.sum(when(col("origin.id").isNull(), col("share")))
    ranks = transitions.groupBy(f"node.{graph}", "node.id").agg(
        uniform_rank.alias("rank")
    )
    for step in range(1, steps + 1):
        contributions = transitions.join(ranks, col("origin") == struct(graph, "id"))
        rank = (1 - damping) * uniform_rank + damping * F.sum(
            col("rank") * col("share")
        )
        ranks = contributions.groupBy(f"node.{graph}", "node.id").agg(
            rank.alias("rank")
        )
        if step % _ROUNDS_PER_STAGE == 0:
            ranks = stage(ranks)
    return (
        ranks.withColumnRenamed("id", "node")
        .join(nodes, [graph, "node"])
        .select(graph, "node", "rank", "incoming")
    )


def hop_distances(edges: DataFrame, graph: str) -> DataFrame:
    """Compute the shortest path length (`hops`) from each `source` to every other reachable `target`, per `graph`.

    Each iteration extends the longest known paths by all known paths, doubling the maximum distance covered.
    """
    one_hop = (
        edges.select(graph, "source", "target").filter("source != target").distinct()
    )
    distances = stage(one_hop.withColumn("hops", lit(1).cast("bigint")))
    max_hops = 1
    while not (frontier := distances.filter(col("hops") == max_hops)).isEmpty():
        extended = frontier.join(
            distances.toDF(graph, "target", "next", "further"), [graph, "target"]
        )
        paths = distances.union(
            extended.filter("source != next").selectExpr(
                graph, "source", "next", "hops + further"
            )
        )
        distances = stage(
            paths.groupBy(graph, "source", "target").agg(F.min("hops").alias("hops"))
        )
        max_hops = 2 * max_hops
    return distances


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every `node` of an undirected graph with its `component`, identified by a representative node.

    Pass isolated nodes as self-loops. In each iteration, every node picks the neighbour with the smallest hash as its
    parent, then merges into its parent or grandparent, whichever has the lower hash. Stars and cliques contract in one
    iteration, and a chain shrinks by a constant factor, so it needs only a logarithmic number of iterations.
    """
    both_directions = expr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    canonical_edge = [
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    ]
    mappings = []
    while not mappings or not edges.isEmpty():
        neighbour_hash = xxhash64(lit(len(mappings)), "neighbour")
        candidate = struct(
            expr("node = neighbour AS is_loop"),
            neighbour_hash.alias("lot"),
            col("neighbour").alias("id"),
        )
        parents = stage(
            edges.select(both_directions)
            .groupBy("node")
            .agg(F.min(candidate).alias("choice"))
        )
        ancestors = parents.join(
            parents.toDF("chosen", "onward"), col("choice.id") == col("chosen")
        )
        mapping = stage(
            ancestors.select("node", least("choice", "onward")["id"].alias("component"))
        )
        relabelled = relabel_nodes(
            relabel_nodes(edges, "source", mapping), "target", mapping
        )
        edges = stage(
            relabelled.filter("source != target").selectExpr(canonical_edge).distinct()
        )
        mappings.append(mapping)

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = stage(relabel_nodes(mapping, "component", components))
    return components


def relabel_nodes(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace the node ids in `column` using a (node, component) mapping. Unmatched values are left unchanged."""
    joined = df.join(
        components.toDF("_node", "_component"), col(column) == col("_node"), "left"
    )
    return joined.withColumn(column, coalesce("_component", column)).drop(
        "_node", "_component"
    )
