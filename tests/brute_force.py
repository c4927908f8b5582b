"""Pure Python reference implementations shared across tests."""

from collections import Counter


def reference_pagerank(
    weights: dict[tuple[int, int], float], steps: int
) -> list[tuple]:
    """Compute weighted PageRank and return (node, rank, in-degree) for each node."""
    nodes = {node for edge in weights for node in edge}
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    ranks = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(steps):
        contributions = dict.fromkeys(
            nodes,
            sum(ranks[node] for node in nodes if node not in out_weights) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += ranks[source] * weight / out_weights[source]
        ranks = {node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes}
    in_degrees = Counter(target for _, target in weights)
    return [(node, ranks[node], in_degrees[node]) for node in nodes]
