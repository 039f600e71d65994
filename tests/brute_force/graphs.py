"""Reference implementations of the iterative operators."""

import numpy as np


def flood_fill(nodes, get_neighbours) -> list[list]:
    """Return the connected components, each as a sorted list of nodes."""
    unvisited, components = set(nodes), []
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            discovered = unvisited.intersection(get_neighbours(node))
            unvisited -= discovered
            component += discovered
        components.append(sorted(component))
    return components


def solve_pagerank(weights: dict[tuple, int], damping: float = 0.85) -> list[tuple]:
    """Solve the PageRank linear system directly and return (node, degree, weighted degree, score) tuples."""
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    adjacency = np.zeros((len(node_index), len(node_index)), int)
    for (a, b), weight in weights.items():
        adjacency[node_index[a], node_index[b]] = adjacency[
            node_index[b], node_index[a]
        ] = weight
    coefficients = np.eye(len(node_index)) - damping * adjacency / adjacency.sum(axis=0)
    scores = np.linalg.solve(
        coefficients, np.full(len(node_index), (1 - damping) / len(node_index))
    )
    return list(
        zip(
            node_index,
            (adjacency > 0).sum(axis=0).tolist(),
            adjacency.sum(axis=0).tolist(),
            scores.tolist(),
        )
    )


def min_mean_distance(x: np.ndarray, y: np.ndarray, weights: np.ndarray) -> float:
    """Return the lowest weighted mean distance from any input point or the Weiszfeld geometric median estimate."""
    estimate = np.average(x, weights=weights), np.average(y, weights=weights)
    for _ in range(1000):
        scaled_weights = weights / np.maximum(
            np.hypot(x - estimate[0], y - estimate[1]), 1e-9
        )
        estimate = (
            scaled_weights @ x / scaled_weights.sum(),
            scaled_weights @ y / scaled_weights.sum(),
        )
    return (
        min(weights @ np.hypot(x - a, y - b) for a, b in {estimate, *zip(x, y)})
        / weights.sum()
    )
