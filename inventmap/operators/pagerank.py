"""Weighted PageRank over many undirected graphs at once."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)

from inventmap.operators.joins import lookup_join, force_shuffle_join
from inventmap.runtime import materialize

# Iterations between convergence checks. Each check materializes the scores, which truncates their lineage.
STEPS_PER_CHECK = 8

# Approximate number of transitions packed into one row. Higher-degree nodes span several rows.
TRANSITIONS_PER_ROW = 128


def pagerank(
    edges: DataFrame, graph_col: str, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute ``partners`` (degree), ``strength`` (weighted degree) and ``score`` for each ``node`` of each graph.

    ``edges`` holds each undirected edge (a, b) of a graph once, with an integer ``weight``. A graph's scores
    sum to 1. They are propagated along the edges by joins until the L1 error bound is at most ``tolerance``.
    The graphs are undirected, so the iteration matrix has real eigenvalues and Chebyshev acceleration applies
    (Golub and Varga, 1961): at a damping of 0.85 it needs under a third of the steps of plain power iteration.
    """
    key = [graph_col, "node"]
    both_directions = inline(
        array(struct("a", "b"), struct(col("b").alias("a"), col("a").alias("b")))
    )
    directed_edges = materialize(
        edges.select(graph_col, both_directions.alias("node", "partner"), "weight")
    )
    nodes = directed_edges.groupBy(*key).agg(
        count("*").alias("partners"), F.sum("weight").alias("strength")
    )
    nodes = materialize(
        lookup_join(
            nodes,
            nodes.groupBy(graph_col).agg((1 / count("*")).alias("uniform")),
            [graph_col],
        )
    )
    transitions = materialize(_build_transitions(directed_edges, nodes, key, damping))

    state = nodes.select(
        *key,
        "uniform",
        col("uniform").alias("guess"),
        col("uniform").alias("earlier_guess"),
    )
    omegas = _chebyshev_weights(damping)
    prev_residual = float("inf")
    while True:
        for omega in islice(omegas, STEPS_PER_CHECK):
            state = _run_iteration(state, transitions, graph_col, damping, omega)
        state = materialize(state)
        residual = (
            state.groupBy(graph_col)
            .agg(F.sum("residual").alias("sum"))
            .agg(F.max("sum"))
            .first()[0]
            or 0.0
        )
        if residual * damping / (1 - damping) <= tolerance:
            return force_shuffle_join(nodes.drop("uniform")).join(
                state.select(*key, "score"), key
            )
        if residual >= prev_residual and residual < 1e-13:
            raise ArithmeticError(
                f"Rounding errors keep PageRank from reaching a tolerance of {tolerance}"
            )
        prev_residual = residual


def _build_transitions(
    directed_edges: DataFrame, nodes: DataFrame, key: list[str], damping: float
) -> DataFrame:
    """Build adjacency lists (``routes``) of each ``partner`` and the ``share`` of the node's score it receives.

    Every node pair may have a transition, so they are never broadcast. Packing them into arrays leaves few rows to join.
    """
    bucket = pmod(
        xxhash64("partner"), ceil(col("partners") / TRANSITIONS_PER_ROW)
    ).alias("part")
    share = (damping * col("weight") / col("strength")).alias("share")
    outgoing = lookup_join(force_shuffle_join(directed_edges), nodes, key).select(
        *key, bucket, "partner", share
    )
    # A zero-weight self-loop contributes no score but carries each node's own state through the iteration.
    transitions = outgoing.union(nodes.select(*key, lit(0), "node", lit(0.0)))
    return (
        transitions.groupBy(*key, "part")
        .agg(collect_list(struct("partner", "share")).alias("routes"))
        .drop("part")
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega


def _run_iteration(
    state: DataFrame,
    transitions: DataFrame,
    graph_col: str,
    damping: float,
    omega: float,
) -> DataFrame:
    """Compute the power-iteration ``score``, its ``residual`` and the next ``guess`` using Chebyshev weight ``omega``."""
    state_aggs = [
        expr(f"max(if(share = 0, {name}, NULL)) AS {name}")
        for name in ("uniform", "guess", "earlier_guess")
    ]
    contributions = (
        force_shuffle_join(transitions)
        .join(state, [graph_col, "node"])
        .select(*state.columns, inline("routes"))
    )
    inflows = contributions.groupBy(graph_col, "partner").agg(
        expr("sum(guess * share) AS inflow"), *state_aggs
    )
    score_sql = f"({1 - damping!r}d * uniform + inflow)"
    return inflows.selectExpr(
        graph_col,
        "partner AS node",
        "uniform",
        f"earlier_guess + {omega!r}d * ({score_sql} - earlier_guess) AS guess",
        "guess AS earlier_guess",
        f"{score_sql} AS score",
        f"abs({score_sql} - guess) AS residual",
    )
