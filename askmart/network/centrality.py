"""Weighted PageRank on the tag co-occurrence graph.

The iteration solves for the ``offer`` column: a tag's rank divided by its weighted degree, which
is the value it sends along each edge.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from askmart.network.couse import CoUse, tag_node_id
from askmart.network.diffusion import TagGraph
from askmart.storage.workspace import materialize_and_count

# Iterations to run as one query before materializing the state and checking convergence.
_STEPS_PER_CHECKPOINT = 3


def pagerank(
    co_use: CoUse, damping: float = 0.85, tolerance: float = 1e-7, max_steps: int = 300
) -> DataFrame:
    """Compute ``n_neighbours`` and PageRank ``centrality`` for each non-isolated tag.

    Edges are weighted by co-occurrence count. Iteration stops when every value's relative error
    is approximately within ``tolerance``.
    """
    graph = TagGraph(co_use)
    # Ranks proportional to weighted degree are the undamped solution and a good initial estimate.
    initial_value = lit(1 / (graph.total_strength or 1))
    state = graph.loops.select(
        "node", initial_value.alias("offer"), initial_value.alias("earlier")
    )
    update_exprs = _power_iteration_aggregates(damping, graph.n_nodes or 1, tolerance)
    with graph.sending(state) as send:
        for _ in range(0, max_steps, _STEPS_PER_CHECKPOINT):
            for _ in range(_STEPS_PER_CHECKPOINT):
                state = send(state).groupBy("node").agg(*update_exprs)
            state, n_unconverged = materialize_and_count(state, col("unsettled"))
            if not n_unconverged:
                break
        else:
            raise RuntimeError(f"PageRank did not settle within {max_steps} steps")
    return (
        co_use.neighbour_counts(graph.pairs)
        .join(state.join(graph.loops, "node"), tag_node_id("tag") == col("node"))
        .selectExpr("tag", "n_neighbours", "offer * strength AS centrality")
    )


def _power_iteration_aggregates(
    damping: float, n_nodes: int, tolerance: float
) -> list[Column]:
    """Return aggregates over a node's incoming messages for one power iteration step with momentum.

    Edges are symmetric, so all eigenvalues are real and within ``damping`` of zero. Polyak
    momentum tuned to that range needs less than a third of the steps of plain power iteration.
    """
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    current_value = expr("max(offer) FILTER (WHERE source = node)")
    previous_value = expr("max(earlier) FILTER (WHERE source = node)")
    rank = (1 - damping) / n_nodes + damping * expr("sum(weight * offer)")
    target = rank / F.max("strength")
    return [
        (relaxation * target + (1 - relaxation) * previous_value).alias("offer"),
        current_value.alias("earlier"),
        # A residual of r implies an error of up to about r / (1 - damping).
        (F.abs(target - current_value) > tolerance * (1 - damping) * target).alias(
            "unsettled"
        ),
    ]
