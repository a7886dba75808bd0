"""Community detection: group tags that co-occur far more often than by chance into topics."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from askmart.functions.hashing import in_hash_sample, set_digest
from askmart.network.couse import CoUse, join_on_crowded_questions, tag_node_id
from askmart.network.diffusion import TagGraph
from askmart.operators.graphs import message_passing
from askmart.operators.joins import null_safe_join
from askmart.operators.ranking import top_k_per_group
from askmart.operators.rows import union_all
from askmart.storage.workspace import materialize, materialize_with_metrics

_CANDIDATE_KEYS = ["node", "degree", "community", "volume"]
# Simultaneous moves can oscillate, so a level stops after this many sweeps without improvement.
_EARLY_STOPPING_SWEEPS = 3


def topic_communities(
    co_use: CoUse, tolerance: float = 1e-3, max_steps: int = 100
) -> DataFrame:
    """Assign each tag to one ``topic``, named after the topic's most frequent tag.

    Uses a parallel variant of the Louvain method (Blondel et al., 2008). Nodes move to the
    neighbouring community with the highest modularity gain, then communities become the nodes of
    the next level. Sweeps and levels stop when the gain falls below ``tolerance``. Raises
    ``RuntimeError`` if either fails to converge within ``max_steps``. An isolated tag forms its
    own topic.
    """
    graph = TagGraph(co_use)
    members = co_use.tags.withColumn("node", tag_node_id("tag"))
    edges = graph.links
    degrees = graph.loops.selectExpr("node", "strength AS degree")
    hub_edges = (
        graph.spokes.withColumnRenamed("source", "id") if graph.has_crowds else None
    )
    for _ in range(max_steps):
        assignments = _move_nodes(
            edges, hub_edges, degrees, graph.total_strength or 1, tolerance, max_steps
        )
        if assignments is None:
            break
        members = _relabel(members, "node", assignments)
        edges = _contract_communities(
            _relabel(edges, "source", assignments), assignments, "weight"
        )
        degrees = _contract_communities(degrees, assignments, "degree")
        hub_edges = (
            None
            if hub_edges is None
            else _contract_communities(hub_edges, assignments, "weight")
        )
    else:
        raise RuntimeError(f"the topics did not settle within {max_steps} levels")
    topics = members.groupBy("node").agg(
        min_by("tag", struct(-col("n_ids"), "tag")).alias("topic"),
        count("*").alias("topic_size"),
    )
    return null_safe_join(members, topics, ["node"]).select(
        "tag", "n_ids", "topic", "topic_size"
    )


def _relabel(df: DataFrame, column: str, assignments: DataFrame) -> DataFrame:
    """Replace each node id in ``column`` with its community id, if it has one."""
    joined = null_safe_join(df, assignments.withColumnRenamed("node", column), [column])
    return joined.withColumn(column, coalesce("community", column)).drop("community")


def _contract_communities(
    df: DataFrame, assignments: DataFrame, measure: str
) -> DataFrame:
    """Merge each community into a single node for the next level, summing ``measure``."""
    grouped = _relabel(df, "node", assignments).groupBy(df.drop(measure).columns)
    return materialize(grouped.agg(F.sum(measure).alias(measure)))


def _move_nodes(
    edges: DataFrame,
    hub_edges: DataFrame | None,
    degrees: DataFrame,
    total_degree: int,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame | None:
    """Return the best ``(node, community)`` assignments, or None if no sweep raises modularity."""
    # Existing self-loops don't affect a node's choice. A zero-weight self-loop makes its current
    # community a candidate.
    edges = null_safe_join(edges.where("source != node"), degrees, ["node"])
    self_loops = degrees.selectExpr("node AS source", "node", "0 AS weight", "degree")
    crowded_weights = (
        None if hub_edges is None else _CrowdedLinkWeights(hub_edges, degrees)
    )
    state = degrees.withColumn("community", col("node"))
    best_assignments = None
    best_modularity = -math.inf
    last_improved_sweep = 0
    with message_passing(edges.unionByName(self_loops), state) as send:
        for sweep in range(max_sweeps):
            volumes = state.groupBy("community").agg(F.sum("degree").alias("volume"))
            assignments = state.select("node", "community")
            with_volumes = null_safe_join(assignments, volumes, ["community"])
            candidates = send(with_volumes).withColumn(
                "is_own", col("source") == col("node")
            )
            if crowded_weights:
                candidates = crowded_weights.add_to(candidates, with_volumes)
            # This is the modularity of the current assignments, up to a per-level constant.
            state, modularity, potential_gain = materialize_with_metrics(
                _select_best_communities(candidates, total_degree, sweep),
                zeroifnull(F.sum("own_gain")) / total_degree,
                2 * zeroifnull(F.sum("extra_gain")) / total_degree,
            )
            if modularity > best_modularity + tolerance:
                last_improved_sweep = sweep
            if round(modularity, 9) > best_modularity:
                best_assignments, best_modularity = (
                    assignments if sweep else None
                ), round(modularity, 9)
            if (
                potential_gain < tolerance
                or sweep - last_improved_sweep >= _EARLY_STOPPING_SWEEPS
            ):
                return best_assignments
    raise RuntimeError(f"the topics did not settle within {max_sweeps} sweeps")


def _select_best_communities(
    candidates: DataFrame, total_degree: int, sweep: int
) -> DataFrame:
    """Select the highest-gain current or neighbouring community for all nodes simultaneously."""
    gain = expr(
        f"weight - degree / {total_degree} * if(is_own, volume - degree, volume)"
    )
    candidate = struct(gain.alias("gain"), "is_own", "community", "volume")
    choices = _aggregate_candidates(candidates).groupBy("node", "degree")
    choices = choices.agg(
        F.max(candidate).alias("best"), max_by(candidate, "is_own").alias("own")
    )
    # To stop two nodes from just swapping communities, the first sweep only allows moves to larger
    # ones. Each later sweep freezes a different 25% sample of the nodes.
    if sweep == 0:
        is_frozen = expr(
            "best.volume < degree OR (best.volume = degree AND best.community > node)"
        )
    else:
        is_frozen = in_hash_sample(4, "node", lit(f"sweep {sweep}"))
    return choices.select(
        "node",
        "degree",
        when(is_frozen, col("own.community"))
        .otherwise(col("best.community"))
        .alias("community"),
        col("own.gain").alias("own_gain"),
        (col("best.gain") - col("own.gain")).alias("extra_gain"),
    )


def _aggregate_candidates(candidates: DataFrame) -> DataFrame:
    agg_exprs = [F.sum("weight").alias("weight"), bool_or("is_own").alias("is_own")]
    return candidates.groupBy(*_CANDIDATE_KEYS).agg(*agg_exprs)


class _CrowdedLinkWeights:
    """Weights that the implicit edges of crowded questions add to one level's candidate moves.

    The weight between a node and a community is the dot product of their tag counts per crowded
    question. Nodes with identical counts share a ``kind`` signature, and communities share a
    ``sort`` signature. Within a ``sort``, the smallest community is the best for any node with no
    ordinary edges to it. Adding the two smallest as candidates therefore gives the exact result,
    since at least one is not the node's current community.
    """

    def __init__(self, hub_edges: DataFrame, degrees: DataFrame):
        self._spokes = hub_edges
        node_signatures = hub_edges.groupBy("node").agg(
            xxhash64(set_digest(struct("id", "weight"))).alias("kind"),
            F.sum(col("weight") * col("weight")).alias("own_weight"),
        )
        self._nodes = materialize(node_signatures.join(degrees, "node"))
        signature_weights = null_safe_join(
            hub_edges, self._nodes, ["node"], "inner"
        ).select("id", "kind", "weight")
        self._kinds = materialize(signature_weights.distinct())

    def add_to(self, candidates: DataFrame, assignments: DataFrame) -> DataFrame:
        """Add the candidates and weights from crowded questions for the current ``assignments``."""
        counts = null_safe_join(self._spokes, assignments, ["node"], "inner")
        counts = counts.groupBy("id", "community", "volume").agg(
            F.sum("weight").alias("n_tags")
        )
        counts = materialize(counts)
        signature = xxhash64(set_digest(struct("id", "n_tags"))).alias("sort")
        communities = materialize(counts.groupBy("community", "volume").agg(signature))
        signature_counts = null_safe_join(
            counts, communities, ["community", "volume"]
        ).select("id", "sort", "n_tags")
        pair_weights = join_on_crowded_questions(
            self._kinds, signature_counts.distinct(), "kind"
        ).groupBy("kind", "sort")
        pair_weights = pair_weights.agg(
            F.sum(col("weight") * col("n_tags")).alias("pull")
        )

        smallest = top_k_per_group(
            communities, ["sort"], ["volume", desc("community")], 2, "place"
        )
        extra_candidates = null_safe_join(
            self._nodes,
            null_safe_join(pair_weights, smallest, ["sort"], "inner"),
            ["kind"],
            "inner",
        )
        extra_candidates = extra_candidates.selectExpr(
            *_CANDIDATE_KEYS, "0 AS weight", "false AS is_own"
        )
        combined = null_safe_join(
            _aggregate_candidates(union_all([candidates, extra_candidates])),
            self._nodes,
            ["node", "degree"],
        )
        combined = null_safe_join(
            null_safe_join(combined, communities, ["community", "volume"]),
            pair_weights,
            ["kind", "sort"],
        )
        weight_expr = "weight + zeroifnull(pull - if(is_own, own_weight, 0)) AS weight"
        return combined.selectExpr(*_CANDIDATE_KEYS, "is_own", weight_expr)
