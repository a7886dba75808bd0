"""Host trust and distrust scores, propagated from seed hosts over the link graph.

Trust is personalised PageRank from the trusted seeds: good hosts link to good hosts (Gyöngyi,
Garcia-Molina and Pedersen, 2004). Distrust is computed the same way from the blocked seeds on the
reversed graph: a host is penalised for linking to bad hosts, but not for inbound links from them
(Krishnan and Raj, 2006).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, lit, when

from askmart.llm.scratch import materialise, materialise_with_metrics
from askmart.operators.joins import null_safe_join
from askmart.operators.rows import union_all

_SIGNAL_KEYS = ["is_trust", "host"]


@dataclass(frozen=True)
class PropagationConfig:
    """PageRank settings. Each seed has unit mass, so scores are comparable across graph sizes."""

    damping: float = 0.85
    # Propagation stops when no host's residual mass exceeds this.
    tolerance: float = 1e-4
    # A host is blocked if its distrust exceeds both this threshold and its trust.
    max_distrust: float = 0.01

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0):
            raise ValueError("the damping must be in [0, 1) and the tolerance positive")


def compute_host_reputations(
    links: DataFrame, seeds: DataFrame, config: PropagationConfig = PropagationConfig()
) -> DataFrame:
    """Return ``host, trust, distrust, blocked`` for the seeds and every host reachable from them.

    ``links`` has ``source`` and ``target`` hosts; duplicates, nulls and self-links are ignored.
    ``seeds`` has ``host`` and ``is_trust``. A blocked seed is always blocked. A trusted seed is
    blocked only if it is also a blocked seed.
    """
    edges = materialise(_build_propagation_edges(links))
    seeds = materialise(
        seeds.select(*_SIGNAL_KEYS).dropna().distinct().withColumn("mass", lit(1.0))
    )

    # Expand the PageRank power series term by term. Only hosts that just received mass are active.
    frontiers, max_residual = [seeds], 1.0
    while max_residual > config.tolerance:
        contributions = null_safe_join(edges, frontiers[-1], _SIGNAL_KEYS, "inner")
        incoming_mass = contributions.groupBy(
            "is_trust", col("receiver").alias("host")
        ).agg((config.damping * F.sum(col("mass") / col("n_receivers"))).alias("mass"))
        frontier, max_residual = materialise_with_metrics(
            incoming_mass, coalesce(F.max("mass"), lit(0.0))
        )
        frontiers.append(frontier)

    def score(is_trust: bool):
        mass = when(col("is_trust") == is_trust, col("mass")).otherwise(0.0)
        return (1 - config.damping) * F.sum(mass)

    host_masses = union_all(
        [seeds.withColumn("seed_blocked", ~col("is_trust")), *frontiers[1:]]
    )
    is_distrusted = score(False) > greatest(score(True), lit(config.max_distrust))
    return host_masses.groupBy("host").agg(
        score(True).alias("trust"),
        score(False).alias("distrust"),
        coalesce(F.max("seed_blocked"), is_distrusted).alias("blocked"),
    )


def _build_propagation_edges(links: DataFrame) -> DataFrame:
    """Build forward (trust) and reversed (distrust) edges, each with its sender's out-degree."""
    links = links.select("source", "target").where("source != target").distinct()
    forward = links.selectExpr(
        "true AS is_trust", "source AS host", "target AS receiver"
    )
    backward = links.selectExpr(
        "false AS is_trust", "target AS host", "source AS receiver"
    )
    edges = forward.union(backward)
    out_degrees = edges.groupBy(*_SIGNAL_KEYS).agg(count("*").alias("n_receivers"))
    return null_safe_join(edges, out_degrees, _SIGNAL_KEYS, "inner")
