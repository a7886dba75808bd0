"""Iterative graph algorithms: message passing, connected components and tree traversal."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from askmart.operators.joins import fits_broadcast, null_safe_join
from askmart.session import get_shuffle_partitions
from askmart.storage.workspace import materialize, materialize_and_count

# Spark doesn't coalesce cached partitions, and each costs a task in every iteration.
_MIN_EDGES_PER_TASK = 100_000


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Reverse the direction of each ``(source, node)`` edge."""
    return edges.withColumns({"source": col("node"), "node": col("source")})


@contextmanager
def message_passing(
    edges: DataFrame, initial_state: DataFrame
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins each ``(source, node)`` edge to the state of its source.

    The state has one row per ``node`` and stays about the size of ``initial_state``. If that is
    small enough to broadcast, the edges are partitioned by ``node`` and cached, so aggregating
    messages needs no shuffle, and no node has more edges than the state has rows. A larger state
    uses a shuffle join. ``edges`` should be materialized, so that a lost executor's cached
    partitions are rebuilt from storage.
    """

    def key_by_source(state: DataFrame) -> DataFrame:
        return state.withColumnRenamed("node", "source")

    if not fits_broadcast(initial_state):
        yield lambda state: null_safe_join(
            edges, key_by_source(state), ["source"], "inner"
        )
        return
    n_partitions = min(
        get_shuffle_partitions(edges.sparkSession),
        1 + edges.count() // _MIN_EDGES_PER_TASK,
    )
    cached_edges = edges.repartition(n_partitions, "node").persist()
    try:
        # Spark uses a cache's partitioning only after the cache is populated.
        cached_edges.write.format("noop").save(mode="overwrite")
        yield lambda state: cached_edges.join(broadcast(key_by_source(state)), "source")
    finally:
        cached_edges.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in ``edges``; a component's id is its minimum node.

    ``edges`` has two columns of the same orderable type. Uses the alternating large-star and
    small-star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    which rewires the edges until each component is a star around its minimum node.
    """
    oriented_edges = materialize(_orient_edges(edges, *edges.columns))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    endpoints = explode(array("high", "low")).alias("node")
    return oriented_edges.select(endpoints, col("low").alias("component")).distinct()


def walk_forest(nodes: DataFrame) -> DataFrame:
    """Add ``root``, ``depth`` and ``n_descendants`` to rows of ``node`` and nullable ``parent``.

    Uses pointer doubling to aggregate over ancestors and descendants without ancestor lists.
    """
    has_parent = isnotnull("parent")
    # ``reach`` is the ancestor exactly 2^step levels up, and null once that is above the root.
    initial_columns = {
        "reach": col("parent"),
        "root": coalesce("parent", "node"),
        "depth": has_parent.cast("int"),
        "n_descendants": lit(0).cast("bigint"),
    }
    state, n_active = materialize_and_count(
        nodes.withColumns(initial_columns), has_parent
    )
    while n_active:
        ancestors = state.select(
            col("node").alias("reach"), struct("reach", "root", "depth").alias("above")
        )
        descendant_counts = state.groupBy(col("reach").alias("node")).agg(
            F.sum(col("n_descendants") + 1).alias("n_further")
        )
        next_state = null_safe_join(
            null_safe_join(state, ancestors, ["reach"]), descendant_counts, ["node"]
        ).withColumns(
            {
                "reach": col("above.reach"),
                "root": coalesce("above.root", "root"),
                "depth": col("depth") + zeroifnull("above.depth"),
                "n_descendants": col("n_descendants") + zeroifnull("n_further"),
            }
        )
        state, n_active = materialize_and_count(
            next_state.select(state.columns), isnotnull("reach")
        )
    return state.drop("reach")


def _orient_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    return oriented_edges.where(col("high") != col("low")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return null_safe_join(edges, min_neighbours, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    rewired_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _orient_edges(
        null_safe_join(edges, min_neighbours, ["high"]).withColumn(
            "moved", rewired_node
        ),
        "moved",
        "least",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.where((col("is_high") == 1) & (col("n") > 1)).isEmpty()
