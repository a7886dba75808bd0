"""Message passing over the tag graph, including the implicit edges of crowded questions.

A crowded question's tag pairs are never enumerated. Instead, a hub node sums the values of its
tags and sends the total to each one, and a negative-weight self-loop subtracts the tag's own
contribution. Each tag receives exactly the same weighted sum as it would with explicit edges.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from askmart.network.couse import CoUse, pairs_to_edges
from askmart.operators.graphs import message_passing, reverse_edges
from askmart.operators.joins import null_safe_join
from askmart.operators.rows import union_all
from askmart.storage.workspace import materialize, materialize_with_metrics

MessageFn = Callable[[DataFrame], DataFrame]


class TagGraph:
    """Graph of co-occurring tags, with edges weighted by the number of shared question ids.

    ``links`` holds the edges for the ordinary ``pairs``, and ``spokes`` holds the hub edges from
    crowded questions to their tags. ``loops`` has one self-loop per node, which also stores the
    node's ``strength`` (weighted degree).
    """

    def __init__(self, co_use: CoUse):
        self.pairs = materialize(co_use.ordinary_pairs())
        self.links = pairs_to_edges(self.pairs)
        self.spokes = co_use.spokes()
        self.has_crowds = co_use.crowded is not None
        self.loops, self.n_nodes, self.total_strength = materialize_with_metrics(
            self._loops(), count("*"), zeroifnull(F.sum("strength"))
        )

    @contextmanager
    def sending(self, template: DataFrame) -> Iterator[MessageFn]:
        """Yield a function that maps per-node state, with the schema of ``template``, to messages.

        Each message has a destination ``node``, a ``weight`` and the state values. Self-loop
        messages have ``source = node`` and include the node's ``strength``.
        """
        edges = union_all([self.links, self.spokes, self.loops])
        with self._pooling(template) as add_hub_sums, message_passing(
            edges, add_hub_sums(template)
        ) as send:
            yield lambda state: send(add_hub_sums(state))

    def _loops(self) -> DataFrame:
        neighbour_counts = self.spokes.groupBy("source").agg(
            (count("*") - 1).alias("weight")
        )
        hub_edges = self.spokes.selectExpr("source", "node", "1 AS own")
        return (
            union_all(
                [self.links, null_safe_join(hub_edges, neighbour_counts, ["source"])]
            )
            .groupBy("node")
            .agg((-count("own")).alias("weight"), F.sum("weight").alias("strength"))
            .where(col("strength") > 0)
            .withColumn("source", col("node"))
        )

    @contextmanager
    def _pooling(self, template: DataFrame) -> Iterator[MessageFn]:
        """Yield a function that appends a row of summed tag values for each crowded question."""
        if not self.has_crowds:
            yield lambda state: state
            return
        pooling_edges = union_all(
            [reverse_edges(self.spokes), template.selectExpr("node AS source", "node")]
        )
        sums = [F.sum(name).alias(name) for name in template.columns if name != "node"]
        with message_passing(pooling_edges, template) as send:
            yield lambda state: send(state).groupBy("node").agg(*sums)
