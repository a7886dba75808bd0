"""Merge overlapping groups into connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, collect_set, explode

from askmart.operators.graphs import connected_components
from askmart.operators.joins import null_safe_join


def merge_groups(memberships: DataFrame) -> DataFrame:
    """Return ``(node, component)`` from rows pairing a node with its group's minimum member.

    Groups may be any size, but each node must belong to a bounded number of them. Each group is
    first relabelled with the minimum leader across all of its members' groups. Near-duplicate
    groups overlap so heavily that further iterations are usually unnecessary.
    """
    node_leaders = memberships.toDF("node", "leader").groupBy("node")
    node_leaders = node_leaders.agg(collect_set("leader").alias("leaders"))
    members = node_leaders.select("node", array_min("leaders"), explode("leaders"))
    members = members.toDF("node", "least", "leader")
    min_leaders = members.groupBy("leader").agg(F.min("least").alias("adopted"))
    return connected_components(
        null_safe_join(members, min_leaders, ["leader"]).select("node", "adopted")
    )
