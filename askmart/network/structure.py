"""Related tags, tag families and the tag hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, greatest, least, lit

from askmart.network.couse import CoUse
from askmart.operators.graphs import connected_components, walk_forest
from askmart.operators.joins import null_safe_join
from askmart.operators.ranking import top_k_per_group


def related_tags(co_use: CoUse, k: int = 5) -> DataFrame:
    """Return each tag's top ``k`` co-occurring tags, with the confidence and lift of each pair."""

    def get_top_edges(edges: DataFrame, n: int) -> DataFrame:
        return top_k_per_group(
            edges, ["tag"], [desc("n_shared"), "other"], n, "related_rank"
        )

    # Select k + 1 candidates, because a group of equivalent tags can include the tag itself.
    top_edges = get_top_edges(
        co_use.links(lambda edges: get_top_edges(edges, k + 1), stand_ins=k + 1), k
    )
    confidence = col("n_shared") / col("n_ids")
    return top_edges.select(
        "tag",
        "related_rank",
        col("other").alias("related_tag"),
        "n_shared",
        confidence.alias("confidence"),
        (confidence * co_use.question_sizes().count() / col("other_n_ids")).alias(
            "lift"
        ),
    )


def tag_families(co_use: CoUse, min_shared: int = 2, one_in: int = 20) -> DataFrame:
    """Assign each tag to a family: its connected component in the graph of strong edges.

    An edge is strong if at least ``min_shared`` ids have both tags, and the Jaccard similarity
    of the two tags' id sets is at least ``1 / one_in``.
    """
    n_shared = col("n_shared")
    n_union = col("n_ids") + col("other_n_ids") - n_shared
    is_strong = (n_shared >= min_shared) & (n_shared * one_in >= n_union)
    # Implied by the predicate above, but Spark can push it down before shared ids are counted.
    is_strong &= least("n_ids", "other_n_ids") * one_in >= greatest(
        "n_ids", "other_n_ids"
    )
    # Equivalent tags of equal frequency pass together, so an edge to the first connects them all.
    strong_edges = co_use.links(lambda edges: edges.where(is_strong)).where(is_strong)
    components = connected_components(strong_edges.select("tag", "other")).toDF(
        "tag", "family"
    )
    members = co_use.tags.join(components, "tag", "left")
    family_sizes = components.groupBy("family").count()
    return null_safe_join(members, family_sizes, ["family"]).select(
        "tag",
        coalesce("family", "tag").alias("family"),
        coalesce("count", lit(1)).alias("family_size"),
    )


def tag_hierarchy(co_use: CoUse) -> DataFrame:
    """Build a forest where each tag's parent is the more frequent tag it shares most ids with."""

    def select_parent_edges(edges: DataFrame) -> DataFrame:
        candidates = edges.where(col("other_n_ids") > col("n_ids"))
        order = [desc("n_shared"), "other_n_ids", "other"]
        return top_k_per_group(candidates, ["tag"], order, 1, "place")

    parent_edges = select_parent_edges(co_use.links(select_parent_edges))
    nodes = co_use.tags.join(parent_edges.select("tag", "other"), "tag", "left")
    forest = walk_forest(nodes.withColumnsRenamed({"tag": "node", "other": "parent"}))
    return forest.withColumnsRenamed(
        {"node": "tag", "parent": "parent_tag", "root": "root_tag"}
    )
