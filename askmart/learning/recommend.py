"""Tag recommendations based on the tags that similar owners use.

Owners with the same signature tag form a *peer group*. Tags are ranked once per group, and each
owner gets the top-ranked tags they haven't used. There are no pairwise owner or tag comparisons,
so the cost is linear in the row count, and the result is the model's exact top k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log,
    max_by,
    sequence,
    struct,
)

from askmart.model.tagging import join_question_tags
from askmart.operators.joins import join_dimension, null_safe_join
from askmart.operators.ranking import add_global_row_number, top_k_per_group
from askmart.operators.rows import union_all
from askmart.operators.running import sum_before, with_running_aggregates
from askmart.reports.owners import filter_known_owners
from askmart.session import run_concurrently
from askmart.storage.workspace import materialize

_OWNER = "owner_user_id"

# Shrinkage strength: a tag used by this many owners has its signature score halved.
SIGNATURE_OWNERS = 30
# Pseudo-count of owners used to smooth each peer group's affinities towards global popularity.
PRIOR_OWNERS = 20


def recommend_tags(questions: DataFrame, tag_rows: DataFrame, k: int = 10) -> DataFrame:
    """Recommend ``k`` unused tags to each owner, or all their unused tags if there are fewer.

    ``affinity`` estimates the share of the owner's peers who use the tag.
    """
    owner_tags = materialize(
        join_question_tags(filter_known_owners(questions), tag_rows)
        .groupBy(_OWNER, "tag")
        .count()
    )
    owners_per_tag = owner_tags.groupBy("tag").agg(count("*").alias("audience"))
    # The popularity rank ("place") serves as the tag's key from here on.
    tags, n_owners = run_concurrently(
        lambda: add_global_row_number(
            owners_per_tag, [desc("audience"), "tag"], "place"
        ),
        owner_tags.select(_OWNER).distinct().count,
    )
    tags = tags.withColumn("popularity", col("audience") / max(n_owners, 1))
    owner_tags = join_dimension(owner_tags, tags, "tag")
    owners = materialize(_assign_peer_groups(owner_tags, k))

    slots = explode(sequence(lit(0), col("n_needed") - 1)).alias("slot")
    rankings = materialize(_rank_tags_by_group(owner_tags, owners, tags))
    candidates = null_safe_join(
        owners.select(_OWNER, "group", slots), rankings, ["group", "slot"], "inner"
    )
    unused_tags = candidates.join(owner_tags, [_OWNER, "place"], "left_anti")
    recommendations = top_k_per_group(unused_tags, [_OWNER], ["slot"], k, "tag_rank")
    return recommendations.select(_OWNER, "tag_rank", "tag", "affinity")


def _assign_peer_groups(owner_tags: DataFrame, k: int) -> DataFrame:
    """Return each owner's ``group`` and the ranking depth needed to find ``k`` unused tags.

    The signature tag has the highest TF-IDF-style score: the owner uses it often, and it is neither
    too rare nor too common among other owners.
    """
    n_tag_owners = col("audience")
    signature_score = (
        col("count")
        * n_tag_owners
        / (n_tag_owners + SIGNATURE_OWNERS)
        * -log("popularity")
    )
    return owner_tags.groupBy(_OWNER).agg(
        max_by("place", struct(signature_score, -col("place"))).alias("group"),
        (count("*") + k).alias("n_needed"),
    )


def _rank_tags_by_group(
    owner_tags: DataFrame, owners: DataFrame, tags: DataFrame
) -> DataFrame:
    """Rank each group's tags by descending affinity, to the maximum depth its owners need.

    ``slot`` is the zero-based rank. Tags that no peer uses rank by popularity alone, so only the
    most popular of them need to be considered as candidates.
    """
    groups = owners.groupBy("group").agg(
        count("*").alias("n_members"), F.max("n_needed").alias("n_needed")
    )
    peer_tags = null_safe_join(owner_tags, owners, [_OWNER]).select(
        "group", "place", _OWNER
    )
    popularity_ranks = explode(sequence(lit(0), col("n_needed") - 1)).alias("place")
    candidates = (
        union_all([peer_tags, groups.select("group", popularity_ranks)])
        .groupBy("group", "place")
        .agg(count(_OWNER).alias("n_peers"))
    )
    smoothed_count = col("n_peers") + PRIOR_OWNERS * col("popularity")
    affinity = smoothed_count / (col("n_members") + PRIOR_OWNERS)
    scored = null_safe_join(
        null_safe_join(candidates, tags, ["place"], "inner"), groups, ["group"]
    ).select(
        "group",
        "place",
        "tag",
        "n_needed",
        affinity.alias("affinity"),
        (-affinity).alias("order"),
    )
    ranked = with_running_aggregates(
        scored, ["group"], ["order", "place"], slot=sum_before(lit(1))
    )
    top_ranked = ranked.where(col("slot") < col("n_needed"))
    return top_ranked.select("group", "slot", "place", "tag", "affinity")
