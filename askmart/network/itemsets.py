"""Frequent itemset mining for tags, using level-wise (Apriori) pruning of infrequent sets."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    count,
    lit,
    posexplode,
    size,
    try_divide,
)

from askmart.network.couse import CoUse
from askmart.operators.joins import salted_join, null_safe_join
from askmart.operators.rows import union_all
from askmart.storage.workspace import materialize, materialize_and_count


def frequent_sets(
    co_use: CoUse,
    min_support: Fraction = Fraction(1, 2000),
    min_ids: int = 3,
    max_size: int = 5,
) -> DataFrame:
    """Return frequent itemsets of two to ``max_size`` tags, with exact counts and support."""
    n_questions = co_use.question_sizes().count()
    itemsets = _mine_frequent_itemsets(
        co_use, max(min_ids, math.ceil(min_support * n_questions)), max_size
    )
    return itemsets.select(
        "tags",
        size("tags").alias("set_size"),
        "n_ids",
        try_divide("n_ids", lit(n_questions)).alias("support"),
    )


def heavy_pairs(co_use: CoUse, min_share: Fraction = Fraction(1, 1000)) -> DataFrame:
    """Return heavy hitters: tag pairs that make up at least ``min_share`` of all pair occurrences.

    Both tags of such a pair must be that frequent themselves, and at most ``2 / min_share`` tags
    can be. This bounds the number of counters, as in a sketch, while keeping the counts exact.
    """
    ordered_pair_count = co_use.question_sizes().agg(
        F.sum(col("n_tags") * (col("n_tags") - 1))
    )
    n_total = (ordered_pair_count.first()[0] or 0) // 2
    return _mine_frequent_itemsets(
        co_use, math.ceil(min_share * n_total), max_size=2
    ).select(
        col("tags")[0].alias("tag_a"),
        col("tags")[1].alias("tag_b"),
        col("n_ids").alias("approx_count"),
        lit(n_total).cast("bigint").alias("n_total"),
    )


def _mine_frequent_itemsets(co_use: CoUse, min_ids: int, max_size: int) -> DataFrame:
    """Return ``(tags, n_ids)`` for each frequent itemset.

    Candidates are generated by extending only frequent itemsets with a tag that sorts later. Each
    occurrence row holds one itemset (``tags``) on one question, with its last item in ``tag``.
    """

    def find_frequent(column: str, *occurrences: DataFrame | None) -> DataFrame:
        combined = union_all(df.select(column) for df in occurrences if df is not None)
        counts = combined.groupBy(column).agg(count("*").alias("n_ids"))
        return counts.where(col("n_ids") >= min_ids)

    baskets = co_use.baskets.where(size("tags") > 1).toDF("rest")
    ordinary_itemsets = _extend_from_remaining_tags(
        baskets.withColumn("tags", array().cast("array<string>"))
    )
    frequent_tags = materialize(find_frequent("tag", ordinary_itemsets, co_use.crowded))
    crowded_itemsets = crowded_tag_rows = None
    if co_use.crowded is not None:
        crowded_tag_rows = _filter_frequent(co_use.crowded, frequent_tags, "tag")
        crowded_itemsets = crowded_tag_rows.withColumn("tags", array("tag"))
    ordinary_itemsets = _filter_frequent(ordinary_itemsets, frequent_tags, "tag")

    levels = []
    for _ in range(2, max_size + 1):
        ordinary_itemsets = _filter_frequent(
            _extend_from_remaining_tags(ordinary_itemsets), frequent_tags, "tag"
        )
        if crowded_itemsets is not None:
            crowded_itemsets = _extend_by_join(crowded_itemsets, crowded_tag_rows)
        frequent_itemsets, n_frequent = materialize_and_count(
            find_frequent("tags", ordinary_itemsets, crowded_itemsets)
        )
        levels.append(frequent_itemsets)
        if not n_frequent:
            break
        ordinary_itemsets = _filter_frequent(
            ordinary_itemsets, frequent_itemsets, "tags"
        )
        if crowded_itemsets is not None:
            crowded_itemsets = _filter_frequent(
                crowded_itemsets, frequent_itemsets, "tags"
            )
    return union_all(levels)


def _filter_frequent(
    occurrences: DataFrame, frequent: DataFrame, join_key: str
) -> DataFrame:
    return null_safe_join(occurrences, frequent, [join_key], "left_semi")


def _extend_from_remaining_tags(occurrences: DataFrame) -> DataFrame:
    """Extend each itemset with each of its question's remaining tags (``rest``) without a shuffle."""
    return occurrences.select(
        "tags", "rest", posexplode("rest").alias("pos", "tag")
    ).select(
        "tag",
        array_append("tags", col("tag")).alias("tags"),
        F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
    )


def _extend_by_join(occurrences: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Extend itemsets on crowded questions with frequent tags, salting the join to reduce skew."""
    joined = salted_join(occurrences.withColumnRenamed("tag", "last"), tag_rows, "id")
    extensions = joined.where(col("tag") > col("last"))
    return extensions.select(
        "id", "tag", array_append("tags", col("tag")).alias("tags")
    )
