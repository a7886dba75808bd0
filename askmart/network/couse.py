"""Tag co-occurrence counts that avoid a quadratic blow-up on questions with very many tags.

An *ordinary* question has few tags, so enumerating its pairs has a bounded cost per row.
A *crowded* question exceeds the tag threshold, and its pairs are never fully enumerated. Instead,
tags on exactly the same crowded questions are grouped by a signature, the ``twins`` column. The
overlap of two tags on crowded questions depends only on their groups. Groups are paired on the
fly, and only the pairs the caller needs are kept. All counts are exact, so the threshold does not
affect results.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from askmart.functions.hashing import set_digest
from askmart.operators.joins import (
    salted_join,
    fits_broadcast,
    join_dimension,
    null_safe_join,
)
from askmart.operators.ranking import top_k_per_group
from askmart.operators.rows import repartition_by_hash, union_all
from askmart.session import create_small_dataframe
from askmart.storage.workspace import materialize, materialize_and_count

CROWDED_TAG_THRESHOLD = 64

_EDGE_SCHEMA = "source bigint, node bigint, weight int"


def tag_node_id(tag_column: str) -> Column:
    """Return the 64-bit hash used as a tag's node id in iterative algorithms."""
    return xxhash64(tag_column)


def pairs_to_edges(pairs: DataFrame) -> DataFrame:
    """Convert tag pairs to ``(source, node, weight)`` edges."""
    endpoints = [tag_node_id("other"), tag_node_id("tag")]
    return pairs.select(*endpoints, "n_shared").toDF("source", "node", "weight")


def join_on_crowded_questions(
    left: DataFrame, right: DataFrame, group_key: str
) -> DataFrame:
    """Join on crowded question ``id``, for later aggregation by the left side's ``group_key``.

    If the right side can be broadcast, the pairs are aggregated within their partition and never
    shuffled. Otherwise a salted join is used.
    """
    if fits_broadcast(right):
        return repartition_by_hash(left, group_key).join(broadcast(right), "id")
    return salted_join(left, right, "id")


class CoUse:
    """The distinct non-null tags of every id in ``tag_rows``, including orphan rows.

    ``baskets`` has one row per ordinary question, with its ``tags`` in code point order.
    ``crowded`` has the ``(id, tag)`` rows of crowded questions, or is None if there are none.
    """

    def __init__(self, tag_rows: DataFrame, crowded_above: int = CROWDED_TAG_THRESHOLD):
        rows = tag_rows.where(isnotnull("tag")).select("id", "tag")
        # Only count distinct tags for the few questions whose row count exceeds the threshold.
        ids, n_crowded = _find_ids_above_row_count(rows, crowded_above)
        if n_crowded:
            candidate_rows = materialize(
                join_dimension(rows, ids, "id", "left_semi").distinct()
            )
            ids, n_crowded = _find_ids_above_row_count(candidate_rows, crowded_above)
        self.crowded: DataFrame | None = None
        if n_crowded:
            self.crowded = materialize(
                join_dimension(candidate_rows, ids, "id", "left_semi")
            )
            rows = join_dimension(rows, ids, "id", "left_anti")
        baskets = rows.groupBy("id").agg(sort_array(collect_set("tag")).alias("tags"))
        self.baskets = materialize(baskets.drop("id"))

    @cached_property
    def tags(self) -> DataFrame:
        """Each tag with its number of distinct question ids, ``n_ids``."""
        occurrences = [self.baskets.select(explode("tags").alias("tag"))]
        if self.crowded is not None:
            occurrences.append(self.crowded.select("tag"))
        return materialize(
            union_all(occurrences).groupBy("tag").agg(count("*").alias("n_ids"))
        )

    def question_sizes(self) -> DataFrame:
        """Return one row per question with its tag count, ``n_tags``."""
        sizes = [self.baskets.select(size("tags").cast("bigint").alias("n_tags"))]
        if self.crowded is not None:
            sizes.append(
                self.crowded.groupBy("id").agg(count("*").alias("n_tags")).drop("id")
            )
        return union_all(sizes)

    def ordinary_pairs(self) -> DataFrame:
        """Return ``(tag, other, n_shared)`` in both directions, counted over ordinary questions."""
        remaining_tags = F.slice("tags", col("pos") + 2, size("tags"))
        counts = (
            self.baskets.select("tags", posexplode("tags").alias("pos", "tag"))
            .select("tag", explode(remaining_tags).alias("other"))
            .groupBy("tag", "other")
            .agg(count("*").alias("n_shared"))
        )
        reversed_pair = struct(col("other").alias("tag"), col("tag").alias("other"))
        return counts.select(
            inline(array(struct("tag", "other"), reversed_pair)), "n_shared"
        )

    def links(
        self, filter_candidates: Callable[[DataFrame], DataFrame], stand_ins: int = 1
    ) -> DataFrame:
        """Return ``(tag, other, n_shared, n_ids, other_n_ids)``, counted exactly over all questions.

        Every pair that shares an ordinary question is included. Pairs that co-occur only on
        crowded questions are pruned by ``filter_candidates``. There, tags with the same signature
        and frequency are interchangeable, so the filter receives edges from one representative per
        group to the first ``stand_ins`` tags of each group in code point order. The edges it keeps
        are expanded to all tags in the representative's group.
        """
        pairs = self.ordinary_pairs()
        if self.crowded is not None:
            crowded_pairs = self._crowded_pairs(filter_candidates, stand_ins)
            pairs = materialize(
                union_all([pairs, crowded_pairs.where(col("tag") != col("other"))])
                .groupBy("tag", "other")
                .agg(F.max("n_shared").alias("n_shared"))
            )
            n_shared = zeroifnull("n_shared") + zeroifnull("n_crowded")
            pairs = self._with_overlap(pairs).select(
                "tag", "other", n_shared.alias("n_shared")
            )
        return null_safe_join(
            null_safe_join(pairs, self.tags, ["tag"]),
            _prefix_with_other(self.tags, "n_ids"),
            ["other"],
        )

    def neighbour_counts(self, ordinary_pairs: DataFrame) -> DataFrame:
        """Return ``n_neighbours`` for each tag that co-occurs with another tag."""
        counts = ordinary_pairs.select("tag", "other", lit(1).alias("n"))
        if self.crowded is not None:
            group_sizes = null_safe_join(
                self._groups, self._twins.groupBy("twins").count(), ["twins"]
            )
            group_pairs = join_on_crowded_questions(
                self._groups,
                group_sizes.withColumnRenamed("twins", "other_twins"),
                "twins",
            )
            adjacent_groups = (
                group_pairs.select("twins", "other_twins", "count")
                .distinct()
                .groupBy("twins")
            )
            crowded_counts = null_safe_join(
                self._twins,
                adjacent_groups.agg((F.sum("count") - 1).alias("n")),
                ["twins"],
            )
            ordinary_only_counts = self._with_overlap(counts).where(isnull("n_crowded"))
            counts = union_all([ordinary_only_counts, crowded_counts])
        totals = counts.groupBy("tag").agg(F.sum("n").alias("n_neighbours"))
        return totals.where(col("n_neighbours") > 0)

    def spokes(self) -> DataFrame:
        """Return unit-weight edges from each crowded question, as a hub node, to its tags."""
        if self.crowded is None:
            return create_small_dataframe(self.baskets.sparkSession, [], _EDGE_SCHEMA)
        endpoints = [xxhash64(lit("question"), "id"), tag_node_id("tag")]
        return self.crowded.select(*endpoints, lit(1)).toDF("source", "node", "weight")

    @cached_property
    def _twins(self) -> DataFrame:
        """Tags on crowded questions, with their ``twins`` signature and question counts.

        ``n_crowds`` counts only crowded questions, and ``n_ids`` counts all questions.
        """
        signatures = self.crowded.groupBy("tag").agg(
            xxhash64(set_digest("id")).alias("twins"), count("*").alias("n_crowds")
        )
        return materialize(signatures.join(self.tags, "tag"))

    @cached_property
    def _groups(self) -> DataFrame:
        """The distinct ``twins`` signatures for each crowded question ``id``."""
        joined = null_safe_join(self.crowded, self._twins, ["tag"])
        return materialize(joined.select("id", "twins").distinct())

    def _crowded_pairs(
        self, filter_candidates: Callable[[DataFrame], DataFrame], stand_ins: int
    ) -> DataFrame:
        members = self._twins.withColumn("alike", concat_ws(" ", "twins", "n_ids"))
        representatives = top_k_per_group(
            members, ["alike"], ["tag"], stand_ins, "place"
        )
        occurrences = materialize(
            null_safe_join(self.crowded, representatives, ["tag"], "inner")
        )
        top_ranked = occurrences.where(col("place") == 1).select(
            "id", "tag", "n_ids", "alike"
        )
        joined = join_on_crowded_questions(
            top_ranked,
            occurrences.selectExpr("id", "tag AS other", "n_ids AS other_n_ids"),
            "tag",
        )
        candidates = joined.groupBy(joined.drop("id").columns).agg(
            count("*").alias("n_shared")
        )
        pairs = null_safe_join(
            members,
            filter_candidates(candidates).select("alike", "other"),
            ["alike"],
            "inner",
        )
        return pairs.select("tag", "other")

    def _with_overlap(self, pairs: DataFrame) -> DataFrame:
        """Add ``n_crowded``, the number of crowded questions a pair shares, or null if none."""
        pairs = null_safe_join(
            pairs, self._twins.select("tag", "twins", "n_crowds"), ["tag"]
        )
        pairs = null_safe_join(
            pairs, _prefix_with_other(self._twins, "twins", "n_crowds"), ["other"]
        )
        # Semi-join the less frequent group's questions against those of the more frequent group.
        group_keys = {
            "rarer": expr("if(n_crowds < other_n_crowds, twins, other_twins)"),
            "commoner": expr("if(n_crowds < other_n_crowds, other_twins, twins)"),
        }
        pairs = pairs.withColumns(group_keys)
        group_pairs = pairs.select(*group_keys).dropna().distinct()
        overlap = null_safe_join(
            group_pairs, self._groups.toDF("id", "rarer"), ["rarer"], "inner"
        )
        overlap = null_safe_join(
            overlap,
            self._groups.toDF("id", "commoner"),
            ["id", "commoner"],
            "left_semi",
        )
        return null_safe_join(
            pairs,
            overlap.groupBy(*group_keys).agg(count("*").alias("n_crowded")),
            list(group_keys),
        )


def _find_ids_above_row_count(df: DataFrame, threshold: int) -> tuple[DataFrame, int]:
    return materialize_and_count(
        df.groupBy("id").count().where(col("count") > threshold)
    )


def _prefix_with_other(tags: DataFrame, *columns: str) -> DataFrame:
    return tags.select("tag", *columns).toDF(
        "other", *[f"other_{name}" for name in columns]
    )
