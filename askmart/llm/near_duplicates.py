"""Near-duplicate detection and removal using a similarity self-join on word n-grams.

Identical texts are first deduplicated into one shingle set. ``chosen_path`` then groups the sets
into candidate neighbourhoods, and ``exact_links`` verifies the pairs within and between
neighbourhoods using the full sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count,
    first,
    isnull,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from askmart.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_lists,
    make_text_udf,
)
from askmart.llm.chosen_path import ChosenPath, compute_signatures
from askmart.llm.columns import (
    WORD,
    text_digest,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from askmart.llm.exact_links import exact_links
from askmart.llm.groups import merge_groups
from askmart.llm.scratch import materialise
from askmart.llm.words import EncodedWords
from askmart.operators.joins import broadcast_if_small, null_safe_join
from askmart.operators.rows import union_all


def assign_similarity_classes(
    docs: DataFrame, ngram: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Link documents whose sets of ``ngram``-word shingles meet the search's Jaccard threshold.

    Adds ``n_links``, the number of other rows that a row is linked to, and the ``class_id``
    (minimum ``doc_id``) and ``class_size`` of its connected component. There are no false
    positives, and each link is found with at least the search's recall. The threshold is inclusive.

    Texts are never truncated, and a text with fewer than ``ngram`` words is a single shingle.
    A null or blank text has no links and forms a singleton class. Duplicate rows are linked like
    any identical texts. Rows with a null id are included; ``class_id`` is null if all ids in the
    class are null.
    """
    classified = _join_similarity_classes(docs, ngram, search).withColumns(
        {
            "class_id": coalesce("class_id", "doc_id"),
            "class_size": coalesce("class_size", lit(1)),
            "n_links": zeroifnull("n_links"),
        }
    )
    return restore_passthrough_columns(
        classified, docs, "class_id", "n_links", "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, ngram: int = 5, search: ChosenPath = ChosenPath()
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each class from ``assign_similarity_classes``.

    Ties are broken by the smallest text digest, then arbitrarily if both id and text are equal.
    """
    classified = _join_similarity_classes(docs, ngram, search)
    singletons = classified.where(isnull("class_size"))
    representatives = classified.where(
        col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    )
    return restore_passthrough_columns(
        singletons.unionByName(representatives.dropDuplicates(["digest"])), docs
    )


def _join_similarity_classes(
    docs: DataFrame, ngram: int, search: ChosenPath
) -> DataFrame:
    """Alias the passthrough columns and join each row to its class (null for unlinked rows)."""
    keyed = alias_passthrough_columns(docs, "doc_id", "text").withColumn(
        "digest", text_digest("text")
    )
    texts = materialise(_compute_text_signatures(keyed, ngram))
    neighbourhoods = search.neighbourhoods(texts.select("node", "signature"))
    shingle_sets = materialise(_build_shingle_sets(keyed, texts, neighbourhoods, ngram))
    classes = materialise(
        _cluster_texts(texts, exact_links(shingle_sets, search.threshold))
    )
    return null_safe_join(keyed, broadcast_if_small(classes), ["digest"])


def _compute_text_signatures(docs: DataFrame, ngram: int) -> DataFrame:
    """Return one signature per distinct text, computed before grouping to avoid shuffling text."""
    signature_udf = make_text_udf(
        lambda texts: compute_signatures(*_hash_shingles(texts, ngram)), "binary"
    )
    with_signatures = docs.where(col("text").rlike(WORD)).withColumn(
        "signature", signature_udf("text")
    )
    distinct_texts = with_signatures.groupBy("digest").agg(
        F.min("doc_id").alias("least_id"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    # A 64-bit id per text is enough for the search: a hash collision only adds a candidate.
    return distinct_texts.withColumn("node", xxhash64("digest"))


def _build_shingle_sets(
    docs: DataFrame, texts: DataFrame, neighbourhoods: DataFrame, ngram: int
) -> DataFrame:
    """Build the full shingle set of each text that has candidate neighbours."""
    members = materialise(
        neighbourhoods.join(texts.select("node", "digest", "copies"), "node")
    )
    sizes = members.groupBy("neighbourhood").agg(count("*").alias("n_sets"))
    digests = broadcast_if_small(members.select("digest"))
    candidates = null_safe_join(
        docs.select("digest", "text"), digests, ["digest"], "left_semi"
    )
    shingle_udf = make_text_udf(
        lambda texts: pack_lists(*_hash_shingles(texts, ngram)), "array<bigint>"
    )
    return (
        candidates.dropDuplicates(["digest"])
        .join(null_safe_join(members, sizes, ["neighbourhood"], "inner"), "digest")
        .withColumn("elements", array_distinct(shingle_udf("text")))
        .drop("node", "text")
    )


def _cluster_texts(texts: DataFrame, links: DataFrame) -> DataFrame:
    """Return the class, link count and representative flag of each duplicated or linked text."""
    components = merge_groups(links.select("digest", "partner")).toDF(
        "digest", "component"
    )
    members = (
        union_all([texts, links, components])
        .groupBy("digest")
        .agg(
            F.min("least_id").alias("least_id"),
            F.sum("copies").alias("copies"),
            coalesce(F.min("component"), "digest").alias("component"),
            (zeroifnull(F.sum("n_links")) + F.sum("copies") - 1).alias("n_links"),
        )
        .where(col("n_links") > 0)
    )
    classes = members.groupBy("component").agg(
        F.min(struct(isnull("least_id"), "least_id", "digest")).alias("leader"),
        F.sum("copies").alias("class_size"),
    )
    return null_safe_join(members, classes, ["component"], "inner").select(
        "digest",
        col("leader.least_id").alias("class_id"),
        "class_size",
        "n_links",
        (col("digest") == col("leader.digest")).alias("leads"),
    )


def _hash_shingles(texts: pa.Array, ngram: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes and per-text offsets. Every text must contain at least one word."""
    words = EncodedWords.of(texts)
    offsets = lengths_to_offsets(np.maximum(words.counts - ngram + 1, 1))
    text_indices = offsets_to_parent_indices(offsets)
    starts = np.arange(len(text_indices)) + (words.offsets - offsets)[text_indices]
    (hashes,) = words.hash_runs(
        starts, np.minimum(starts + ngram, words.offsets[text_indices + 1])
    )
    return hashes, offsets
