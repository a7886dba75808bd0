"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm.

The vector dimensions are split into slices. Each slice produces a *list* of partial scores per
query, and a candidate's score is the sum of its partial scores across lists (Cao and Wang, 2004).

1. Fully score the top candidates of each local list. The k-th highest score is a safe cutoff: a
   lower bound on the true k-th highest score.
2. Send the cutoff to every shard. A candidate that reaches it must have a partial score of at least
   cutoff / lists, so only those are collected and used to compute an upper bound on each score.
3. Look up the remaining partial scores of candidates whose upper bound reaches the cutoff.

Query blocks are cogrouped with candidate shards into tiles of bounded size, so neither side has to
fit on one machine. A tile contains all lists for its shard, so lookups need no extra shuffle. Each
tile returns at most k rows per query, even with ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    xxhash64,
)

from askmart.llm.arrays import offsets_to_parent_indices, unpack_lists
from askmart.llm.scratch import materialise, materialise_with_metrics
from askmart.operators.rows import repartition_by_hash
from askmart.session import get_shuffle_partitions

BLOCK_VALUES = 2_000_000

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_SCORES_PER_BATCH = 1_000_000
_QUERY_KEYS = ["query_id", "query_hash"]
_HIT_COLUMNS = [*_QUERY_KEYS, "vec_id", "score"]

# Maps partial scores (slices x queries x candidates) and cutoffs to a mask of candidates to score.
Selector = Callable[[np.ndarray, np.ndarray], np.ndarray]


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``(vec_id, vector)``, quantising each ``embedding`` component x to floor(scale * x).

    Drops rows with a null ID, a null vector, or any null or non-finite component. Components are
    clamped to the int64 range.
    """
    # The comparison also rejects null and NaN, since Spark orders NaN above all numbers.
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    valid_embeddings = embeddings.where(isnotnull("vec_id") & is_finite)
    return valid_embeddings.select(col("vec_id").cast("bigint"), vector.alias("vector"))


def top_k_by_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    n_lists: int = 4,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``query_id, rank, vec_id, score``.

    Both inputs must be in the format returned by ``quantise``; extra columns are ignored.
    Candidates with the query's own ID are excluded, and fewer than ``k`` rows are returned if there
    are too few candidates. Ties are broken by ascending ``vec_id``. Shorter or empty vectors are
    treated as zero-padded. Duplicate candidates are ranked separately, while queries are
    deduplicated. Scores are exact, but clamped to the int64 range.
    """
    if min(k, n_lists) < 1:
        raise ValueError("k and the number of lists must be at least 1")
    queries = queries.select(col("vec_id").alias("query_id"), "vector").distinct()
    queries = queries.withColumn("query_hash", xxhash64("vector"))
    queries, n_blocks = _materialise_vectors(queries, block_values)
    candidates, n_shards = _materialise_vectors(
        candidates.select("vec_id", "vector"), block_values
    )
    n_shards = max(
        n_shards, get_shuffle_partitions(candidates.sparkSession) // n_blocks
    )
    search = partial(_search, candidates, n_blocks, n_shards, k, n_lists)

    no_cutoff = lit(_LOWEST)
    initial_hits = search(
        queries.withColumn("cutoff", no_cutoff), partial(_select_top_k_per_list, k)
    )
    cutoffs = initial_hits.where(col("rank") == k).select(*_QUERY_KEYS, "score")
    with_cutoffs = queries.join(cutoffs, _QUERY_KEYS, "left")
    with_cutoffs = with_cutoffs.select(
        *_QUERY_KEYS, "vector", coalesce("score", no_cutoff).alias("cutoff")
    )
    return search(materialise(with_cutoffs), _prune_by_threshold).select(
        "query_id", "rank", "vec_id", "score"
    )


def _select_top_k_per_list(
    k: int, lists: np.ndarray, cutoffs: np.ndarray
) -> np.ndarray:
    """Phase 1: select candidates that are in the top k of any list."""
    n_top = min(k, lists.shape[2])
    is_selected = np.zeros(lists.shape[1:], bool)
    for partial_scores in lists:
        np.put_along_axis(
            is_selected,
            np.argpartition(partial_scores, -n_top)[:, -n_top:],
            True,
            axis=1,
        )
    return is_selected


def _prune_by_threshold(lists: np.ndarray, cutoffs: np.ndarray) -> np.ndarray:
    """Phase 2: select candidates whose uniform-threshold upper bound reaches the cutoff."""
    threshold = -(-cutoffs[:, None] // len(lists))
    upper_bounds = sum(
        np.where(partial_scores >= threshold, partial_scores, threshold - 1)
        for partial_scores in lists
    )
    return upper_bounds >= cutoffs[:, None]


def _materialise_vectors(
    vectors: DataFrame, block_values: int
) -> tuple[DataFrame, int]:
    """Materialise the vectors and return them with the number of blocks they require."""
    materialised, n_values = materialise_with_metrics(
        vectors, F.sum(size("vector") + 1)
    )
    return materialised, math.ceil((n_values or 1) / block_values)


def _search(
    candidates: DataFrame,
    n_blocks: int,
    n_shards: int,
    k: int,
    n_lists: int,
    queries: DataFrame,
    select: Selector,
) -> DataFrame:
    """Rank the candidates chosen by ``select`` across all tiles and return the top k per query."""

    def explode_buckets(n_buckets: int) -> Column:
        return explode(sequence(lit(0), lit(n_buckets - 1)))

    def hash_to_bucket(n_buckets: int, *columns: str) -> Column:
        return pmod(F.hash(*columns), lit(n_buckets))

    queries = queries.select("*", hash_to_bucket(n_blocks, *_QUERY_KEYS).alias("block"))
    queries = queries.withColumn("shard", explode_buckets(n_shards))
    # Hashing the stored row index spreads duplicate rows evenly and is deterministic on retry.
    shard = hash_to_bucket(n_shards, "vec_id", "_metadata.row_index").alias("shard")
    candidates = candidates.select("*", shard).withColumn(
        "block", explode_buckets(n_blocks)
    )
    query_groups, candidate_groups = (
        repartition_by_hash(df, "block", "shard").groupBy("block", "shard")
        for df in (queries, candidates)
    )
    hits = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda block, shard: _search_tile(block, shard, k, n_lists, select),
        ", ".join(f"{name} bigint" for name in _HIT_COLUMNS),
    )
    rank_window = Window.partitionBy(*_QUERY_KEYS).orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(rank_window)).where(
        col("rank") <= k
    )


def _search_tile(
    queries: pa.Table, candidates: pa.Table, k: int, n_lists: int, select: Selector
) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if len(queries) and len(candidates):
        query_ids, query_hashes, cutoffs = (
            queries[name].to_numpy() for name in (*_QUERY_KEYS, "cutoff")
        )
        candidate_ids = candidates["vec_id"].to_numpy()
        query_slices, candidate_slices, bound = _build_sliced_matrices(
            queries["vector"], candidates["vector"], n_lists
        )
        score_dtype = np.int64 if n_lists * bound < 2**62 else object
        # Cutoffs outside this tile's score range select all or none; clamp them to avoid overflow.
        cutoffs = [
            -bound if c == _LOWEST else max(min(c, bound), -bound)
            for c in cutoffs.tolist()
        ]
        cutoffs = np.array(cutoffs, score_dtype)
        batch_size = max(_SCORES_PER_BATCH // len(candidate_ids), 1)
        for batch_start in range(0, len(queries), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            lists = np.array(
                [
                    left[batch] @ right.T
                    for left, right in zip(query_slices, candidate_slices)
                ],
                score_dtype,
            )
            is_selected = select(lists, cutoffs[batch]) & (
                query_ids[batch, None] != candidate_ids
            )
            rows, columns = np.nonzero(is_selected)
            # Phase 3: look up and sum all partial scores of the selected candidates.
            scores = (
                lists[:, rows, columns]
                .sum(axis=0)
                .clip(_LOWEST, _HIGHEST)
                .astype(np.int64)
            )
            order = np.lexsort((candidate_ids[columns], -scores, rows))
            top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
            query_indices = batch_start + rows[top_k]
            hits.append(
                [
                    query_ids[query_indices],
                    query_hashes[query_indices],
                    candidate_ids[columns[top_k]],
                    scores[top_k],
                ]
            )
    return pa.table(list(np.hstack(hits)), _HIT_COLUMNS)


def _build_sliced_matrices(
    queries: pa.ChunkedArray, candidates: pa.ChunkedArray, n_lists: int
) -> tuple[list[np.ndarray], list[np.ndarray], int]:
    """Return query and candidate matrices sliced by dimension, and a bound on absolute scores.

    The matrices use the fastest dtype that keeps their product exact.
    """
    unpacked = [
        unpack_lists(vectors.combine_chunks()) for vectors in (queries, candidates)
    ]
    n_dims = int(min(np.diff(offsets).max() for _, offsets in unpacked))
    max_magnitudes = (
        max(int(values.max(initial=0)), -int(values.min(initial=0)))
        for values, _ in unpacked
    )
    bound = math.prod(max_magnitudes) * n_dims + 1
    dtype = np.float64 if bound < 2**53 else np.int64 if bound < 2**63 else object
    matrices = []
    for values, offsets in unpacked:
        rows = offsets_to_parent_indices(offsets)
        columns = np.arange(len(rows)) - offsets[rows]
        matrix = np.zeros((len(offsets) - 1, n_dims), dtype)
        in_bounds = columns < n_dims
        matrix[rows[in_bounds], columns[in_bounds]] = values[in_bounds]
        matrices.append(np.array_split(matrix, n_lists, axis=1))
    return *matrices, bound
