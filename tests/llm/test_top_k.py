"""Test exact top-k search against brute-force scoring with Python integers."""

import math
import random

import numpy as np
import pytest

from askmart.llm import jobs
from askmart.llm.top_k import quantise, top_k_by_inner_product
from askmart.session import create_small_dataframe
from tests.llm.support import run_duckdb_query, add_conflicting_columns
from tests.support import assert_rows_equal


def clamp_to_int64(value):
    return max(min(value, 2**63 - 1), -(2**63))


def brute_force_top_k(rows, k):
    valid_vectors = [
        (vec_id, [clamp_to_int64(math.floor(1024 * x)) for x in vector])
        for vec_id, vector in rows
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in {
        (i, tuple(vector)) for i, vector in valid_vectors if i % 10 == 0
    }:
        scores = [
            (sum(a * b for a, b in zip(query, v)), i)
            for i, v in valid_vectors
            if i != query_id
        ]
        sort_keys = [(-clamp_to_int64(score), vec_id) for score, vec_id in scores]
        for rank, (score, vec_id) in enumerate(sorted(sort_keys)[:k], start=1):
            yield query_id, rank, vec_id, -score


def assert_matches_brute_force(spark, rows, k=10, **options):
    embeddings_df = create_small_dataframe(
        spark, rows, "vec_id bigint, embedding array<double>"
    )
    vectors = add_conflicting_columns(
        quantise(add_conflicting_columns(embeddings_df, "vector", "scaled")),
        "score",
        "shard",
    )
    actual = top_k_by_inner_product(
        vectors.where("vec_id % 10 = 0"), vectors, k, **options
    )
    assert_rows_equal(actual, brute_force_top_k(rows, k))


@pytest.mark.parametrize("n_lists", [1, 3])
def test_handles_many_blocks_and_shards(cluster_like, n_lists):
    vectors = np.random.default_rng(n_lists).normal(size=(1500, 7)).tolist()
    rows = list(enumerate(vectors, start=-200))
    assert_matches_brute_force(
        cluster_like, rows, k=3, n_lists=n_lists, block_values=500
    )


def test_handles_ties_and_many_duplicate_vectors(spark):
    rng = random.Random(0)
    rows = [(n, [rng.randint(-1, 1) / 1024 for _ in range(5)]) for n in range(400)]
    assert_matches_brute_force(spark, rows + [(n, [0.5] * 5) for n in range(400, 700)])


def test_handles_edge_case_vectors_and_fewer_than_k_candidates(spark):
    rows = [
        (0, [1.0, -2.0]),
        (0, [1.0, -2.0]),
        (1, [-1.0, 3.0]),
        (1, [-1.0, 3.0]),
        (10, []),
    ]
    rows += [
        (2, [0.5]),
        (3, [1.0, 1.0, 1.0]),
        (20, None),
        (30, [None, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (4, [math.nan, 1.0]),
        (5, [math.inf, 1.0]),
        (6, [-math.inf, 1.0]),
        (7, [1e38, 0.0]),
    ]
    assert_matches_brute_force(spark, rows)


def test_scores_are_exact_beyond_float_precision(spark):
    rows = [(n, [900_000.001, (n + 1) / 1024]) for n in range(40)]
    assert_matches_brute_force(spark, rows)


def test_includes_vectors_with_extreme_components(spark):
    component_values = [0.001, 1.0, -3.0, 1e7, -1e12, 1e38, -1e38]
    rng = random.Random(1)
    assert_matches_brute_force(
        spark, [(n, rng.choices(component_values, k=3)) for n in range(120)], k=70
    )


def test_job_matches_sql_definition(spark, large_dir):
    expected = run_duckdb_query(large_dir, jobs.sql_definition("exact_top_k"))
    assert_rows_equal(jobs.exact_top_k(spark, large_dir), expected)
