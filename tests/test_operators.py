"""Tests for generic operators against Python reference results, using multi-partition input."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, lit, spark_partition_id

from askmart.operators import running
from askmart.operators.graphs import connected_components, message_passing, walk_forest
from askmart.operators.joins import (
    BROADCAST_BYTES_SETTING,
    skew_join,
    broadcast_if_small,
    salted_join,
    join_dimension,
    null_safe_join,
)
from askmart.operators.quantiles import quantile, quantile_histogram, ranked_histogram
from askmart.operators.ranking import top_n_rows, add_global_row_number, top_k_per_group
from askmart.operators.rows import repeat_rows
from askmart.operators.skew import HotKeys, find_hot_keys
from askmart.session import create_small_dataframe
from tests.support import assert_rows_equal, get_executed_plan, collect_rows, settings

SKEWED_KEYS = ["hot"] * 6 + ["a", "b", "z", None]


@pytest.mark.parametrize("hot_value", ["7", "NULL"])
def test_find_hot_keys_detects_key_with_one_third_of_rows(spark, hot_value):
    df = spark.range(600_000).selectExpr(f"if(id % 3 = 0, {hot_value}, id) AS key")
    assert find_hot_keys(df, "key").values == {7 if hot_value == "7" else None}


@pytest.mark.parametrize(
    ("n_rows", "key"), [(0, "id"), (3000, "1"), (3_000_000, "id % 30")]
)
def test_small_or_uniform_table_has_no_hot_keys(spark, n_rows, key):
    assert not find_hot_keys(spark.range(n_rows).selectExpr(f"{key} AS key"), "key")


@pytest.mark.parametrize("values", [set(), {"hot"}, {None}, {"hot", None}])
def test_hot_key_split_preserves_all_rows(spark, values):
    df = create_small_dataframe(spark, zip(SKEWED_KEYS), "key string")
    regular_df, hot_df = HotKeys("key", frozenset(values)).split(df)
    assert_rows_equal(regular_df, [(key,) for key in SKEWED_KEYS if key not in values])
    assert_rows_equal(hot_df, [(key,) for key in SKEWED_KEYS if key in values])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join_and_distributes_hot_keys(cluster_like, how):
    left_df = cluster_like.range(900).selectExpr(
        "if(id % 3 = 2, id, id % 3) AS key", "id"
    )
    right_df = cluster_like.range(1, 500).selectExpr("id AS key", "-id AS partner")
    joined_df = skew_join(left_df, right_df, "key", how)
    assert_rows_equal(joined_df, collect_rows(left_df.join(right_df, "key", how)))
    partitions = {
        partition
        for key, partition in collect_rows(
            joined_df.select("key", spark_partition_id())
        )
        if key < 2
    }
    assert len(partitions) > 2


@pytest.mark.parametrize("limit", ["100", "100000"], ids=["too large", "broadcast"])
def test_join_dimension_is_null_safe_with_and_without_broadcast(cluster_like, limit):
    members = {
        key: number for number, key in enumerate(["hot", "a", "b", None, "unused"])
    }
    fact_df = create_small_dataframe(cluster_like, zip(SKEWED_KEYS), "key string")
    dimension_df = create_small_dataframe(
        cluster_like, members.items(), "key string, number int"
    )
    with settings(cluster_like, {BROADCAST_BYTES_SETTING: limit}):
        joined_df = join_dimension(fact_df, dimension_df, "key")
    assert_rows_equal(joined_df, [(key, members.get(key)) for key in SKEWED_KEYS])
    assert ("SortMergeJoin" in get_executed_plan(joined_df)) == (limit == "100")


@pytest.mark.parametrize("limit", ["100", "100000"], ids=["too large", "broadcast"])
def test_message_passing_shuffles_only_when_state_is_large(cluster_like, limit):
    edges_df = cluster_like.range(50).selectExpr("id AS source", "id % 5 AS node")
    state_df = cluster_like.range(50).selectExpr("id AS node", "2 * id AS message")
    with settings(cluster_like, {BROADCAST_BYTES_SETTING: limit}):
        with message_passing(edges_df, state_df) as send:
            received_df = send(state_df).groupBy("node").sum("message")
            assert_rows_equal(
                received_df, [(node, 2 * sum(range(node, 50, 5))) for node in range(5)]
            )
            plan_above_cache = get_executed_plan(received_df).split(
                "InMemoryTableScan"
            )[0]
    assert ("Exchange hashpartitioning" in plan_above_cache) == (limit == "100")


def test_running_aggregates_span_partitions(cluster_like):
    rng = random.Random(1)
    # The hot key has a run of nulls that is longer than one partition.
    rows = [
        (
            rng.choice(SKEWED_KEYS),
            position,
            None if 100 < position < 300 else rng.choice([None, *range(-9, 9)]),
        )
        for position in range(400)
    ]
    result_df = running.with_running_aggregates(
        create_small_dataframe(
            cluster_like, rows, "key string, place int, value bigint"
        ),
        ["key"],
        ["place"],
        previous=running.previous_non_null("value"),
        following=running.next_non_null("value"),
        before=running.sum_before("value"),
        total=running.sum_over_key("value"),
        least_after=running.min_after("value"),
    )
    expected = []
    for key, position, value in rows:
        non_null = [(p, v) for k, p, v in rows if k == key and v is not None]
        before = [v for p, v in non_null if p < position]
        after = [v for p, v in non_null if p > position]
        nearest = [before[-1] if before else None, after[0] if after else None]
        total = sum(v for _, v in non_null)
        expected.append(
            (
                key,
                position,
                value,
                *nearest,
                sum(before),
                total,
                min(after, default=None),
            )
        )
    assert_rows_equal(result_df, expected)
    partitions_df = (
        result_df.where("key = 'hot'").select(spark_partition_id()).distinct()
    )
    assert partitions_df.count() > 1


def test_quantiles_are_interpolated_exactly(cluster_like):
    rng = random.Random(2)
    rows = [(rng.choice(SKEWED_KEYS), float(rng.randrange(40))) for _ in range(300)] + [
        ("one", 5.0)
    ]
    df = create_small_dataframe(
        cluster_like, [*rows, ("a", None)], "key string, value double"
    )
    probabilities = [0.0, 0.25, 0.9, 1.0]
    result_df = (
        ranked_histogram(df, ["key"]).groupBy("key").agg(*map(quantile, probabilities))
    )
    expected = [
        (key, *np.quantile([v for k, v in rows if k == key], probabilities).tolist())
        for key in {key for key, _ in rows}
    ]
    assert_rows_equal(result_df, expected)


def test_histogram_refinement_gives_exact_quantiles_with_few_bins(cluster_like):
    rng = np.random.default_rng(5)
    groups = {
        "even": rng.uniform(1e9, 2e9, 20_000),
        "both signs": rng.standard_cauchy(2000),
        "within one cell": 1e15 + rng.permutation(500),
        "mostly zero": np.append(np.zeros(70), rng.normal(0, 1e-9, 30)),
        "one": np.array([-5.0]),
    }
    rows = [(key, value) for key, values in groups.items() for value in values.tolist()]
    probabilities = [0.0, 0.25, 0.9, 1.0]
    values = create_small_dataframe(cluster_like, rows, "key string, value double")
    histogram_df = quantile_histogram(values, "key", probabilities)
    result_df = histogram_df.groupBy("key").agg(
        count("*"), *map(quantile, probabilities)
    )
    stats_by_key = {key: stats for key, *stats in collect_rows(result_df)}
    for key, values in groups.items():
        assert stats_by_key[key][1:] == pytest.approx(
            np.quantile(values, probabilities), rel=1e-14, abs=0
        )
    assert stats_by_key["even"][0] < 1000


@pytest.mark.parametrize("n_rows", [0, 1, 1000])
def test_global_row_numbers_are_consecutive(cluster_like, n_rows):
    numbered_df = add_global_row_number(
        cluster_like.range(n_rows), [desc("id")], "place", start=5
    )
    assert_rows_equal(
        numbered_df, [(value, 5 + n_rows - 1 - value) for value in range(n_rows)]
    )


@pytest.mark.parametrize("n", [0, 3, 1001, 4000, 19_999, 20_000, 50_000])
def test_top_n_rows_follows_sort_order_regardless_of_partitioning(cluster_like, n):
    df = cluster_like.range(20_000).selectExpr("id % 50 AS file", "id").repartition(7)
    expected = sorted((value % 50, value) for value in range(20_000))[:n]
    assert_rows_equal(top_n_rows(df, ["file", "id"], n), expected)


def test_top_k_per_group_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 2 AS key", "id")
    top_k_df = top_k_per_group(df, ["key"], [desc("id")], 2, "place")
    assert_rows_equal(top_k_df, [(0, 998, 1), (0, 996, 2), (1, 999, 1), (1, 997, 2)])
    assert "row_number(), 2, Partial" in get_executed_plan(top_k_df)


def test_repeat_rows_distributes_copies_across_partitions(spark):
    counts_df = create_small_dataframe(
        spark, [("a", 1000), ("b", 1), ("c", 0), ("d", -2)], "v string, n bigint"
    )
    repeated_df = repeat_rows(counts_df, "n", chunk=64).withColumn(
        "task", spark_partition_id()
    )
    rows = collect_rows(repeated_df)
    assert Counter(value for value, _ in rows) == {"a": 1000, "b": 1}
    assert len({partition for value, partition in rows if value == "a"}) > 1


def test_null_safe_join_splits_skewed_partition_between_aggregations(cluster_like):
    df = cluster_like.range(60_000).selectExpr(
        "if(id % 3 = 0, null, id) AS key", "hash(id) AS v"
    )
    counts_df = df.groupBy("key").count()
    result_df = (
        null_safe_join(df, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max("count").alias("n"), F.sum("v"))
    )
    aqe_settings = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(cluster_like, aqe_settings):
        assert "skew=true" in get_executed_plan(result_df)
    assert result_df.where("key IS NULL").first()["n"] == 20_000


def test_broadcast_if_small_respects_size_limit(cluster_like):
    lookup_df = cluster_like.range(10).withColumn("text", lit("x" * 100))
    for limit, is_broadcast in ((10_000, True), (1_000, False)):
        with settings(cluster_like, {BROADCAST_BYTES_SETTING: str(limit)}):
            plan = get_executed_plan(
                null_safe_join(
                    cluster_like.range(100), broadcast_if_small(lookup_df), ["id"]
                )
            )
        assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_salted_join_distributes_single_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(60).selectExpr("0 AS key", f"id AS {name}") for name in "ab"
    )
    rows = collect_rows(
        salted_join(left_df, right_df, "key").select("a", "b", spark_partition_id())
    )
    assert sorted(row[:2] for row in rows) == [
        (a, b) for a in range(60) for b in range(60)
    ]
    assert len({row[2] for row in rows}) > 1


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(3).sample(range(300), 300)
    edges = list(zip(chain, chain[1:])) + [(1100, leaf) for leaf in range(1000, 1100)]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    expected = {(node, node // 1000 * 1000) for edge in edges for node in edge}
    assert_rows_equal(
        connected_components(create_small_dataframe(spark, edges, "a int, b int")),
        expected,
    )


def test_walk_forest_handles_deep_branch(spark):
    rng = random.Random(4)
    parents = {0: None, **{node: node - 1 for node in range(1, 40)}, 40: None}
    parents |= {node: rng.choice([None, *range(node)]) for node in range(41, 120)}
    paths = {}
    for node, parent in parents.items():
        paths[node] = [*paths.get(parent, []), node]
    descendant_counts = Counter(
        ancestor for path in paths.values() for ancestor in path[:-1]
    )
    expected = [
        (n, parents[n], path[0], len(path) - 1, descendant_counts[n])
        for n, path in paths.items()
    ]
    assert_rows_equal(
        walk_forest(
            create_small_dataframe(spark, parents.items(), "node int, parent int")
        ),
        expected,
    )
