"""Tests for the tag co-occurrence graph, including crowded questions (those with many tags)."""

import random
from collections import Counter, defaultdict
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest
from pyarrow.dataset import dataset

from askmart.catalog import get_sql_definitions
from askmart.jobs import network as jobs
from askmart.network import centrality, communities, embeddings, itemsets, structure
from askmart.network.couse import CROWDED_TAG_THRESHOLD, CoUse
from askmart.session import create_small_dataframe
from askmart.sources.tables import read_table
from tests.support import (
    assert_rows_equal,
    query_duckdb,
    collect_rows,
    write_data_folder,
)


def count_tag_pairs(tag_rows):
    tags_by_question = defaultdict(set)
    for id_, tag in tag_rows:
        tags_by_question[id_] |= {tag} - {None}
    return Counter(
        pair for tags in tags_by_question.values() for pair in permutations(tags, 2)
    )


def compute_expected_pagerank(pair_counts):
    tag_index = {tag: i for i, tag in enumerate({tag for tag, _ in pair_counts})}
    weights = np.zeros((len(tag_index), len(tag_index)))
    for (tag, other_tag), n in pair_counts.items():
        weights[tag_index[tag], tag_index[other_tag]] = n
    coefficients = np.eye(len(tag_index)) - 0.85 * weights / weights.sum(axis=0)
    ranks = np.linalg.solve(
        coefficients, np.full(len(tag_index), 0.15 / max(len(tag_index), 1))
    )
    return {
        tag: (np.count_nonzero(weights[i]), ranks[i]) for tag, i in tag_index.items()
    }


def assert_pagerank(result_df, data_dir):
    expected = compute_expected_pagerank(
        count_tag_pairs(query_duckdb(data_dir, "SELECT id, tag FROM question_tags"))
    )
    rows = collect_rows(result_df)
    assert sorted(tag for tag, *_ in rows) == sorted(expected)
    for tag, n_neighbours, rank in rows:
        assert (n_neighbours, rank) == pytest.approx(expected[tag], rel=1e-7)


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir"])
def crowded(request, spark):
    """Return a data directory and its tag co-occurrence, treating questions with 4+ tags as crowded."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, CoUse(
        read_table(spark, data_dir, "question_tags"), crowded_above=3
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Build a graph of six 20-tag topics with noise, an isolated tag and a question with all topic tags."""
    rng = random.Random(1)
    tags = [f"{topic}-{i}" for topic in range(6) for i in range(20)]
    rows = [
        (id_, f"{id_ % 6}-{rng.randrange(20)}") for id_ in range(1500) for _ in range(3)
    ]
    rows += [(id_, rng.choice(tags)) for id_ in range(150)]
    rows += [(-1, tag) for tag in tags] + [(-2, "lone")]
    return CoUse(create_small_dataframe(spark, rows, "id bigint, tag string"))


@pytest.mark.parametrize(
    ("name", "analysis"),
    [
        ("related_tags", structure.related_tags),
        ("tag_families", structure.tag_families),
        ("tag_hierarchy", structure.tag_hierarchy),
        ("frequent_tag_sets", itemsets.frequent_sets),
        ("approx_frequent_tag_pairs", itemsets.heavy_pairs),
    ],
)
def test_analysis_with_crowded_questions_matches_sql_definition(
    crowded, name, analysis
):
    data_dir, cooccurrence = crowded
    assert_rows_equal(
        analysis(cooccurrence), query_duckdb(data_dir, get_sql_definitions()[name])
    )


def test_crowded_question_edge_count_is_linear_in_tag_count(spark):
    n_tags = 50 * CROWDED_TAG_THRESHOLD
    cooccurrence = CoUse(
        spark.range(n_tags).selectExpr("1L AS id", "format_string('t%04d', id) AS tag")
    )
    assert cooccurrence.links(lambda edges_df: edges_df, stand_ins=6).count() == 6 * (
        n_tags - 1
    )
    related_df = structure.related_tags(cooccurrence).where("tag = 't0002'")
    expected = enumerate(["t0000", "t0001", "t0003", "t0004", "t0005"], start=1)
    assert_rows_equal(related_df.select("related_rank", "related_tag"), expected)


def test_overlapping_crowded_questions_are_exact_without_materializing_pairs(
    spark, tmp_path
):
    rng, n_tags = random.Random(1), 600
    tag_rows = [
        (id_, f"t{tag}") for id_ in range(20) for tag in rng.sample(range(n_tags), 150)
    ]
    data_dir = write_data_folder(
        tmp_path, question_tags=[(i, *row) for i, row in enumerate(tag_rows)]
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    for job in (jobs.related_tags, jobs.tag_hierarchy):
        assert_rows_equal(
            job(spark, data_dir),
            query_duckdb(data_dir, get_sql_definitions()[job.__name__]),
        )
    assert_pagerank(jobs.tag_pagerank(spark, data_dir), data_dir)
    row_counts = [
        dataset(path).count_rows()
        for path in set(checkpoint_dir.glob("*/*")) - existing_checkpoints
    ]
    assert max(row_counts) <= 6 * n_tags < len(count_tag_pairs(tag_rows)) / 50


def test_tag_families_materialize_only_strong_pairs_of_crowded_questions(
    cluster_like, tmp_path
):
    rng = random.Random(2)
    tag_rows = [
        (id_, f"t{tag}") for id_ in range(20) for tag in rng.sample(range(3000), 100)
    ]
    data_dir = write_data_folder(
        tmp_path, question_tags=[(i, *row) for i, row in enumerate(tag_rows)]
    )
    checkpoint_dir = Path(cluster_like.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    families_df = jobs.tag_families(cluster_like, data_dir)
    assert_rows_equal(
        families_df, query_duckdb(data_dir, get_sql_definitions()["tag_families"])
    )
    row_counts = [
        dataset(path).count_rows()
        for path in set(checkpoint_dir.glob("*/*")) - existing_checkpoints
    ]
    assert max(row_counts) <= len(tag_rows) < len(count_tag_pairs(tag_rows)) / 50


def test_models_are_invariant_to_crowded_threshold_nulls_and_duplicates(spark):
    rng = random.Random(3)
    rows = [
        (n, f"{n % 4}-{rng.randrange(9)}") for n in range(80) for _ in range(2 + n % 5)
    ]
    rows += [(n, f"{rng.randrange(4)}-0") for n in range(15)]
    dirty_rows = rows + [(1, None)] * 70 + rows[:1] * 70
    baseline_graph = CoUse(create_small_dataframe(spark, rows, "id bigint, tag string"))
    assert (
        CoUse(
            create_small_dataframe(spark, dirty_rows, "id bigint, tag string")
        ).crowded
        is None
    )
    crowded_graph = CoUse(
        create_small_dataframe(spark, dirty_rows, "id bigint, tag string"),
        crowded_above=3,
    )

    expected_topics = collect_rows(communities.topic_communities(baseline_graph))
    assert_rows_equal(communities.topic_communities(crowded_graph), expected_topics)
    vectors = [
        [
            vector
            for *_, vector in sorted(
                collect_rows(embeddings.tag_embeddings(graph, dimensions=4))
            )
        ]
        for graph in (baseline_graph, crowded_graph)
    ]
    np.testing.assert_allclose(*vectors, atol=1e-7)


@pytest.mark.parametrize(
    "model", [communities.topic_communities, embeddings.tag_embeddings]
)
def test_model_raises_when_not_converged(planted, model):
    with pytest.raises(RuntimeError, match="did not settle"):
        model(planted, max_steps=1)


def test_pagerank_matches_exact_solution(spark, data_dir):
    assert_pagerank(jobs.tag_pagerank(spark, data_dir), data_dir)


def test_pagerank_with_crowded_questions(crowded):
    data_dir, cooccurrence = crowded
    assert_pagerank(centrality.pagerank(cooccurrence), data_dir)


def test_communities_recover_planted_topics(planted):
    members = defaultdict(set)
    for tag, _, topic, topic_size in collect_rows(
        communities.topic_communities(planted)
    ):
        members[topic, topic_size].add(tag)
    assert sorted(size for _, size in members) == [1] + [20] * 6
    for (topic, size), tags in members.items():
        assert topic in tags and len(tags) == size
        assert {tag[0] for tag in tags} == {topic[0]}


def test_communities_have_high_modularity_on_realistic_graph(spark, medium_dir):
    topic_by_tag = dict(
        collect_rows(
            jobs.tag_topic_communities(spark, medium_dir).select("tag", "topic")
        )
    )
    pair_counts = count_tag_pairs(
        query_duckdb(medium_dir, "SELECT id, tag FROM question_tags")
    )
    volumes = Counter()
    total_weight = pair_counts.total()
    for (tag, _), n in pair_counts.items():
        volumes[topic_by_tag[tag]] += n / total_weight
    coverage = (
        sum(
            n
            for (tag, other_tag), n in pair_counts.items()
            if topic_by_tag[tag] == topic_by_tag[other_tag]
        )
        / total_weight
    )
    assert coverage - sum(volume**2 for volume in volumes.values()) > 0.55


def test_nearest_embeddings_share_the_planted_topic(planted):
    embeddings_df = embeddings.tag_embeddings(planted, dimensions=8)
    vectors = {tag: np.array(vector) for tag, _, vector in collect_rows(embeddings_df)}
    assert not vectors.pop("lone").any()
    for tag, vector in vectors.items():
        nearest_tag = max(
            vectors.keys() - {tag}, key=lambda other_tag: vectors[other_tag] @ vector
        )
        assert np.linalg.norm(vector) == pytest.approx(1)
        assert nearest_tag[0] == tag[0]
    assert {
        tag[0]
        for tag, _ in collect_rows(
            embeddings.find_nearest_tags(embeddings_df, "3-0", k=5)
        )
    } == {"3"}


def test_embeddings_rank_holdout_pairs_above_random_pairs(spark, medium_dir):
    train_df = read_table(spark, medium_dir, "question_tags").where("id % 5 != 0")
    embedding_rows = collect_rows(embeddings.tag_embeddings(CoUse(train_df)))
    vectors = {tag: np.array(vector) for tag, _, vector in embedding_rows}
    holdout_counts = count_tag_pairs(
        query_duckdb(medium_dir, "SELECT id, tag FROM question_tags WHERE id % 5 = 0")
    )
    pairs = [
        pair
        for pair in sorted(holdout_counts.elements())
        if vectors.keys() >= set(pair)
    ]
    anchors, positives = (
        np.array([vectors[tag] for tag in tags]) for tags in zip(*pairs)
    )
    negatives = np.random.default_rng(1).permutation(positives)
    assert (
        (anchors * positives).sum(axis=1) > (anchors * negatives).sum(axis=1)
    ).mean() > 0.75


@pytest.mark.parametrize("job", [jobs.tag_topic_communities, jobs.tag_embeddings])
@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_returns_one_row_per_tag(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    query = "SELECT tag, count(DISTINCT id) FROM question_tags WHERE tag NOT NULL GROUP BY tag"
    assert_rows_equal(
        [row[:2] for row in collect_rows(job(spark, data_dir))],
        query_duckdb(data_dir, query),
    )
