"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, size

from askmart.llm import chosen_path, exact_links, jobs, near_duplicates
from askmart.llm.chosen_path import ChosenPath
from askmart.llm.near_duplicates import drop_near_duplicates, assign_similarity_classes
from askmart.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
    check_conflicts_and_collect,
    words,
)
from tests.support import assert_rows_equal


def shingles(text):
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, 1))
        if tokens
    }


def brute_force_duplicates(rows):
    shingle_sets = [shingles(text) for _, text in rows]
    n_links, classes = [0] * len(rows), [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 5 * overlap >= 4 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            n_links[a] += 1
            n_links[b] += 1
            if classes[a] is not classes[b]:
                merged = classes[a] | classes[b]
                classes = [
                    merged if index in merged else current
                    for index, current in enumerate(classes)
                ]
    for (doc_id, _), link_count, members in zip(rows, n_links, classes):
        ids = [rows[index][0] for index in members if rows[index][0] is not None]
        yield doc_id, min(ids, default=None), link_count, len(members)


def apply_random_edits(text, seed, n_edits):
    tokens, rng = words(text), random.Random(seed)
    for edit in range(n_edits):
        tokens[rng.randrange(len(tokens))] = f"edit{seed}x{edit}"
    return " ".join(tokens)


def assert_matches_brute_force(spark, rows, **options):
    result = assign_similarity_classes(
        add_conflicting_columns(make_documents(spark, rows), "class_id"), **options
    )
    actual = check_conflicts_and_collect(
        result, "doc_id", "class_id", "n_links", "class_size"
    )
    assert_rows_equal(actual, brute_force_duplicates(rows))


def test_handles_threshold_pairs_chains_and_edge_cases(spark):
    texts = []
    for seed in range(150):
        # Each pair shares 40 or 39 of 45 shingles, so Jaccard similarity is 0.8 or just below.
        tokens = words(random_text(seed, 60))
        shift = 5 + seed % 2
        texts += [" ".join(tokens[:49]), " ".join(tokens[shift : shift + 49])]
    chain_tokens = words(random_text("chain", 400))
    texts += [" ".join(chain_tokens[start : start + 100]) for start in range(0, 300, 8)]
    long_text = random_text("long", 40_000)
    texts += [
        long_text,
        apply_random_edits(long_text, 0, 50),
        long_text[: len(long_text) // 2] + random_text("other end", 20_000),
    ]
    texts += ["too short", "too\nshort", "too long"]
    assert_matches_brute_force(
        spark, [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[0]), (905, "")]
    )


def test_handles_large_groups_of_exact_and_near_duplicates(cluster_like):
    original = random_text("original", 150)
    passage = random_text("passage", 60)
    texts = [original] * 200 + [
        apply_random_edits(original, seed, 1 + seed % 5) for seed in range(500)
    ]
    texts += [f"{passage} {random_text(seed, 8 + seed % 40)}" for seed in range(300)]
    search = ChosenPath(small_bucket=16)
    assert_matches_brute_force(cluster_like, list(enumerate(texts)), search=search)


def test_long_chain_matches_brute_force_with_small_neighbourhoods(spark, monkeypatch):
    max_sizes = []

    def spy_exact_links(sets_df, threshold):
        max_sizes.append(sets_df.agg(F.max("n_sets"), F.max(size("borders"))).first())
        return exact_links.exact_links(sets_df, threshold)

    monkeypatch.setattr(near_duplicates, "exact_links", spy_exact_links)
    chain_tokens = words(random_text("chain", 3100))
    texts = [" ".join(chain_tokens[start : start + 100]) for start in range(0, 3000, 3)]
    assert_matches_brute_force(spark, list(enumerate(texts)))
    ((n_sets, n_borders),) = max_sizes
    assert n_sets < 100 and 0 < n_borders < 10


def test_dense_clusters_and_templates_skip_pairwise_comparison(spark, monkeypatch):
    def fail_on_compare(*_):
        raise AssertionError("a tile was compared")

    def make_set_row(neighbourhood, n, n_unique):
        elements = [*range(100), *range(100 * (n + 1), 100 * (n + 1) + n_unique)]
        return b"%d/%d" % (neighbourhood, n), neighbourhood, 2000, [], elements, 2

    monkeypatch.setattr(exact_links, "_compare", fail_on_compare)
    sets_df = create_small_dataframe(
        spark,
        [make_set_row(7, n, 1) for n in range(2000)]
        + [make_set_row(8, n, 13) for n in range(2000)],
        "digest binary, neighbourhood long, n_sets long, borders array<long>,"
        " elements array<long>, copies long",
    )
    links = exact_links.exact_links(sets_df, 0.8)
    assert_rows_equal(
        links.groupBy("partner", "n_links").agg(count("*")), [(b"7/0", 3998, 2000)]
    )


def test_runs_are_added_until_target_recall_is_met():
    search = ChosenPath(recall=0.999)
    planned_runs = search.runs_needed([])
    assert search.runs_needed([3] * planned_runs) == 0
    extra_runs = search.runs_needed([45] * planned_runs)
    assert (
        search.miss_chance([45] * (planned_runs + extra_runs))
        <= 0.001
        < search.miss_chance([45] * planned_runs)
    )
    assert ChosenPath(recall=0.9).runs_needed([]) < planned_runs
    with pytest.raises(ValueError):
        ChosenPath(recall=1.0)


def test_extra_runs_process_only_sets_in_large_buckets(spark, monkeypatch):
    input_counts, original_run = [], ChosenPath._run

    def spy_run(search, signatures_df, runs):
        input_counts.append(signatures_df.count())
        return original_run(search, signatures_df, runs)

    monkeypatch.setattr(ChosenPath, "_run", spy_run)
    monkeypatch.setattr(chosen_path, "_EXPECTED_DEPTH", 3)
    template = random_text("template", 200)
    texts = [f"{template} {random_text(seed, 15 + seed % 20)}" for seed in range(100)]
    texts += [
        apply_random_edits(random_text(seed // 2, 100), seed, 1)
        for seed in range(200, 300)
    ]
    assert_matches_brute_force(
        spark, list(enumerate(texts)), search=ChosenPath(small_bucket=16)
    )
    assert input_counts[:2] == [200, 100]


def test_deduplication_keeps_one_row_per_class(spark):
    text = random_text("text", 100)
    rows = [
        (3, text),
        (2, apply_random_edits(text, 1, 1)),
        (2, apply_random_edits(text, 2, 1)),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    actual = check_conflicts_and_collect(
        drop_near_duplicates(add_conflicting_columns(make_documents(spark, rows))),
        "doc_id",
    )
    assert_rows_equal(actual, zip([2, 901, 902, 903, None, None, 904, 904]))


def test_job_matches_brute_force(spark, medium_dir):
    expected = brute_force_duplicates(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    assert_rows_equal(jobs.jaccard_join(spark, medium_dir), expected)
