"""Test substring deduplication against brute-force n-gram counts."""

import random
from collections import Counter

import pytest

from askmart.llm import jobs
from askmart.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    run_duckdb_query,
    random_text,
    add_conflicting_columns,
    check_conflicts_and_collect,
    words,
)
from tests.support import assert_rows_equal


def brute_force_deduplicate(rows, window):
    def get_ngrams(text):
        return list(zip(*[words(text)[start:] for start in range(window)]))

    counts = Counter(ngram for _, text in rows for ngram in get_ngrams(text))
    for doc_id, text in rows:
        starts = [
            start for start, ngram in enumerate(get_ngrams(text)) if counts[ngram] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        remaining_words = [
            word
            for position, word in enumerate(words(text))
            if position not in removed_positions
        ]
        yield doc_id, len(words(text)), len(removed_positions), " ".join(
            remaining_words
        )


def assert_matches_brute_force(spark, rows, window):
    result = remove_repeated_passages(
        add_conflicting_columns(make_documents(spark, rows), "N_Words"), window
    )
    actual = check_conflicts_and_collect(
        result, "doc_id", "n_words", "n_removed", "kept_text"
    )
    assert_rows_equal(
        [(*row[:3], " ".join(words(row[3]))) for row in actual],
        brute_force_deduplicate(rows, window),
    )


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_covers_generate_all_residues(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_detects_minimum_length_duplicates_at_all_offset_pairs(cluster_like):
    rows = []
    for first_offset in range(21):
        for second_offset in range(21):
            passage = random_text((first_offset, second_offset), 35)
            for offset in (first_offset, second_offset):
                rows.append((len(rows), f"{random_text(len(rows), offset)} {passage}"))
    short_passage = random_text("short", 34)
    rows += [(-1, f"left {short_passage} x"), (-2, f"right {short_passage} y")]
    assert_matches_brute_force(cluster_like, rows, 35)


@pytest.mark.parametrize("window", [1, 9])
def test_handles_small_vocabulary(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(40)]
    assert_matches_brute_force(spark, list(enumerate(texts)), window)


def test_handles_edge_cases_and_long_documents(spark):
    shared_passage = random_text("shared", 60)
    duplicate_text = random_text("twice", 40)
    rows = [
        *EDGE_CASE_ROWS,
        (1, f"{random_text(1, 100_000)} {shared_passage}"),
        (None, shared_passage.replace(" ", "\n\t ")),
        (2, shared_passage.upper()),
        (3, shared_passage.replace(" ", "\u00a0")),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, random_text("once", 40)),
        (5, "la " * 36),
        (6, "lo " * 35),
    ]
    assert_matches_brute_force(spark, rows, 35)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "one\ttwo\na b c\n\nthree"), (2, " a b c "), (3, " stays\n"), (4, None)]
    result = remove_repeated_passages(make_documents(spark, rows), window=3)
    assert {
        row.doc_id: (row.kept_text, row.removed_spans) for row in result.collect()
    } == {
        1: ("one\ttwo\nthree", [(2, 5)]),
        2: ("", [(0, 3)]),
        3: (" stays\n", []),
        4: (None, []),
    }


def test_job_matches_sql_definition(spark, small_dir):
    expected = run_duckdb_query(small_dir, jobs.sql_definition("substring_dedup"))
    assert any(n_removed for _, _, n_removed, _ in expected)
    assert_rows_equal(jobs.substring_dedup(spark, small_dir), expected)
