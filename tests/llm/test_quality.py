"""Test quality metrics against a Python reference, and boilerplate removal on synthetic data."""

import random
import re
from collections import Counter

from askmart.llm import jobs
from askmart.llm.quality import TEXT_METRICS, QualityThresholds, apply_quality_rules
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    has_python_operator,
    read_table_rows,
    add_conflicting_columns,
    check_conflicts_and_collect,
    words,
)
from tests.support import assert_rows_equal, get_executed_plan

SOURCE_SCHEMA_SUFFIX = ", source string"


def expected_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def test_metrics_match_reference_on_edge_case_and_long_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "𝄞",
        "#<",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\u00a0",
        "\u2028",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(100)]
    passage = random_text("half", 25)
    texts += [
        "a a a",
        "a a a a",
        random_text(1, 49),
        random_text(2, 50),
        f"{passage} {random_text(3, 50)} {passage}",
    ]
    texts += [
        f"{passage} {random_text(4, 49)} {passage}",
        f"{passage} {random_text(5, 300_000)} {passage}",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    docs = add_conflicting_columns(
        make_documents(spark, [(*row, None) for row in rows], SOURCE_SCHEMA_SUFFIX),
        "kept",
        "n_words",
    )
    actual = check_conflicts_and_collect(
        apply_quality_rules(docs), "doc_id", *TEXT_METRICS, "base_failed"
    )
    assert_rows_equal(
        actual, [(doc_id, *expected_quality_metrics(text)) for doc_id, text in rows]
    )


def test_removes_boilerplate_per_host_and_rejects_documents_left_too_short(
    cluster_like,
):
    footer = random_text("footer", 70)
    rows = [(n, f"{random_text(n, 100)}\n---\n{footer} {n}!", None) for n in range(5)]
    rows += [(5, f"{footer.upper()}\n{random_text(5, 30)}", None)]
    rows += [
        (n, f"{random_text(n, 100)}\n{footer}", "at the limit") for n in range(10, 15)
    ]
    rows += [(n, random_text("copied", 80), "copies") for n in range(20, 40)]
    result = apply_quality_rules(
        make_documents(cluster_like, rows, SOURCE_SCHEMA_SUFFIX)
    )
    expected = [(n, 1, f"{random_text(n, 100)}\n---", True) for n in range(5)]
    expected += [(5, 1, random_text(5, 30), False)] + [
        (n, 0, text, True) for n, text, _ in rows[6:]
    ]
    assert_rows_equal(
        result.select("doc_id", "n_removed_lines", "clean_text", "kept"), expected
    )


def test_boilerplate_must_also_exceed_max_line_share_per_host(spark):
    rows = [
        (n, f"{random_text(n, 5)}\n{'common' if n < 11 else 'rarer'}", "host")
        for n in range(21)
    ]
    rows += [(n, random_text(n, 5), "host") for n in range(21, 40)]
    docs = make_documents(spark, rows, ", site string")
    result = apply_quality_rules(docs, "site", QualityThresholds(max_line_share=0.25))
    assert_rows_equal(
        result.where("n_removed_lines > 0").select("doc_id"), zip(range(11))
    )


def test_job_computes_metrics_for_all_documents_without_python_udfs(spark, medium_dir):
    result = jobs.quality_rules(spark, medium_dir)
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *expected_quality_metrics(text)) for doc_id, text in rows]
    assert_rows_equal(result.select("doc_id", *TEXT_METRICS, "base_failed"), expected)
    assert not has_python_operator(get_executed_plan(result))
    outcome_counts = Counter((row.base_failed, row.kept) for row in result.collect())
    assert (
        not outcome_counts[True, True]
        and outcome_counts[False, False] < 0.01 * outcome_counts[False, True]
    )
