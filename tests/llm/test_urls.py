"""Test URL rules, and host reputations against the exact PageRank solution. All hosts are fake."""

import random

import numpy as np
import pytest

from askmart.llm import jobs
from askmart.llm.corpus import URL_RULES
from askmart.llm.link_graph import PropagationConfig, compute_host_reputations
from askmart.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from askmart.session import create_small_dataframe
from tests.llm.support import (
    read_table_rows,
    add_conflicting_columns,
    check_conflicts_and_collect,
)
from tests.support import assert_rows_equal

PAGES_SCHEMA = "url string, html string"


def test_rules_handle_edge_case_urls(spark):
    expected = [
        (
            "http://A.Example.COM/en/x?q=/#f",
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("https://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
        ("https://example.com?/en/", "example.com", "", None, ALLOW),
        ("https://casino.com/", "casino.com", "/", "com/", ALLOW),
        ("https://casino-7.org/", "casino-7.org", "/", None, BLOCK),
        ("https://roads.org/", "roads.org", "/", None, ALLOW),
        ("x://net/fr/a://b\nc", "net", "/fr/a://b\nc", "net/fr/", BLOCK),
        ("https://É.net:80/es/", "É.net:80", "/es/", None, ALLOW),
        *[
            (url, "", "", None, ALLOW)
            for url in (None, None, "", "example.com/en/", "://")
        ],
    ]
    pages = add_conflicting_columns(
        create_small_dataframe(
            spark, [(row[0], None) for row in expected], PAGES_SCHEMA
        ),
        "host",
    )
    result = filter_urls(pages, URL_RULES)
    assert_rows_equal(
        check_conflicts_and_collect(result, "url", "host", "path", "rule", "verdict"),
        expected,
    )


def test_falls_back_to_host_reputation_when_no_rule_matches(cluster_like):
    links = {
        "good.com": ["vouched.org"],
        "vouched.org": ["bad.net"],
        "farm.org": ["BAD.net", "bad.net"],
        "feeder.org": ["farm.org"],
        "bad.net": ["victim.org"],
        "victim.org": ["victim.org"],
        "loner.org": [],
    }
    padding = "<p>text</p>" * 50_000
    rows = [
        (
            f"http://{host}/",
            padding + "".join(f'<a HREF="https://{t}/x">' for t in targets),
        )
        for host, targets in links.items()
    ]
    rules = [
        UrlRule(ALLOW, "good.com"),
        UrlRule(ALLOW, "bad.net"),
        UrlRule(BLOCK, "bad.net"),
    ]
    result = filter_urls(
        create_small_dataframe(cluster_like, rows, PAGES_SCHEMA), rules
    )
    blocked_df = result.where("verdict = 'block'").select("host")
    assert_rows_equal(blocked_df, zip(["bad.net", "farm.org", "feeder.org"]))


def test_scores_match_exact_pagerank_solution(spark):
    rng, n, damping = random.Random(0), 30, 0.4
    edges = [(rng.randrange(n), rng.choice([0, rng.randrange(n)])) for _ in range(120)]
    seeds = {True: [1, 2], False: [0, 3]}
    adjacency = np.zeros((n, n))
    for source, target in edges:
        adjacency[source, target] = source != target

    def solve_pagerank(matrix, seed_nodes):
        transitions = matrix / np.maximum(matrix.sum(axis=1, keepdims=True), 1)
        restart = (1 - damping) * np.isin(range(n), seed_nodes)
        return np.linalg.solve(np.eye(n) - damping * transitions.T, restart)

    edge_rows = [(str(source), str(target)) for source, target in edges] + [
        (None, "1"),
        ("1", None),
    ]
    result = compute_host_reputations(
        create_small_dataframe(spark, edge_rows, "source string, target string"),
        create_small_dataframe(
            spark,
            [
                (str(host), is_trust)
                for is_trust in seeds
                for host in seeds[is_trust] * 2
            ],
            "host string, is_trust boolean",
        ),
        PropagationConfig(damping, tolerance=1e-5),
    )
    scores = np.zeros((2, n))
    for row in result.collect():
        scores[:, int(row.host)] = row.trust, row.distrust
    assert scores[0] == pytest.approx(solve_pagerank(adjacency, seeds[True]), abs=1e-4)
    assert scores[1] == pytest.approx(
        solve_pagerank(adjacency.T, seeds[False]), abs=1e-4
    )


def test_job_applies_longest_matching_rule_to_each_page(spark, large_dir):
    urls = dict(read_table_rows(large_dir, "pages", "page_id", "url"))
    rows = jobs.url_filter(spark, large_dir).collect()
    assert sorted(row.page_id for row in rows) == sorted(urls)
    for row in rows:
        assert f"://{row.host}{row.path}" in urls[row.page_id]
        matching_rules = [
            (len(rule.name), rule.name, rule.verdict)
            for rule in URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        ]
        reputation_fallback = (0, None, BLOCK if row.distrust > row.trust else ALLOW)
        assert (row.rule, row.verdict) == max(
            matching_rules, default=reputation_fallback
        )[1:]
