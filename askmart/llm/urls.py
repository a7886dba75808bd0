"""Filter web pages by URL using allow/block rules, falling back to host reputation."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from askmart.llm.columns import (
    null_to_empty,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from askmart.llm.link_graph import PropagationConfig, compute_host_reputations
from askmart.llm.scratch import materialise
from askmart.operators.joins import join_dimension

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that mark a host as a blocked seed: gambling, adult, drug and advertising spam.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL = r"://([^/?#]*)([^?#]*)"
# Captures the host of an absolute link, a scheme-relative link or an email address.
_REFERENCE = (
    r"""(?i)(?:href\s*=\s*["']?(?:https?:)?//|\w@)([a-z0-9-]+\.[a-z0-9.-]*[a-z0-9])"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The host and the path together, such as ``example.com/en/``."""
        return self.host + self.path


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    spam_words: Sequence[str] = SPAM_WORDS,
    seeds: DataFrame | None = None,
    propagation: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Classify each page's ``url`` as allowed or blocked, using rules and the ``html`` link graph.

    Adds ``host``, ``path``, the name of the longest matching ``rule``, the ``verdict``, and the
    host's ``trust`` and ``distrust``. Block rules take precedence over allow rules of equal length.
    If no rule matches, a page is blocked if ``compute_host_reputations`` blocks its host.

    A host is a trusted or blocked seed if the rules allow or block most of its pages, respectively.
    It is also a blocked seed if its name contains one of the ``spam_words``. Pass ``seeds`` to add
    more seed hosts.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Null or empty
    HTML has no links, and long HTML is not truncated. Duplicate rows get the same verdict.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")
    url_parts = {
        "host": _lower_ascii(regexp_extract(null_to_empty("url"), _URL, 1)),
        "path": regexp_extract(null_to_empty("url"), _URL, 2),
    }
    with_rules = (
        alias_passthrough_columns(pages, "url", "html")
        .withColumns(url_parts)
        .withColumn("ruling", _match_rule(rules))
    )
    pages_with_host = with_rules.where(col("host") != "")
    all_seeds = _label_seed_hosts(pages_with_host, spam_words)
    if seeds is not None:
        all_seeds = all_seeds.union(seeds.select("host", "is_trust"))
    reputations = materialise(
        compute_host_reputations(
            _extract_host_links(pages_with_host), all_seeds, propagation
        )
    )

    reputation_verdict = when(col("blocked"), BLOCK).otherwise(ALLOW)
    result_columns = {
        "rule": col("ruling.name"),
        "verdict": coalesce("ruling.verdict", reputation_verdict),
        "trust": zeroifnull("trust"),
        "distrust": zeroifnull("distrust"),
    }
    classified = join_dimension(with_rules, reputations, "host").withColumns(
        result_columns
    )
    return restore_passthrough_columns(classified, pages, *url_parts, *result_columns)


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the name and verdict of the highest-priority matching rule, or null if none match."""
    dotted_host = concat(lit("."), "host")
    rule_matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict == ALLOW, rule)
        )
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _label_seed_hosts(pages: DataFrame, spam_words: Sequence[str]) -> DataFrame:
    """Label each host with ``is_trust``, which is null for hosts that are not seeds."""

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling.verdict") == verdict) > count("*")

    spam_word_array = lit(list(spam_words)).cast("array<string>")
    is_spam = arrays_overlap(split("host", "[^a-z]+"), spam_word_array)
    is_trust = when(is_spam | has_majority(BLOCK), False).when(
        has_majority(ALLOW), True
    )
    return pages.groupBy("host").agg(is_trust.alias("is_trust"))


def _extract_host_links(pages: DataFrame) -> DataFrame:
    targets = array_distinct(regexp_extract_all("html", lit(_REFERENCE), 1))
    links = pages.select(col("host").alias("source"), explode(targets).alias("target"))
    return links.withColumn("target", _lower_ascii(col("target")))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
