"""Licence detection by template matching, using the Dice coefficient of word bigrams.

A licence may be a whole document or a single sentence, so the text is compared as a whole and by
paragraph, line and sentence. Two filters prune most comparisons without false negatives:

- size filter: sets with a coefficient of at least t differ in size by a factor <= (2 - t) / t;
- keyword prefilter: a matching passage shares enough of a template's bigrams that it must contain
  one of a small set of keywords.

The scan is a single expression of built-in Spark functions and requires no shuffle.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    concat,
    exists,
    from_json,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from askmart.llm.columns import (
    expand_struct,
    let,
    null_to_empty,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from askmart.llm.license_templates import TERMS, LicenseTemplate, standard_templates

_WORD = r"[\p{L}\p{N}]+"
# Delimiters for paragraphs (a line without words, e.g. a bare comment marker), lines and sentences.
_SEPARATORS = (r"\n[^\p{L}\p{N}\n]*\n", r"\n", r"[.!?]\s", r"[.!?]\s|\n")
_TEMPLATES_SCHEMA = (
    "array<struct<license: string, strictness: int, bigrams: array<string>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    threshold: float = 0.8,
) -> DataFrame:
    """Match each passage of ``text`` to its most similar template, subject to ``threshold``.

    Adds the sorted ``licenses`` found, the best-matching ``license`` with its Dice coefficient
    ``license_score``, and ``license_terms``, the most restrictive category among the matches.
    Matching ignores case, punctuation and layout, and treats "licence" as "license". Ties are
    broken by licence name, ascending. The threshold is inclusive.

    A text without a match, such as a null or empty one, gets an empty ``licenses`` array and nulls
    in the other added columns. Texts are never truncated, and rows are processed independently.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be in (0, 1]")
    min_dice = Fraction(threshold).limit_denominator(1000)
    templates = standard_templates() if templates is None else templates
    template_records, keywords = [], set()
    for template in templates:
        bigrams = _extract_template_bigrams(template.text)
        keywords |= _select_prefilter_keywords(bigrams, min_dice)
        template_records.append(
            {
                "license": template.license,
                "strictness": TERMS.index(template.terms),
                "bigrams": sorted(map(" ".join, bigrams)),
            }
        )
    templates_col = from_json(lit(json.dumps(template_records)), _TEMPLATES_SCHEMA)

    def has_keyword(text: Column) -> Column:
        return exists(_extract_words(text), lambda word: word.isin(sorted(keywords)))

    def find_matches(text: Column) -> Column:
        parts = concat(array(text), *[split(text, pattern) for pattern in _SEPARATORS])
        passages = F.filter(array_distinct(parts), has_keyword)
        best_matches = transform(
            passages, lambda passage: _find_best_match(passage, templates_col, min_dice)
        )
        return when(has_keyword(text), array_compact(best_matches)).otherwise(array())

    normalised = replace(lower(null_to_empty("text")), lit("licence"), lit("license"))
    scanned = alias_passthrough_columns(docs, "text").select(
        "*", expand_struct(let(let(normalised, find_matches), _summarise_matches))
    )
    return restore_passthrough_columns(
        scanned, docs, "license", "license_score", "license_terms", "licenses"
    )


def _find_best_match(passage: Column, templates: Column, min_dice: Fraction) -> Column:
    """Return the passage's best template match, or null if none reaches ``min_dice``."""

    def meets_threshold(overlap: Column, total_size: Column) -> Column:
        overlap = overlap.cast("bigint")
        total_size = total_size.cast("bigint")
        return 2 * min_dice.denominator * overlap >= min_dice.numerator * total_size

    def match_bigrams(bigrams: Column) -> Column:
        def passes_size_filter(template: Column) -> Column:
            sizes = [size(bigrams), size(template["bigrams"])]
            return (least(*sizes) > 0) & meets_threshold(
                least(*sizes), sizes[0] + sizes[1]
            )

        def score_template(template: Column) -> Column:
            total_size = size(bigrams) + size(template["bigrams"])
            return let(
                size(array_intersect(bigrams, template["bigrams"])),
                lambda overlap: when(
                    meets_threshold(overlap, total_size),
                    _build_match_struct(template, 2 * overlap / total_size),
                ),
            )

        return array_min(
            transform(F.filter(templates, passes_size_filter), score_template)
        )

    return let(let(_extract_words(passage), _extract_bigrams), match_bigrams)


def _build_match_struct(template: Column, dice: Column) -> Column:
    """Build a match struct. The coefficient is negated so that the best match sorts first."""
    fields = [template[name].alias(name) for name in ("license", "strictness")]
    return struct((-dice).alias("minus_dice"), *fields)


def _summarise_matches(matches: Column) -> Column:
    best = array_min(matches)
    return struct(
        best["license"].alias("license"),
        (-best["minus_dice"]).alias("license_score"),
        lit(list(TERMS))[array_max(matches["strictness"])].alias("license_terms"),
        sort_array(array_distinct(matches["license"])).alias("licenses"),
    )


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD), 0)


def _extract_bigrams(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return array_distinct(array_compact(bigrams))


def _extract_template_bigrams(text: str) -> set[tuple[str, str]]:
    return set(
        pairwise(regex.findall(_WORD, text.lower().replace("licence", "license")))
    )


def _select_prefilter_keywords(
    bigrams: set[tuple[str, str]], min_dice: Fraction
) -> set[str]:
    """Select a template's longest words until the uncovered bigrams are too few for a match."""
    min_overlap = math.ceil(len(bigrams) * min_dice / (2 - min_dice))
    keywords = set()
    while bigrams and len(bigrams) >= min_overlap:
        keyword = max(
            (word for bigram in bigrams for word in bigram), key=lambda w: (len(w), w)
        )
        bigrams = {bigram for bigram in bigrams if keyword not in bigram}
        keywords.add(keyword)
    return keywords
