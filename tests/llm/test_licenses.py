"""Test licence scanning on known notices and against brute-force Dice coefficients."""

import random
import re
import textwrap
from fractions import Fraction
from itertools import pairwise

from askmart.llm import jobs
from askmart.llm.license_templates import RESERVED, LicenseTemplate, standard_templates
from askmart.llm.licenses import scan_licenses
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    has_python_operator,
    read_table_rows,
    add_conflicting_columns,
    check_conflicts_and_collect,
)
from tests.support import assert_rows_equal, get_executed_plan

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": RESERVED,
}


def tokenize_words(text):
    return re.findall("[a-z0-9]+", text.lower())


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(0)
    templates = standard_templates()
    template_bigrams = [
        (name, set(pairwise(tokenize_words(text)))) for name, _, text in templates
    ]
    texts = []
    for template in templates * 3:
        sampled_words = [
            word for word in tokenize_words(template.text) if rng.random() > 0.06
        ]
        texts.append(
            " ".join(
                ["also", "and"][: rng.randrange(3)] + sampled_words[rng.randrange(2) :]
            )
        )

    def find_best_match(text):
        bigrams = set(pairwise(text.split()))
        scores = (
            (-Fraction(2 * len(bigrams & b), len(bigrams) + len(b)), name)
            for name, b in template_bigrams
        )
        score, name = min(scores)
        return (name, float(-score)) if -score >= Fraction(4, 5) else (None, None)

    expected = [(n, *find_best_match(text)) for n, text in enumerate(texts)]
    assert {None, 0.8, 1.0} < {score for *_, score in expected}
    result = scan_licenses(make_documents(spark, enumerate(texts)))
    assert_rows_equal(result.select("doc_id", "license", "license_score"), expected)


def test_detects_licenses_in_long_commented_and_edge_case_texts(spark):
    mit_text = max(
        (t.text for t in standard_templates() if t.license == "MIT"), key=len
    )
    header = textwrap.indent(textwrap.fill(" ".join(mit_text.split())), "# ")
    rows = [
        (1, f"# Copyright 2020 Someone\n#\n{header}\n\n{random_text(1, 500)}"),
        (
            2,
            f"{random_text(2, 100_000)}. RELEASED under the MIT Licence! {random_text(3, 40)}",
        ),
        (3, "Licensed under CC BY 4.0\r\nLicensed under CC BY-NC-SA 4.0"),
        (4, "She had a driving license and reserved a table under the name of Mit."),
        *EDGE_CASE_ROWS,
    ]
    result = scan_licenses(
        add_conflicting_columns(make_documents(spark, rows), "license")
    )
    assert_rows_equal(
        check_conflicts_and_collect(
            result, "doc_id", "license", "license_terms", "licenses"
        ),
        [
            (1, "MIT", "permissive", ["MIT"]),
            (2, "MIT", "permissive", ["MIT"]),
            (3, "CC-BY-4.0", "restricted", ["CC-BY-4.0", "CC-BY-NC-SA-4.0"]),
            *[(doc_id, None, None, []) for doc_id, _ in rows[3:]],
        ],
    )


def test_custom_templates_replace_defaults(spark):
    templates = [LicenseTemplate("House", "restricted", "For use in this house only")]
    docs = make_documents(
        spark, [(1, "for use in this house, only"), (2, "All rights reserved.")]
    )
    result = scan_licenses(docs, templates).select("doc_id", "license")
    assert_rows_equal(result, [(1, "House"), (2, None)])


def test_job_detects_notices_without_python_udfs_or_shuffle(spark, medium_dir):
    result = jobs.license_scan(spark, medium_dir)
    expected = [
        (
            doc_id,
            ",".join(
                sorted(name for notice, name in NOTICES.items() if notice in text)
            ),
        )
        for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(result.select("doc_id", "licenses"), expected)
    plan = get_executed_plan(result)
    assert (
        not has_python_operator(plan)
        and "Exchange" not in plan
        and "from_json" not in plan
    )
