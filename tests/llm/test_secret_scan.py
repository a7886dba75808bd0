"""Test secret detection and redaction. All credentials in this file are fake."""

import hashlib
import random
import re
import string

from askmart.llm import jobs
from askmart.llm.secret_scan import find_frequent_identifiers, scan_for_secrets
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents,
    random_text,
    read_table_rows,
    add_conflicting_columns,
    check_conflicts_and_collect,
    write_corpus,
)
from tests.support import assert_rows_equal

CREDENTIAL_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = {
    "assign": (CREDENTIAL_ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def scan_with_regex(text):
    spans = sorted(
        (match.start(), pattern_index, kind, match.end())
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    formatted_spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    counts = [sum(span[2] == kind for span in spans) for kind in SECRET_PATTERNS]
    return (
        *counts,
        hashlib.sha256(formatted_spans.encode()).hexdigest(),
        formatted_spans,
    )


def generate_random_key(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_novel_secrets(spark, texts, **options):
    scanned_df = scan_for_secrets(make_documents(spark, enumerate(texts)), **options)
    rows = scanned_df.orderBy("doc_id").collect()
    return [
        [r.text[s.start : s.end] for s in r.secrets if s.kind == "novel"] for r in rows
    ]


def test_patterns_match_regex_reference_on_random_inputs(spark, tmp_path):
    fragments = [
        "Token",
        "to\u212aen",
        "API_KEY",
        "passwd",
        "=",
        " : ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "ABCD1234", "0123456789ab", "abcde"]
    rng = random.Random(0)
    texts = [None, ""] + ["".join(rng.choices(fragments, k=200)) for _ in range(400)]
    rows = [(*row, None, None, 0) for row in enumerate(texts)]
    corpus_dir = write_corpus(spark, tmp_path, documents=rows)
    actual = [
        (
            *row[:-1],
            ",".join(span for span in row.spans.split(",") if "novel" not in span),
        )
        for row in jobs.secret_scan(spark, corpus_dir).collect()
    ]
    assert all(any(row[column] for row in actual) for column in (1, 2, 3))
    assert_rows_equal(
        actual, [(n, *scan_with_regex(text)) for n, text in enumerate(texts)]
    )


def test_flags_random_strings_after_sensitive_keywords_as_novel(spark):
    keys = [generate_random_key(length, length) for length in (20, 32, 64, 300)]
    keys += [
        generate_random_key(length, length, "0123456789ABCDEF") for length in (32, 128)
    ]
    auth_headers = [f"Authorization: Bearer {key}" for key in keys]
    repeated_key_texts = [
        f"{random_text(1, 200)} signing key '{key}' or key '{key}' {random_text(2, 200)}"
        for key in keys
    ]
    assert find_novel_secrets(spark, auth_headers + repeated_key_texts) == [
        [k] for k in keys
    ] + [[k, k] for k in keys]


def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(spark):
    identifier = "zqxVelmorTrundKasp9"
    texts = [
        "Authorization: Bearer your_access_token_here",
        "auth = getAuthenticationHeader(request)",
        "credentials from DEFAULT_CREDENTIALS_PROVIDER",
        "key " + "X" * 40,
        "the key to internationalisation",
        f"{identifier} = load()\nsign(key={identifier})",
        f"the picture is called {generate_random_key(1, 32)}",
        f"a key\n{generate_random_key(2, 32)}",
    ]
    assert find_novel_secrets(spark, texts) == [[]] * len(texts)


def test_corpus_dictionary_suppresses_non_english_false_positives(spark):
    rows = [(1, "zugriff schluessel verwaltung"), (2, "zugriff Nicht ab"), (3, None)]
    identifiers = find_frequent_identifiers(make_documents(spark, rows))
    assert identifiers == ["zugriff", "schluessel", "verwaltung"]
    texts = ["key = ZugriffSchluesselVerwaltung"]
    assert find_novel_secrets(spark, texts) == [["ZugriffSchluesselVerwaltung"]]
    assert find_novel_secrets(spark, texts, identifiers=identifiers) == [[]]


def test_redaction_handles_edge_case_and_long_texts(spark):
    long_text = random_text(1, 200_000, "ghijlmn")
    rows = [
        (
            1,
            f'{long_text} token = "{"0a" * 20}zz" 😀 cookie {generate_random_key(3, 40)}.',
        ),
        *EDGE_CASE_ROWS,
    ]
    result = scan_for_secrets(
        add_conflicting_columns(make_documents(spark, rows), "secrets")
    )
    expected = [
        (1, f'{long_text} token = "[SECRET]" 😀 cookie [SECRET].'),
        *EDGE_CASE_ROWS,
    ]
    assert_rows_equal(
        check_conflicts_and_collect(result, "doc_id", "redacted_text"), expected
    )


def test_job_detects_injected_secrets_without_false_positives(spark, medium_dir):
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    assert_rows_equal(
        jobs.secret_scan(spark, medium_dir),
        [(n, *scan_with_regex(text)) for n, text in rows],
    )
