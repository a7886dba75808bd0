"""Detect secrets in text using regex patterns and compression-based entropy estimates.

Regex patterns cover a few known secret formats. To detect others, each long string that follows a
sensitive keyword is appended to its context and compressed with zstandard, using a dictionary of
identifiers. Names and phrases add few bytes because their substrings occur in the context or the
dictionary. A random key adds nearly its full length and is reported as ``novel``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc

from askmart.llm.arrays import slice_batches, make_text_udf
from askmart.llm.columns import (
    expand_struct,
    alias_passthrough_columns,
    restore_passthrough_columns,
)
from askmart.llm.words import EncodedWords

# Kind -> (regex, minimum secret length). The secret is the last capture group, or the whole match
# if the regex has no groups.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]{16,}", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
NOVEL = "novel"
KINDS = (*PATTERNS, NOVEL)
REDACTED = "[SECRET]"

# Keywords that may precede a credential on the same line.
SENSITIVE = (
    r"(?i)passw|passphrase|pwd|secret|token|key|credential|bearer|auth|signature|cookie"
)

# Common components of identifiers and placeholders in code and configuration.
COMMON_IDENTIFIERS = """
    access account address admin algorithm application argument attribute authentication
    authorization bearer bucket buffer builder cache callback certificate change client cloud
    column config configuration connection console content context controller cookie create
    credentials current database decode decrypt default delete development directory document
    domain dummy enabled encode encryption endpoint environment error example exception expiration
    expires factory field filename format function generate handler header here identifier
    identity index initialize input insert instance interface invalid length lifetime listener
    local location login manager message method middleware missing model module name number object
    options parameter password path payload placeholder policy prefix primary private process
    production profile project properties provider public random reader refresh registry replace
    repository request required reset resolve resource response result sample secret security
    server service session settings signature signing storage store string system template
    temporary timeout token type unknown update username validate value variable verify version your
""".split()

_CANDIDATE = r"[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
_PLAIN_WORD = r"[A-Z]?[a-z]+"
_KEYWORD_LOOKBACK_CHARS = 32
_CONTEXT_CHARS = 512
# Higher levels re-parse the context when a string is appended, which adds noise to the size delta.
_COMPRESSION_LEVEL = 9
# Cost of encoding back-references, incurred even when a string consists only of known substrings.
_COMPRESSION_OVERHEAD_BYTES = 6
# Padding that keeps a frame compressible even when the context is very short.
_PREAMBLE = " " * 64
_SCAN_RESULT_SCHEMA = "secrets array<struct<kind string, start int, end int, value_start int>>, hidden string"


class Span(NamedTuple):
    """A detected secret, with offsets in code points. Its value is ``text[value_start:end]``."""

    kind: str
    start: int
    end: int
    value_start: int


def scan_for_secrets(
    docs: DataFrame, identifiers: Sequence[str] = (), min_bits_per_char: float = 4.0
) -> DataFrame:
    """Scan each ``text`` in full and add ``secrets`` and ``redacted_text`` columns.

    ``secrets`` lists ``Span``s sorted by start, with ties broken in ``KINDS`` order. Pattern
    matches are leftmost and non-overlapping within each kind. A ``novel`` span is a string not
    covered by any pattern whose compressed size is at least ``min_bits_per_char`` bits per
    character; the default corresponds to random hexadecimal digits. ``identifiers`` extends the
    built-in compression dictionary.

    Null or empty text has no secrets and is returned unchanged. Rows are processed independently.
    """
    dictionary = _build_compression_dictionary([*identifiers, *COMMON_IDENTIFIERS])
    scan_udf = make_text_udf(
        lambda texts: _scan_slice(texts, dictionary, min_bits_per_char),
        _SCAN_RESULT_SCHEMA,
    )
    scanned = alias_passthrough_columns(docs, "text").select(
        "*", expand_struct(scan_udf("text"))
    )
    scanned = scanned.withColumn("redacted_text", coalesce("hidden", "text"))
    return restore_passthrough_columns(scanned, docs, "secrets", "redacted_text")


def find_frequent_identifiers(docs: DataFrame, top_n: int = 2000) -> list[str]:
    """Return the ``top_n`` words by document frequency, to adapt the dictionary to a corpus.

    Only words of 4 to 15 lowercase letters are counted. These are too short to be candidates, so a
    frequently leaked secret cannot end up in the dictionary.
    """

    def count_document_frequencies(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = EncodedWords.of(batch["text"])
        _, codes, _ = words.tally(np.arange(len(batch)))
        n_documents = np.bincount(codes, minlength=len(words.distinct))
        batch_counts = pa.record_batch({"word": words.distinct, "n": n_documents})
        return batch_counts.filter(
            pc.match_substring_regex(words.distinct, "^[a-z]{4,15}$")
        )

    partial_counts = docs.select("text").mapInArrow(
        lambda batches: map(count_document_frequencies, slice_batches(batches)),
        "word string, n bigint",
    )
    totals = partial_counts.groupBy("word").agg(F.sum("n").alias("n"))
    return [row.word for row in totals.orderBy(desc("n"), "word").take(top_n)]


def _build_compression_dictionary(identifiers: Iterable[str]) -> bytes:
    """Concatenate the snake_case, CamelCase and UPPER_CASE forms of each identifier."""
    return "".join(
        f"_{word}_{word.title()}_{word.upper()}_" for word in identifiers
    ).encode()


def _scan_slice(
    texts: pa.Array, dictionary: bytes, min_bits_per_char: float
) -> pa.Array:
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, zstd_dict, write_content_size=False
    )
    # Any text with a finding matches this regex, and Arrow evaluates it much faster than Python.
    prefilter = "|".join(
        f"(?:{p})" for p in [SENSITIVE, *[p for p, _ in PATTERNS.values()]]
    )
    results = [([], None)] * len(texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, prefilter)
    ).to_pylist():
        text = texts[row].as_py()
        spans = list(_find_pattern_spans(text))
        spans += list(_find_novel_spans(text, spans, compressor, min_bits_per_char))
        if spans:
            spans.sort(key=lambda span: (span.start, KINDS.index(span.kind)))
            results[row] = (spans, _redact_spans(text, spans))
    span_type = pa.struct(
        {"kind": pa.string(), **dict.fromkeys(Span._fields[1:], pa.int32())}
    )
    return pa.array(
        results, pa.struct({"secrets": pa.list_(span_type), "hidden": pa.string()})
    )


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in re.finditer(pattern, text, re.ASCII):
            value_start = match.start(match.re.groups)
            if match.end() - value_start >= min_length:
                yield Span(kind, *match.span(), value_start)


def _find_novel_spans(
    text: str,
    pattern_spans: list[Span],
    compressor: zstandard.ZstdCompressor,
    min_bits_per_char: float,
) -> Iterator[Span]:
    candidates = [
        match for match in re.finditer(_CANDIDATE, text) if _is_potential_secret(match)
    ]
    is_covered = np.zeros(len(text), bool)
    for span in pattern_spans:
        is_covered[span.start : span.end] = True
    # Mask all candidates out of the context; otherwise a duplicated key would compress well.
    masked_text = _replace_ranges(
        text, [(*match.span(), " " * len(match[0])) for match in candidates]
    )
    for match in candidates:
        start, end = match.span()
        if is_covered[start:end].all():
            continue
        after = masked_text[end : end + _CONTEXT_CHARS]
        before = masked_text[max(start - _CONTEXT_CHARS, 0) : start]
        context = (_PREAMBLE + after + before).encode()
        baseline, with_candidate = (
            compressor.compress(context + suffix) for suffix in (b"", match[0].encode())
        )
        if (
            len(with_candidate) - len(baseline)
            >= _COMPRESSION_OVERHEAD_BYTES + min_bits_per_char * (end - start) / 8
        ):
            yield Span(NOVEL, start, end, start)


def _is_potential_secret(candidate: re.Match) -> bool:
    """Check that a match closely follows a sensitive keyword on its line and isn't a plain word."""
    before = candidate.string[
        max(candidate.start() - _KEYWORD_LOOKBACK_CHARS, 0) : candidate.start()
    ]
    keyword_match = re.search(SENSITIVE, before.rpartition("\n")[2], re.ASCII)
    return bool(keyword_match) and not re.fullmatch(_PLAIN_WORD, candidate[0])


def _redact_spans(text: str, spans: list[Span]) -> str:
    return _replace_ranges(
        text, sorted((span.value_start, span.end, REDACTED) for span in spans)
    )


def _replace_ranges(text: str, replacements: list[tuple[int, int, str]]) -> str:
    """Replace the given ranges, merging any that overlap. Ranges must be sorted by start."""
    parts, position = [], 0
    for start, end, replacement in replacements:
        if start >= position:
            parts += [text[position:start], replacement]
        position = max(position, end)
    return "".join([*parts, text[position:]])
