"""Quality rules: per-text metrics and boilerplate detection by per-host line frequency.

Only built-in Spark functions are used. Lines are counted across documents by their hashes; the
texts themselves are shuffled only if the caller uses the cleaned text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from askmart.llm.columns import (
    WORD,
    text_digest,
    expand_struct,
    let,
    null_to_empty,
    alias_passthrough_columns,
    restore_passthrough_columns,
    split_words,
)
from askmart.llm.scratch import materialise
from askmart.operators.joins import broadcast_if_small, null_safe_join

SYMBOLS = "[#*$%&|<>]"
TEXT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_PHRASE_WORDS = 3
_KEY_COLUMNS = ["host", "digest"]


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    # A line is boilerplate if its document frequency on a host exceeds both of these thresholds.
    max_line_documents: int = 5
    max_line_share: float = 0.01
    # A document is rejected ("depleted") if more than this fraction of its letters is boilerplate.
    max_removed_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute metrics for each ``text``, remove per-host boilerplate, and flag the rows to keep.

    Adds the ``TEXT_METRICS`` from ``compute_text_metrics`` and:

    - ``base_failed``: the text has too few words, or too many of them in repeated phrases;
    - ``n_removed_lines`` and ``clean_text``, which is the text without its boilerplate;
    - ``kept``: the text passes the base rules and its boilerplate is within ``max_removed_share``.

    Lines are compared by their lowercased letters, and lines without letters are never removed.
    Identical texts on a host count as one document, so duplicates don't inflate line frequencies.
    A null host is treated like any other. A null or empty text has all-zero metrics, fails, and is
    unchanged in ``clean_text``. Texts are never truncated. A value equal to a threshold passes.
    """
    keyed = alias_passthrough_columns(docs, "text", host_col.lower()).withColumns(
        {"_host": xxhash64(host_col), "_digest": text_digest("text")}
    )
    boilerplate = _detect_boilerplate(
        keyed.select("_host", "_digest", "text").toDF(*_KEY_COLUMNS, "text"), thresholds
    )
    boilerplate = boilerplate.withColumnsRenamed({"host": "_host", "digest": "_digest"})
    with_metrics = keyed.select("*", expand_struct(compute_text_metrics(col("text"))))

    n_words = col("n_words")
    removed_lines = col("removed_lines")
    is_repetitive = (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    base_failed = (n_words < thresholds.min_words) | is_repetitive
    clean_text = when(
        removed_lines.isNotNull(), _remove_lines(col("text"), removed_lines)
    )
    quality_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~coalesce("depleted", lit(False)),
        "n_removed_lines": zeroifnull(array_size(removed_lines)).cast("bigint"),
        "clean_text": coalesce(clean_text, "text"),
    }
    annotated = null_safe_join(
        with_metrics, boilerplate, ["_host", "_digest"]
    ).withColumns(quality_columns)
    return restore_passthrough_columns(annotated, docs, *TEXT_METRICS, *quality_columns)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the ``TEXT_METRICS`` for a text.

    The metrics count words, code points in words, ``SYMBOLS``, non-blank lines that duplicate an
    earlier line, and words covered by repeated three-word phrases.
    """
    lines = F.filter(_split_lines(text), lambda line: line.rlike(WORD))

    def build_metrics(words: Column) -> Column:
        values = (
            size(words),
            length(array_join(words, "")),
            regexp_count(null_to_empty(text), lit(SYMBOLS)),
            let(lines, lambda lines: size(lines) - size(array_distinct(lines))),
            when(
                size(words) > _PHRASE_WORDS, _count_repeated_phrase_words(words)
            ).otherwise(0),
        )
        return struct(
            *[
                value.cast("bigint").alias(name)
                for name, value in zip(TEXT_METRICS, values)
            ]
        )

    return let(split_words(text), build_metrics)


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count words in repeated phrases: find candidates by sorting hashes, then compare as text."""

    def phrase_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_PHRASE_WORDS)]

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(xxhash64(*phrase_at(start)), 32).bitwiseOR(
            start.cast("bigint")
        )

    def unpack_phrase(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *phrase_at(start)).alias("text"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(_PHRASE_WORDS)),
        )
        return _array_sum(increments)

    all_starts = sequence(lit(0), size(words) - _PHRASE_WORDS)
    candidates = _find_duplicates_by_key(
        transform(all_starts, pack_hash_and_start), lambda x: shiftright(x, 32)
    )
    repeated_phrases = _find_duplicates_by_key(
        transform(candidates, unpack_phrase), lambda x: x["text"]
    )
    return let(sort_array(repeated_phrases["start"]), count_covered_words)


def _find_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by their key first."""

    def filter_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (key(item) == key(get(sorted_items, i - 1)))
            | (key(item) == key(get(sorted_items, i + 1))),
        )

    return let(sort_array(items), filter_adjacent_duplicates)


def _detect_boilerplate(docs: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return the ``removed_lines`` indices and ``depleted`` flag for each text with boilerplate."""
    hashed_lines = transform(
        _split_lines(col("text")), lambda line: let(_normalise_line(line), _hash_line)
    )
    texts = materialise(
        docs.select(*_KEY_COLUMNS, hashed_lines.alias("lines")).dropDuplicates(
            _KEY_COLUMNS
        )
    )
    lines = texts.withColumn("all_letters", _array_sum(col("lines.n_letters")))
    lines = lines.select(
        *_KEY_COLUMNS, "all_letters", posexplode("lines").alias("number", "hashed")
    )
    lines = lines.select(*_KEY_COLUMNS, "all_letters", "number", "hashed.*")
    frequent_lines = broadcast_if_small(
        materialise(_find_frequent_lines(texts, thresholds))
    )
    return (
        null_safe_join(lines, frequent_lines, ["host", "line"], "left_semi")
        .groupBy(*_KEY_COLUMNS)
        .agg(
            collect_list("number").alias("removed_lines"),
            (
                F.sum("n_letters") > thresholds.max_removed_share * F.max("all_letters")
            ).alias("depleted"),
        )
    )


def _find_frequent_lines(texts: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return ``(host, line)`` pairs above the thresholds. Both counts use map-side aggregation."""
    with_letters = F.filter("lines", lambda hashed: hashed["n_letters"] > 0)
    lines = texts.select(
        "host", explode(array_distinct(with_letters["line"])).alias("line")
    )
    line_counts = lines.groupBy("host", "line").agg(count("*").alias("n_documents"))
    line_counts = line_counts.where(col("n_documents") > thresholds.max_line_documents)
    host_counts = texts.groupBy("host").agg(count("*").alias("host_documents"))
    is_frequent = col("n_documents") > thresholds.max_line_share * col("host_documents")
    return (
        null_safe_join(line_counts, host_counts, ["host"], "inner")
        .where(is_frequent)
        .select("host", "line")
    )


def _split_lines(text: Column) -> Column:
    return split(null_to_empty(text), "\n")


def _normalise_line(line: Column) -> Column:
    return regexp_replace(lower(line), r"[^\p{L}\p{M}]+", "")


def _hash_line(letters: Column) -> Column:
    return struct(xxhash64(letters).alias("line"), length(letters).alias("n_letters"))


def _remove_lines(text: Column, line_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_indices
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    return let(_split_lines(text), join_remaining_lines)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + x)
