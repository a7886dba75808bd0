"""Named jobs that each apply one corpus operator to a full table in a data directory.

The jobs report texts and token ids as SHA-256 digests so that runs can be compared cheaply. The
underlying operators return the full values.
"""

from __future__ import annotations

import hashlib
from importlib import resources
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    map_from_arrays,
    sha2,
    size,
    transform,
    zeroifnull,
)

from askmart.llm import corpus
from askmart.llm.arrays import unpack_lists
from askmart.llm.bpe import decode_tokens, encode_texts
from askmart.llm.columns import split_words
from askmart.llm.language import identify_languages, train_language_model
from askmart.llm.licenses import scan_licenses
from askmart.llm.mixing import fit_sampling_rates
from askmart.llm.near_duplicates import assign_similarity_classes
from askmart.llm.quality import TEXT_METRICS, apply_quality_rules
from askmart.llm.secret_scan import (
    PATTERNS,
    find_frequent_identifiers,
    scan_for_secrets,
)
from askmart.llm.substrings import remove_repeated_passages
from askmart.llm.top_k import quantise, top_k_by_inner_product
from askmart.llm.urls import filter_urls


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, strictest terms and all licences it names."""
    scanned = scan_licenses(_read_documents(spark, data_dir))
    licenses = array_join("licenses", ",").alias("licenses")
    return scanned.select(
        "doc_id", "license", "license_score", "license_terms", licenses
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word sequences repeated in the corpus and hash each document's remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, data_dir), window=35)
    text_hash = sha2(array_join(split_words("kept_text"), " "), 256).alias(
        "kept_sha256"
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", text_hash)


def domain_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain probabilities and its training-mix sampling rate and copies."""
    docs = _read_documents(spark, data_dir)
    classifier = corpus.train_mix_classifier(docs, data_dir)
    with_rates = fit_sampling_rates(docs, classifier, corpus.TRAINING_MIX)
    posterior_by_domain = map_from_arrays(lit(classifier.domains), "posterior")
    probabilities = [
        zeroifnull(posterior_by_domain[domain]).alias(f"p_{domain}")
        for domain in corpus.TRAINING_MIX.weights
    ]
    return with_rates.select(
        "doc_id", "source", "n_tokens", *probabilities, "rate", "n_copies"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end`` spans, with match counts per pattern."""
    docs = _read_documents(spark, data_dir)

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        labels = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(labels, ",")

    return scan_for_secrets(docs, find_frequent_identifiers(docs)).select(
        "doc_id",
        *[
            size(filter_secrets(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERNS
        ],
        sha2(format_spans(filter_secrets(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's class and link count at 0.8 Jaccard similarity on 5-word shingles."""
    classes = assign_similarity_classes(_read_documents(spark, data_dir))
    return classes.select("doc_id", "class_id", "n_links", "class_size")


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = corpus.load_bpe_tokenizer(tokenizer_dir)

    @arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        ids, offsets = unpack_lists(id_lists)
        sequences = (ids[start:end].astype("<u4") for start, end in pairwise(offsets))
        return pa.array(
            [hashlib.sha256(seq).hexdigest() for seq in sequences], pa.string()
        )

    return decode_tokens(
        encode_texts(_read_documents(spark, data_dir), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("token_ids").cast("bigint").alias("n_tokens"),
        hash_token_ids("token_ids").alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def language_id(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    is_holdout = crc32(col("doc_id").cast("string")) % 5 == 0
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_holdout)
    model = train_language_model(
        docs.where(~is_holdout), corpus.load_multilingual_vocabulary(tokenizer_dir)
    )
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 other embeddings by inner product for each id that is a multiple of 100."""
    vectors = quantise(corpus.read_corpus_table(spark, data_dir, "embeddings"))
    return top_k_by_inner_product(
        vectors.where(col("vec_id") % 100 == 0), vectors, k=10
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict, with the rule or scores that determined it."""
    verdicts = filter_urls(
        corpus.read_corpus_table(spark, data_dir, "pages"), corpus.URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, boilerplate line count and whether it is kept."""
    results = apply_quality_rules(_read_documents(spark, data_dir))
    return results.select(
        "doc_id", *TEXT_METRICS, "base_failed", "kept", "n_removed_lines"
    )


def sql_definition(job: str) -> str:
    """Load a job's equivalent DuckDB query over the corpus tables. Not every job has one."""
    return (resources.files("askmart.llm") / "sql" / f"{job}.sql").read_text("utf-8")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return corpus.read_corpus_table(spark, data_dir, "documents")
