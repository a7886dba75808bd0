"""Corpus table schemas, loaders and the configuration used by the named jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from askmart.llm.bpe import BytePairTokenizer
from askmart.llm.domains import DomainClassifier, train_domain_classifier
from askmart.llm.mixing import Mixture
from askmart.llm.segmentation import PieceVocabulary
from askmart.llm.urls import ALLOW, BLOCK, UrlRule

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Mostly high-quality text, with enough of the other domains for a model to learn to recognise them.
TRAINING_MIX = Mixture({"high_quality": 0.92, "low_quality": 0.05, "toxic": 0.03})

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of the ``CORPUS_SCHEMAS`` tables from ``<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def with_text(docs: DataFrame, column: str) -> DataFrame:
    """Replace ``text`` with the given column and recompute ``n_chars``."""
    return docs.withColumns(
        {"text": col(column), "n_chars": length(column).cast("bigint")}
    )


def train_mix_classifier(docs: DataFrame, data_dir: str) -> DomainClassifier:
    """Train a classifier for the ``TRAINING_MIX`` domains on the labels in ``data_dir``."""
    quality, toxic = col("quality"), col("toxic")
    domain = (
        when(toxic == 1, "toxic")
        .when((toxic == 0) & (quality == 0), "low_quality")
        .when((toxic == 0) & (quality == 1), "high_quality")
    )
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    labels = labels.select("doc_id", domain.alias("domain"))
    return train_domain_classifier(docs, labels, list(TRAINING_MIX.weights))


def load_bpe_tokenizer(tokenizer_dir: str | None = None) -> BytePairTokenizer:
    """Load the BPE tokenizer used to encode training text."""
    return BytePairTokenizer(
        _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_50k.json")
    )


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> PieceVocabulary:
    """Load the multilingual vocabulary used for language identification."""
    path = _resolve_tokenizer_path(tokenizer_dir, "byte_bpe_multi_50k.tiktoken")
    return PieceVocabulary.from_ranks_file(path)


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, filename)
