"""Pipeline that turns raw documents into tokenised training data.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet and
read back, so an executor failure or a restart recomputes at most one stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from askmart.llm import corpus
from askmart.llm.bpe import encode_and_verify
from askmart.llm.mixing import sample_mixture
from askmart.llm.near_duplicates import drop_near_duplicates
from askmart.llm.quality import apply_quality_rules
from askmart.llm.secret_scan import find_frequent_identifiers, scan_for_secrets
from askmart.plans.stages import StageRunner, input_signature
from askmart.storage.workspace import resolve_output_location, short_lived_scratch

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove boilerplate lines and drop texts that are null, empty or fail the quality rules."""
    valid_docs = apply_quality_rules(docs).where("kept")
    return corpus.with_text(valid_docs, "clean_text").select(DOCUMENT_COLUMNS)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the lowest-ID row of each near-duplicate cluster. Texts without words are retained."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret with a placeholder. No rows are dropped, and null texts stay null."""
    scanned = scan_for_secrets(docs, find_frequent_identifiers(docs))
    return corpus.with_text(scanned, "redacted_text").select(DOCUMENT_COLUMNS)


def mix_domains(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample to match the training mix. Texts without words are dropped."""
    classifier = corpus.train_mix_classifier(docs, data_dir)
    return sample_mixture(
        docs.select(DOCUMENT_COLUMNS), classifier, corpus.TRAINING_MIX
    )


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode each text, treating null as empty, and check that its token IDs decode back to it."""
    encoded = encode_and_verify(docs, corpus.load_bpe_tokenizer())
    n_tokens = size("token_ids").cast("bigint").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", "round_trips"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("jaccard_join", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("domain_mixing", mix_domains),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, staging: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Outputs are stored under ``staging``, by default a new folder in the shared directory. A rerun
    with the same staging path, input files and training mix skips completed stages.

    Columns not in ``DOCUMENT_COLUMNS`` are dropped from the input. Empty input gives empty output.
    """
    docs = corpus.read_corpus_table(spark, sf_dir, "documents")
    signature = input_signature(docs, corpus.read_corpus_table(spark, sf_dir, "labels"))
    runner = StageRunner(
        spark,
        resolve_output_location(spark, staging),
        f"{signature}, {corpus.TRAINING_MIX}",
    )
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            docs = runner.stage(name, partial(stage, spark, docs, sf_dir))
    return docs
