"""Data quality checks, profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askmart.model import star
from askmart.operators.rows import union_all
from askmart.plans.ingest import check_hashed_csv_copy
from askmart.quality import audits, profiles, reconciliation
from askmart.quality.checks import (
    ROW_COUNT_REPORT_SCHEMA,
    UNIQUENESS_REPORT_SCHEMA,
    check_unique,
    require_checks_passed,
)
from askmart.schemas import (
    DATASETS,
    DIM_DATE,
    DIM_TAG,
    FACT_QUESTION,
    FACT_QUESTION_TAG,
    EXTERNAL_STAR_TABLES,
    QUESTION,
    STAR_TABLES,
)
from askmart.session import map_concurrently, create_small_dataframe, run_concurrently
from askmart.sources.delivery import from_archives
from askmart.sources.tables import (
    current_extract,
    previous_extract,
    read_table,
    read_tables,
)
from askmart.storage.lake import Lake
from askmart.storage.workspace import materialize, resolve_output_location


def check_row_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fail if row counts differ between a zipped input and its stored, fingerprinted copy."""
    output_path = resolve_output_location(spark, output_dir)
    archives = read_tables(spark, data_dir, "question_archives", "tag_archives")
    deliveries = map(from_archives, archives, DATASETS)
    checks = map_concurrently(
        lambda delivery: check_hashed_csv_copy(delivery, output_path), deliveries
    )
    return create_small_dataframe(
        spark,
        [(*c, c.passed) for c in require_checks_passed(checks)],
        ROW_COUNT_REPORT_SCHEMA,
    )


def check_unique_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail on duplicate dimension values, and also report uniqueness of input candidate keys."""
    questions_df, tags_df = current_extract(spark, data_dir)
    feed_df = read_table(spark, data_dir, "question_feed")
    checks = run_concurrently(
        lambda: check_unique(DIM_DATE, star.dim_date(questions_df), "date"),
        lambda: check_unique(DIM_TAG, star.dim_tag(tags_df), "tag"),
        lambda: check_unique("questions", questions_df, "id"),
        lambda: check_unique("question_tags", tags_df, "id", "tag"),
        lambda: check_unique("question_feed", feed_df, "change_id"),
    )
    require_checks_passed(
        check for check in checks if check.table_name in (DIM_DATE, DIM_TAG)
    )
    return create_small_dataframe(
        spark, [(*check, check.passed) for check in checks], UNIQUENESS_REPORT_SCHEMA
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Count star schema rows whose foreign keys reference a missing date, tag or question.

    Reads from ``lake`` if given, otherwise from the externally published tables in ``data_dir``.
    """
    return reconciliation.count_dangling_references(
        _read_stored_star(spark, data_dir, lake)
    )


def reconcile_published_star(
    spark: SparkSession, data_dir: str, lake: str | None = None
) -> DataFrame:
    """Reconcile the values in each stored star schema table against the current extract.

    Reads from ``lake`` if given, otherwise from the externally published tables in ``data_dir``.
    """
    stored_star = _read_stored_star(spark, data_dir, lake)
    return reconciliation.reconcile_star(stored_star, *current_extract(spark, data_dir))


def profile_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every numeric column in both inputs and the star schema, with exact quartiles."""
    inputs = _inputs(spark, data_dir)
    tables = star.build_star(*inputs.values()).tables()
    # Exact quartiles need two scans, so materialize to avoid repeating the tag lookup.
    tables[FACT_QUESTION_TAG] = materialize(tables[FACT_QUESTION_TAG].drop("hash_key"))
    equivalent_columns = {
        ("questions", name): (FACT_QUESTION, name) for name in QUESTION.columns
    }
    equivalent_columns["question_tags", "id"] = (FACT_QUESTION_TAG, "question_id")
    return profiles.numeric_profile(inputs | tables, equivalent_columns)


def profile_raw_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of the raw zipped extracts before loading."""
    archives = read_tables(spark, data_dir, "question_archives", "tag_archives")
    return profiles.delivery_profile(*map(from_archives, archives, DATASETS))


def profile_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the questions' numeric profile with integer counts and six-decimal statistics."""
    profile_df = profiles.numeric_profile(
        {"questions": read_table(spark, data_dir, "questions")}
    )
    return profiles.format_profile(profile_df).drop("table_name")


def approx_profile_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the inputs with approximate quartiles to avoid a sort."""
    return profiles.approximate_profile(_inputs(spark, data_dir))


def column_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, cardinality and skew in all input columns, including timestamps and text."""
    return profiles.completeness_profile(_inputs(spark, data_dir))


def extract_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the numeric columns of two extracts to detect distribution drift."""
    return profiles.distribution_drift(
        *read_tables(spark, data_dir, "questions_prev", "questions")
    )


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned tag rows and questions with no tag rows."""
    tables = read_tables(
        spark, data_dir, "questions", "question_tags", "questions_prev"
    )
    return audits.find_referential_violations(*tables)


def question_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List questions that violate consistency or validity rules."""
    return audits.find_rule_violations(*current_extract(spark, data_dir))


def fingerprint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit row fingerprints across two extracts for stability and hash collisions."""
    audit_args = zip(
        DATASETS, previous_extract(spark, data_dir), current_extract(spark, data_dir)
    )
    return union_all(
        map_concurrently(lambda args: audits.audit_fingerprints(*args), audit_args)
    )


def tag_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a canonical spelling for tags that differ only in case, padding or Unicode form."""
    return audits.find_spelling_variants(read_table(spark, data_dir, "question_tags"))


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, late and out-of-order events in the question feed per day."""
    return audits.audit_feed_deliveries(read_table(spark, data_dir, "question_feed"))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days with unusually high or low question volume, including days with no questions."""
    return audits.detect_volume_anomalies(read_table(spark, data_dir, "questions"))


def _inputs(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: read_table(spark, data_dir, name)
        for name in ("questions", "question_tags")
    }


def _read_stored_star(
    spark: SparkSession, data_dir: str, lake: str | None
) -> star.Star:
    if lake is None:
        return star.Star.read(
            lambda table: read_table(spark, data_dir, EXTERNAL_STAR_TABLES[table])
        )
    return star.Star.read(Lake(spark, lake).read_all(STAR_TABLES).get)
