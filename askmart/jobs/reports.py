"""Reports on activity, tags and owners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askmart.model import star
from askmart.reports import owners, questions, star_reports, tags
from askmart.schemas import QUESTION
from askmart.sources.tables import current_extract, read_table
from askmart.storage.parquet_files import replace_parquet
from askmart.storage.workspace import resolve_output_location


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions and answers per month, from the question fact and the date dimension."""
    return star_reports.monthly_activity(*_build_fact_and_date_dim(spark, data_dir))


def questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions per tag, from the bridge table, the question fact and the tag dimension."""
    return star_reports.questions_per_tag(
        star.build_star(*current_extract(spark, data_dir))
    )


def sql_over_star_views(
    spark: SparkSession, data_dir: str, statement: str = star_reports.TAGGING_BY_WEEKDAY
) -> DataFrame:
    """Run SQL on the star schema views. Defaults to tagging by year, weekday and status."""
    return star_reports.run_sql(
        star.build_star(*current_extract(spark, data_dir)), statement
    )


def activity_by_date_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count questions by the month in which they were created, closed and deleted."""
    return star_reports.activity_by_date_role(
        *_build_fact_and_date_dim(spark, data_dir)
    )


def tagged_questions_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalise to one row per question with an array of tags, for dashboards and exports."""
    return questions.with_tag_lists(*current_extract(spark, data_dir))


def lifecycle_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each question's creation, closure and deletion times into an ordered event log."""
    return questions.event_log(read_table(spark, data_dir, "questions"))


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up questions by month, quarter, year and overall, per status and across statuses."""
    return questions.calendar_rollup(read_table(spark, data_dir, "questions"))


def open_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the questions that are open at the end of each day."""
    return questions.open_backlog(read_table(spark, data_dir, "questions"))


def closure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative closure rate by question age for each yearly cohort."""
    return questions.closure_curves(read_table(spark, data_dir, "questions"))


def tag_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's monthly volume, share of all questions and growth."""
    return tags.monthly_trend(*current_extract(spark, data_dir))


def top_tags_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each year's top ten tags by question count, including their prior-year rank."""
    return tags.top_per_year(*current_extract(spark, data_dir))


def tag_outcome_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise closure, deletion, answer and score metrics per tag."""
    return tags.outcome_scorecard(*current_extract(spark, data_dir))


def allocated_tag_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate each question across its tags so that per-tag metrics sum to the overall totals."""
    return tags.allocated_totals(*current_extract(spark, data_dir))


def top_questions_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each tag's five highest-scoring questions, excluding deleted ones."""
    return tags.top_questions(*current_extract(spark, data_dir))


def time_to_close_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact time-to-close percentiles per tag."""
    return tags.time_to_close(*current_extract(spark, data_dir))


def approx_owners_per_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct owners per tag."""
    return tags.approximate_owners(*current_extract(spark, data_dir))


def owner_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an owner dimension with each owner's activity, question outcomes and top tag."""
    return owners.activity_summary(*current_extract(spark, data_dir))


def owner_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly owner retention, with cohorts based on the month of the first question."""
    return owners.cohort_retention(read_table(spark, data_dir, "questions"))


def reposted_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely reposts: the same owner and the same set of tags within a day."""
    return owners.find_reposts(*current_extract(spark, data_dir))


def approx_owner_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily owner sketches and merge them to estimate distinct owners over longer periods."""
    sketches = owners.daily_owner_sketches(read_table(spark, data_dir, "questions"))
    stored_sketches = replace_parquet(
        sketches, f"{resolve_output_location(spark, output_dir)}/dailyOwners"
    )
    return owners.roll_up_owner_sketches(stored_sketches)


def _build_fact_and_date_dim(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    hashed_questions = star.fingerprinted(
        read_table(spark, data_dir, "questions"), QUESTION
    )
    return star.fact_question(hashed_questions), star.dim_date(hashed_questions)
