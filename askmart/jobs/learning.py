"""Machine learning jobs for prediction, forecasting, recommendation and segmentation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from askmart.learning import forecast, outcomes, recommend, segments
from askmart.sources.tables import current_extract, read_table


def predict_question_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each question's closure probability from its tags and posting time."""
    return outcomes.closure_probabilities(*current_extract(spark, data_dir))


def predict_answer_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the answer count for every question, including those with a missing count."""
    return outcomes.answer_estimates(*current_extract(spark, data_dir))


def forecast_tag_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast question volume per tag for the latest three months from the preceding months."""
    return forecast.tag_volume_forecast(*current_extract(spark, data_dir))


def recommend_tags_to_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unused tags to each owner, holding out 20% of questions for testing."""
    questions_df, tags_df = current_extract(spark, data_dir)
    return recommend.recommend_tags(questions_df.where(~outcomes.held_out()), tags_df)


def segment_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster owners into five segments by question volume and outcomes."""
    return segments.cluster_owners(read_table(spark, data_dir, "questions"))
