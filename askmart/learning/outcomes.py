"""Models that predict question closure and answer counts.

Tags are target encoded. A tag's *effect* is the mean deviation of its training labels from the
global mean, shrunk towards zero for rare tags. Effects are joined from a lookup table, so the
fitted model has a small, fixed number of coefficients regardless of tag cardinality.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    lit,
    log1p,
    sin,
    unix_seconds,
    weekday,
    when,
    zeroifnull,
)

from askmart.functions.dates import SECONDS_PER_DAY, utc_date
from askmart.model.tagging import join_question_tags
from askmart.operators.joins import join_dimension
from askmart.storage.workspace import materialize

HOLDOUT_MODULUS = 5
# Smoothing strength: a tag with this many training questions has its effect shrunk by half.
PRIOR_QUESTIONS = 15
_REGULARISATION = 1e-3


def held_out() -> Column:
    """Return whether a question is in the holdout set, based on its id."""
    return col("id") % HOLDOUT_MODULUS == 0


def closure_probabilities(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Predict each question's closure probability from features available at posting time."""
    base_df = questions.select(
        "id", "creation_date", isnotnull("closed_date").alias("closed")
    )
    label = when(~held_out(), col("closed").cast("double"))
    features_df, label_mean = _with_tag_effects(
        base_df.withColumn("label", label), tag_rows
    )
    p_closed = lit(label_mean)
    if 0 < label_mean < 1:
        estimator = LogisticRegression(regParam=_REGULARISATION, tol=1e-5)
        p_closed = 1 / (
            1
            + exp(
                -_fit_linear_predictor(estimator, features_df, _posting_time_features())
            )
        )
    return features_df.select(
        "id", held_out().alias("held_out"), "closed", p_closed.alias("p_closed")
    )


def answer_estimates(questions: DataFrame, tag_rows: DataFrame) -> DataFrame:
    """Predict each question's answer count, including where the actual count is unknown."""
    answer_count = col("answer_count")
    score = col("score").cast("double")
    split = when(answer_count.isNull() | (answer_count < 0), "unknown").when(
        held_out(), "test"
    )
    label = when(split.isNull(), answer_count.cast("double"))
    features_df, label_mean = _with_tag_effects(
        questions.withColumn("label", label), tag_rows
    )
    prediction = lit(0.0)
    if label_mean > 0:
        outcome_features = [
            isnotnull("closed_date"),
            isnotnull("deletion_date"),
            log1p(greatest(score, lit(0))),
            log1p(greatest(-score, lit(0))),
        ]
        estimator = LinearRegression(regParam=_REGULARISATION, solver="normal")
        prediction = greatest(
            _fit_linear_predictor(
                estimator, features_df, _posting_time_features() + outcome_features
            ),
            prediction,
        )
    data_split = split.otherwise("train").alias("data_split")
    return features_df.select(
        "id", data_split, answer_count, prediction.alias("predicted_answers")
    )


def _posting_time_features() -> list[Column]:
    """Return a cyclical time-of-day encoding, a weekend flag and a linear trend in years."""
    epoch_days = unix_seconds("creation_date") / SECONDS_PER_DAY
    is_weekend = weekday(utc_date("creation_date")) >= 5
    return [
        sin(epoch_days * math.tau),
        cos(epoch_days * math.tau),
        is_weekend,
        epoch_days / 365,
    ]


def _with_tag_effects(
    questions: DataFrame, tag_rows: DataFrame
) -> tuple[DataFrame, float]:
    """Return the questions with their summed tag effects, and the mean non-null ``label``.

    ``training_effect`` uses leave-one-out encoding to prevent target leakage. Including a
    question's own label would make the model overfit to tags seen only once.
    """
    label_mean = questions.agg(avg("label")).first()[0] or 0.0
    residual = (col("label") - label_mean).alias("excess")
    question_tags = materialize(
        join_question_tags(questions.select("id", residual), tag_rows)
    )
    tag_stats = question_tags.groupBy("tag").agg(
        F.sum("excess").alias("total"), count("excess").alias("n")
    )
    residual_sum = zeroifnull("total")
    smoothed_count = col("n") + PRIOR_QUESTIONS
    leave_one_out_effect = (residual_sum - zeroifnull("excess")) / (
        smoothed_count - isnotnull("excess").cast("int")
    )
    effects = (
        join_dimension(question_tags, materialize(tag_stats), "tag")
        .groupBy("id")
        .agg(
            count("*").alias("n_tags"),
            F.sum(residual_sum / smoothed_count).alias("effect"),
            F.sum(leave_one_out_effect).alias("training_effect"),
        )
    )
    return materialize(questions.join(effects, "id", "left")), label_mean


def _fit_linear_predictor(
    estimator: LogisticRegression | LinearRegression,
    df: DataFrame,
    question_features: list[Column],
) -> Column:
    """Fit on the labelled rows and return the linear predictor as a column expression."""

    def build_features(effect_column: str) -> list[Column]:
        tag_features = [
            col(effect_column),
            col(effect_column) / col("n_tags"),
            col("n_tags"),
        ]
        features = [
            *map(zeroifnull, tag_features),
            isnull("n_tags"),
            *question_features,
        ]
        return [feature.cast("double") for feature in features]

    feature_vector = array_to_vector(array(*build_features("training_effect"))).alias(
        "features"
    )
    model = estimator.fit(df.where(isnotnull("label")).select("label", feature_vector))
    terms = zip(build_features("effect"), model.coefficients.toArray().tolist())
    return sum((feature * weight for feature, weight in terms), lit(model.intercept))
