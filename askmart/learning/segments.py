"""Owner segmentation by question volume and outcomes."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
)

from askmart.reports.owners import filter_known_owners
from askmart.session import map_concurrently
from askmart.storage.workspace import materialize, materialize_and_count


def cluster_owners(
    questions: DataFrame, k: int = 5, restarts: int = 5, max_steps: int = 500
) -> DataFrame:
    """Return each owner's metrics and k-means ``segment``, using the lowest-cost restart.

    The features are the log question count and three outcome rates, all standardised. Many owners
    have identical feature vectors, so the vectors are deduplicated and weighted by owner count.
    Each restart runs to convergence. Raises ``RuntimeError`` if any restart reaches ``max_steps``
    iterations.
    """
    outcomes = {
        "closed_share": isnotnull("closed_date"),
        "upvoted_share": col("score") > 0,
        "answered_share": col("answer_count") > 0,
    }
    shares = [
        (count_if(condition) / count("*")).alias(name)
        for name, condition in outcomes.items()
    ]
    owners = materialize(
        filter_known_owners(questions)
        .groupBy("owner_user_id")
        .agg(count("*").alias("n_questions"), *shares)
    )
    features = [log("n_questions"), *map(col, outcomes)]
    feature_stats = owners.agg(
        *[struct(avg(feature), stddev_pop(feature)) for feature in features]
    ).first()
    scaled_features = array(
        *[
            (feature - mean) / std if std else lit(0.0)
            for feature, (mean, std) in zip(features, feature_stats)
        ]
    )
    points, n_points = materialize_and_count(
        owners.groupBy(scaled_features.alias("point")).count()
    )
    if n_points < 2:
        return owners.withColumn("segment", lit(0))

    points = points.withColumn("features", array_to_vector(col("point")))
    kmeans_params = {
        "k": min(k, n_points),
        "weightCol": "count",
        "predictionCol": "segment",
        "maxIter": max_steps,
        # With few points, k-means|| initialisation can find fewer than k centres and then fail.
        "initMode": "random",
    }
    models = map_concurrently(
        lambda seed: KMeans(seed=seed, **kmeans_params).fit(points), range(restarts)
    )
    if any(model.summary.numIter >= max_steps for model in models):
        raise RuntimeError(f"the segments did not settle within {max_steps} steps")
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(
        owners.withColumn("features", array_to_vector(scaled_features))
    ).drop("features")
