"""Tag embeddings that give similar vectors to tags with similar co-occurrence patterns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    col,
    desc,
    expr,
    lit,
    zip_with,
)

from askmart.network.couse import CoUse, tag_node_id
from askmart.network.diffusion import TagGraph
from askmart.storage.workspace import materialize


def tag_embeddings(
    co_use: CoUse,
    dimensions: int = 32,
    smoothing: float = 30.0,
    tolerance: float = 0.02,
    max_steps: int = 100,
) -> DataFrame:
    """Compute each tag's ``embedding``: a unit vector, or a zero vector for an isolated tag.

    This is a regularised spectral embedding, computed by randomised subspace iteration.
    Deterministic pseudo-random vectors are multiplied by the normalised co-occurrence matrix until
    they span its leading eigenvectors, and each tag's row is projected onto that subspace.
    ``smoothing`` is added to all degrees so that tiny components don't each take up a dimension.

    Iteration stops when the relative gain in captured variance is at most ``tolerance``. Raises
    ``RuntimeError`` if it does not converge within ``max_steps``.
    """
    zero_vector = array_repeat(lit(0.0), dimensions)
    graph = TagGraph(co_use)
    if not graph.n_nodes:
        return co_use.tags.withColumn("embedding", zero_vector)

    vector_columns = [f"x{i}" for i in range(dimensions)]
    random_init = [
        f"xxhash64(node, '{name}') / pow(2, 63) AS {name}" for name in vector_columns
    ]
    scale = f"pow(max(strength) + {smoothing}D, -0.5)"
    products = [
        expr(f"sum(weight * {name}) * {scale} AS {name}") for name in vector_columns
    ]
    state = graph.loops.selectExpr("node", *random_init)
    captured_variance = 0.0
    with graph.sending(state) as send:
        for step in range(max_steps):
            messages_by_node = send(state).groupBy("node")
            projected = materialize(
                messages_by_node.agg(expr(f"{scale} AS scale"), *products)
            )
            eigenvalues, eigenvectors = np.linalg.eigh(
                _gram_matrix(projected, vector_columns)
            )
            # The initial random vectors are not orthonormal, so ignore the first step's variance.
            previous_variance, captured_variance = captured_variance, (
                eigenvalues.sum() if step else 0.0
            )
            if (
                step
                and captured_variance - previous_variance
                <= tolerance * captured_variance
            ):
                break
            # The Gram matrix is rank-deficient when the graph has fewer tags than dimensions.
            nonzero = eigenvalues > 1e-12 * eigenvalues.max()
            whitening = (
                eigenvectors[:, nonzero]
                * eigenvalues[nonzero] ** -0.5
                @ eigenvectors[:, nonzero].T
            )
            state = _scaled_product(projected, vector_columns, whitening)
        else:
            raise RuntimeError(
                f"the embeddings did not settle within {max_steps} steps"
            )

    norm_expr = (
        f"sqrt({' + '.join(f'{name} * {name}' for name in vector_columns)}) AS length"
    )
    vectors = projected.selectExpr(
        "node", f"array({', '.join(vector_columns)}) AS vector", norm_expr
    )
    unit_vector = expr("transform(vector, x -> x / length)")
    return (
        co_use.tags.withColumn("node", tag_node_id("tag"))
        .join(vectors.where("length > 0"), "node", "left")
        .select("tag", "n_ids", coalesce(unit_vector, zero_vector).alias("embedding"))
    )


def find_nearest_tags(embeddings: DataFrame, tag: str, k: int = 10) -> DataFrame:
    """Return the ``k`` tags with the highest cosine ``similarity`` to ``tag``, using a full scan."""
    query_row = embeddings.where(col("tag") == tag).first()
    if query_row is None:
        raise KeyError(f"no embedding for tag {tag!r}")
    products = zip_with("embedding", lit(query_row["embedding"]), lambda a, b: a * b)
    similarity = aggregate(products, lit(0.0), lambda acc, x: acc + x)
    candidates = embeddings.where(col("tag") != tag).select(
        "tag", similarity.alias("similarity")
    )
    return candidates.orderBy(desc("similarity"), "tag").limit(k)


def _gram_matrix(df: DataFrame, vector_columns: list[str]) -> np.ndarray:
    """Compute the pairwise inner products of ``vector_columns``."""

    def compute_partial_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.array([column.to_numpy() for column in batch.columns])
            cells = (columns @ columns.T).ravel()
            yield pa.record_batch({"cell": np.arange(len(cells)), "product": cells})

    partial_products = df.select(vector_columns).mapInArrow(
        compute_partial_products, "cell bigint, product double"
    )
    totals = sorted(partial_products.groupBy("cell").sum("product").collect())
    return np.array([total for _, total in totals]).reshape(len(vector_columns), -1)


def _scaled_product(
    df: DataFrame, vector_columns: list[str], matrix: np.ndarray
) -> DataFrame:
    """Multiply each node's vector by ``matrix`` and by the node's ``scale``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = matrix.T @ np.array(
                [batch[name].to_numpy() for name in vector_columns]
            )
            scaled = columns * batch["scale"].to_numpy()
            yield pa.record_batch([batch["node"], *scaled], ["node", *vector_columns])

    return df.mapInArrow(multiply, df.select("node", *vector_columns).schema)
