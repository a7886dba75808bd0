"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from askmart.session import is_local
from askmart.storage.files import TemporaryFolder

_application_scratch: dict[str, TemporaryFolder] = {}
_block_scratch: ContextVar[TemporaryFolder | None] = ContextVar(
    "block_scratch", default=None
)


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="askmart-"))
    return sc.getCheckpointDir()


def resolve_output_location(spark: SparkSession, location: str | None) -> str:
    """Return the given output location, defaulting to a unique path under the shared root."""
    return (
        location.rstrip("/")
        if location
        else f"{get_shared_root(spark)}/askmart-{uuid.uuid4().hex}"
    )


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in this context on exit. Streams need this per micro-batch."""
    folder = TemporaryFolder(spark, get_shared_root(spark))
    token = _block_scratch.set(folder)
    try:
        yield
    finally:
        _block_scratch.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate a DataFrame once by writing it to a scratch table, and return that table.

    This truncates the lineage, survives executor loss, and gives the optimizer an accurate size.
    Outside ``short_lived_scratch``, scratch tables are kept until the application exits.
    """
    spark = df.sparkSession
    location = _scratch_folder(spark).child(uuid.uuid4().hex)
    df.write.parquet(location)
    return spark.read.schema(df.schema).parquet(location)


def materialize_with_metrics(df: DataFrame, *aggregates: Column) -> tuple:
    """Return the materialized DataFrame followed by aggregate values computed in the same pass."""
    observation = Observation()
    exprs = {
        f"measure_{index}": aggregate for index, aggregate in enumerate(aggregates)
    }
    materialized_df = materialize(
        df.observe(observation, *[exprs[name].alias(name) for name in exprs])
    )
    metrics = observation.get
    return materialized_df, *[metrics[name] for name in exprs]


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count all rows, or those matching ``condition``, in one pass."""
    return materialize_with_metrics(
        df, count("*") if condition is None else count_if(condition)
    )


def _scratch_folder(spark: SparkSession) -> TemporaryFolder:
    if folder := _block_scratch.get():
        return folder
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_scratch:
        _application_scratch[app_id] = TemporaryFolder(spark, get_shared_root(spark))
    return _application_scratch[app_id]
