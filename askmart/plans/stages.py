"""Checkpoint a job's completed stages so that they can be skipped on restart."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64
from pyspark.sql.types import StructType

from askmart.storage.files import Journal

log = logging.getLogger(__name__)


def input_signature(*sources: DataFrame) -> str:
    """Return a digest of the paths, sizes and modification times of the sources' input files.

    A source that isn't backed by files has no stable identity, so it yields a random signature.
    """
    file_lists = [source.inputFiles() for source in sources]
    if not all(file_lists):
        return uuid.uuid4().hex
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
        for uris in file_lists
        for uri in uris
    ]
    files_df = sources[0].sparkSession.read.format("binaryFile").load(escaped_paths)
    return str(
        files_df.agg(bit_xor(xxhash64("path", "length", "modificationTime"))).first()[0]
    )


class StageRunner:
    """Run a single job attempt, checkpointing its stages under ``location``.

    ``inputs`` is the signature of the job's inputs. Stages built with a different signature are not
    reused, so successive deliveries can share the same location.
    """

    def __init__(self, spark: SparkSession, location: str, inputs: str):
        self._spark = spark
        self._location = location
        self._inputs = inputs
        attempt_record = {
            "inputs": inputs,
            "application": spark.sparkContext.applicationId,
        }
        self.attempt = self._journal("attempts").append(attempt_record)

    def stage(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Read a stage's output, building it first if there is no checkpoint for these inputs."""
        stage_path = f"{self._location}/{name}"
        record = self._finished(name)
        if record is None:
            log.info("attempt %d builds %s", self.attempt, name)
            journal = self._journal(name)
            journal.append({"attempt": self.attempt, "finished_for": None})
            df = build()
            df.write.parquet(stage_path, mode="overwrite")
            schema = df.schema.jsonValue()
            record = {
                "attempt": self.attempt,
                "finished_for": self._inputs,
                "schema": schema,
            }
            journal.append(record)
        return self._spark.read.schema(StructType.fromJson(record["schema"])).parquet(
            stage_path
        )

    def figure(self, name: str, compute: Callable[[], int]) -> int:
        """Return a metric for the current inputs, computing it only if not already recorded."""
        record = self._finished(name)
        if record is None:
            record = {
                "attempt": self.attempt,
                "finished_for": self._inputs,
                "figure": compute(),
            }
            self._journal(name).append(record)
        return record["figure"]

    def built_in_attempt(self, name: str) -> int | None:
        """Return the attempt number that completed the stage for the current inputs, or None."""
        record = self._finished(name)
        return record["attempt"] if record else None

    def _finished(self, name: str) -> dict | None:
        record = self._journal(name).latest()
        return record if record and record["finished_for"] == self._inputs else None

    def _journal(self, name: str) -> Journal:
        return Journal(self._spark, f"{self._location}/_record/{name}")
