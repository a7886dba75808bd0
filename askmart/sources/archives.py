"""Readers for ZIP archives that contain one CSV file each.

Spark has no ZIP codec, so tasks decompress archives in Python. Each member is streamed in blocks
of complete lines, which are repartitioned across the cluster, then split and parsed in the JVM.
Even for a very large archive, only decompression is limited to a single task.
"""

from __future__ import annotations

import hashlib
import io
import sys
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import closing
from typing import BinaryIO

import pyarrow as pa
from pyspark import Accumulator, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode, split

from askmart.schemas import DATASETS, Dataset
from askmart.sources.csv_lines import select_valid_rows, parse_lines
from askmart.sources.landed_files import (
    StorageFailure,
    can_stream,
    list_files,
    open_file,
    storage_settings,
)

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ARCHIVE_ORDER = ("archive_path", "row_no")
BLOCK_BYTES = 1024 * 1024


class BadArchive(ValueError):
    """Raised when an archive can't be loaded. The message is the ``verdict`` error code."""


def list_zip_files(spark: SparkSession, location: str) -> DataFrame:
    """List archives for ``read_archives``. Every file is treated as a ZIP, regardless of name."""
    return _files_to_archives(list_files(spark, location), location)


def stream_zip_files(spark: SparkSession, location: str) -> DataFrame:
    """Return a streaming version of ``list_zip_files``. Files must be complete when they land."""
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    return _files_to_archives(
        reader.option("recursiveFileLookup", True).load(location), location
    )


def read_archives(
    archives: DataFrame,
    dataset: Dataset,
    row_limit: int | None = None,
    block_bytes: int = BLOCK_BYTES,
    tally: Accumulator | None = None,
) -> DataFrame:
    """Parse archives into typed rows with ``archive_path`` and a zero-based data line ``row_no``.

    ``archives`` is a batch or streaming DataFrame with ``archive_path`` and an optional ``payload``
    column; without that column, files are opened by path. An invalid archive or malformed line
    fails the job with an error that identifies it. ``row_limit`` limits the rows read per archive.
    The ``tally`` accumulator counts the data lines read.
    """
    blocks = _read_line_blocks(
        archives, dataset.header, row_limit, block_bytes, tally=tally
    )
    lines = (
        blocks.repartition("archive_path", "first_row_no")
        .select("archive_path", "first_row_no", posexplode(split("text", "\n")))
        .select(
            "archive_path",
            (col("first_row_no") + col("pos")).alias("row_no"),
            col("col").alias("line_text"),
        )
    )
    return select_valid_rows(parse_lines(lines, dataset), dataset, strict=True)


def count_data_lines(
    archives: DataFrame, dataset: Dataset, row_limit: int | None = None
) -> int:
    """Count the archives' data lines without running the CSV parser."""
    blocks = _read_line_blocks(
        archives, dataset.header, row_limit, BLOCK_BYTES, with_text=False
    )
    return blocks.agg(F.sum("n_lines")).first()[0] or 0


def judge_downloads(downloads: DataFrame) -> DataFrame:
    """Validate each payload, adding a ``verdict`` and, if ``ok``, ``n_rows`` and ``rows_digest``.

    The error codes are ``no_payload``, ``unreadable``, ``member_count`` and ``wrong_header``.
    The digest is computed over the data lines, so it doesn't depend on how they were compressed.
    """
    headers = {dataset.name: dataset.header for dataset in DATASETS}

    def validate_payload(
        dataset: str, payload: bytes | None
    ) -> tuple[str, int | None, str | None]:
        if not payload:
            return "no_payload", None, None
        n_rows, digest = 0, hashlib.sha256()
        try:
            for lines in _iter_data_line_blocks(
                io.BytesIO(payload), headers.get(dataset), BLOCK_BYTES
            ):
                n_rows += len(lines)
                digest.update("\n".join([*lines, ""]).encode())
        except BadArchive as error:
            return str(error), None, None
        return "ok", n_rows, digest.hexdigest()

    @arrow_udf("verdict string, n_rows bigint, rows_digest string")
    def validate_batch(datasets: pa.Array, payloads: pa.Array) -> pa.Array:
        results = [
            validate_payload(name.as_py(), payload.as_py())
            for name, payload in zip(datasets, payloads)
        ]
        fields = {
            "verdict": pa.string(),
            "n_rows": pa.int64(),
            "rows_digest": pa.string(),
        }
        return pa.array(results, pa.struct(fields.items()))

    validated = downloads.withColumn("_finding", validate_batch("dataset", "payload"))
    return validated.select(*downloads.columns, "_finding.*")


def _files_to_archives(files: DataFrame, location: str) -> DataFrame:
    """Convert a file listing to archive rows.

    Drops ``payload`` when tasks can stream the files directly, which avoids any file size limit.
    """
    archives = files.selectExpr("path AS archive_path", "content AS payload")
    return (
        archives.drop("payload")
        if can_stream(files.sparkSession, location)
        else archives
    )


def _read_line_blocks(
    archives: DataFrame,
    header: str,
    row_limit: int | None,
    block_bytes: int,
    with_text: bool = True,
    tally: Accumulator | None = None,
) -> DataFrame:
    """Decompress archives into one row per block of newline-delimited data lines."""
    settings = (
        {} if "payload" in archives.columns else storage_settings(archives.sparkSession)
    )

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, source in _open_archives(batches, settings):
            row_no = 0
            try:
                for lines in _iter_data_line_blocks(source, header, block_bytes):
                    if row_limit is not None:
                        lines = lines[: row_limit - row_no]
                        if not lines:
                            break
                    text = "\n".join(lines) if with_text else ""
                    yield pa.record_batch(
                        [[path], [row_no], [len(lines)], [text]],
                        ["archive_path", "first_row_no", "n_lines", "text"],
                    )
                    row_no += len(lines)
            except BadArchive as error:
                raise ValueError(f"bad archive {path}: {error}") from error
            if tally is not None:
                tally.add(row_no)

    input_columns = [
        name for name in ("archive_path", "payload") if name in archives.columns
    ]
    return archives.select(*input_columns).mapInArrow(
        decompress,
        "archive_path string, first_row_no bigint, n_lines bigint, text string",
    )


def _open_archives(
    batches: Iterator[pa.RecordBatch], settings: Mapping[str, str]
) -> Iterator[tuple[str, BinaryIO]]:
    """Yield the path and a seekable file object for each archive."""
    for batch in batches:
        for index, path in enumerate(batch["archive_path"].to_pylist()):
            if "payload" in batch.schema.names:
                source = io.BytesIO(batch["payload"][index].as_py())
            else:
                source = open_file(path, settings)
            with closing(source):
                yield path, source


def _iter_data_line_blocks(
    source: BinaryIO, header: str | None, block_bytes: int
) -> Iterator[list[str]]:
    """Yield blocks of lines from the archive member, skipping empty lines and headers."""
    starts_with_header = None
    for text in _iter_member_text(source, block_bytes):
        lines = text.replace("\r\n", "\n").split("\n")
        if starts_with_header is None:
            starts_with_header = lines[0] == header
        if starts_with_header and (
            data_lines := [line for line in lines if line and line != header]
        ):
            yield data_lines
    # Raise this last: corruption anywhere in the member is the more informative error.
    if not starts_with_header:
        raise BadArchive("wrong_header")


def _iter_member_text(source: BinaryIO, block_bytes: int) -> Iterator[str]:
    """Yield the text of the archive's only member in chunks that end on line boundaries."""
    try:
        with zipfile.ZipFile(source) as archive:
            members = archive.infolist()
            if len(members) == 1:
                with archive.open(members[0]) as member:
                    while block := member.read(block_bytes) + member.readline():
                        yield block.decode("utf-8")
    except (MemoryError, StorageFailure):
        raise
    # Corrupt data raises many unrelated exception types, depending on the codec.
    except Exception as error:
        raise BadArchive("unreadable") from error
    if len(members) != 1:
        raise BadArchive("member_count")
