"""List landed files and open them on executors using the session's storage settings."""

from __future__ import annotations

import json
import sys
from collections.abc import Mapping
from typing import BinaryIO
from urllib.parse import unquote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from askmart.storage.files import Folder

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Tasks can stream files of any size from these schemes. Others use Spark's reader (2 GiB limit).
_STREAMED_SCHEMES = ("file", "hdfs", "s3a")
# Maps Hadoop S3A config keys to PyArrow S3FileSystem options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}


class EmptyDelivery(ValueError):
    """Raised when a location has no files or contains a zero-byte file."""


class StorageFailure(RuntimeError):
    """Raised on an I/O error while reading a file. Does not imply that the file is corrupt."""


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """List files recursively, ignoring names that start with ``.`` or ``_``."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )
    input_uris = files.inputFiles()
    if not input_uris:
        raise EmptyDelivery(f"there are no files at {location}")
    # Zero-byte files appear in inputFiles() but produce no rows.
    if files.count() != len(input_uris):
        non_empty_paths = {
            row.path.replace(":///", ":/")
            for row in files.select("path").toLocalIterator()
        }
        empty_paths = sorted(
            {unquote(uri).replace(":///", ":/") for uri in input_uris} - non_empty_paths
        )
        raise EmptyDelivery(f"{empty_paths[0]} is empty")
    return files


def can_stream(spark: SparkSession, location: str) -> bool:
    """Return whether ``open_file`` supports the location's URI scheme."""
    return (
        Folder(spark, location).absolute_location().partition(":")[0]
        in _STREAMED_SCHEMES
    )


def storage_settings(spark: SparkSession) -> dict[str, str]:
    """Return the session's HDFS and S3A settings for use by ``open_file``."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    to_json = (
        spark._jvm.com.fasterxml.jackson.databind.ObjectMapper().writeValueAsString
    )
    return {
        prefix + key: value
        for prefix in ("dfs.", "fs.s3a.")
        for key, value in json.loads(
            to_json(hadoop_conf.getPropsWithPrefix(prefix))
        ).items()
    }


def open_file(path: str, settings: Mapping[str, str]) -> BinaryIO:
    """Open a seekable binary file that raises ``StorageFailure`` on read errors."""
    scheme, _, remainder = path.partition(":")
    if scheme == "file":
        return _StorageErrorWrapper(path, open(remainder, "rb"))
    authority, _, name = remainder.removeprefix("//").partition("/")
    if scheme == "hdfs":
        file_system = fs.HadoopFileSystem(
            f"hdfs://{authority}", 0, extra_conf=dict(settings)
        )
        return _StorageErrorWrapper(path, file_system.open_input_file(f"/{name}"))
    options = {
        option: settings[prefix + key]
        for prefix in ("fs.s3a.", f"fs.s3a.bucket.{authority}.")
        for key, option in _S3_OPTIONS.items()
        if settings.get(prefix + key)
    }
    return _StorageErrorWrapper(
        path, fs.S3FileSystem(**options).open_input_file(f"{authority}/{name}")
    )


class _StorageErrorWrapper:
    """Distinguishes I/O errors from the ``OSError``s that decoders raise for corrupt data."""

    def __init__(self, path: str, file: BinaryIO):
        self._path, self._file = path, file

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(size if size >= 0 else None)
        except OSError as error:
            raise StorageFailure(f"reading {self._path} failed: {error}") from error

    def __getattr__(self, name: str):
        return getattr(self._file, name)
