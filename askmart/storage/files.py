"""Manage small metadata files on any Hadoop file system. Table data uses Spark's writers."""

from __future__ import annotations

import json
import uuid
from urllib.parse import unquote

from pyspark.sql import SparkSession


class Folder:
    """A directory on a file system shared by the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(self.location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_location(self) -> str:
        """Return the fully qualified path. Catalogs resolve relative paths from their own root."""
        return self._fs.makeQualified(self._path).toString()

    def is_at(self, location: str) -> bool:
        """Return whether a fully qualified path, plain or URL-encoded, refers to this directory."""
        qualified_path = self._fs.makeQualified(self._path)
        return any(
            qualified_path.equals(self._path_of(path))
            for path in (location, unquote(location))
        )

    def child(self, name: str) -> str:
        """Return the path of ``name`` inside this directory."""
        return f"{self.location}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._fs.exists(self._path_of(self.child(name)))

    def make(self) -> None:
        """Create the directory if it doesn't exist."""
        self._fs.mkdirs(self._path)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subdirectory within this directory. The target must not exist."""
        source, target = (
            self._path_of(self.child(child_name)) for child_name in (name, new_name)
        )
        self._fs.mkdirs(target.getParent())
        if self.has(new_name) or not self._fs.rename(source, target):
            raise OSError(
                f"{self.child(name)} could not be moved to {self.child(new_name)}"
            )

    def read_json(self, name: str) -> dict | None:
        """Parse a JSON file, or return None if it doesn't exist."""
        if not self.has(name):
            return None
        stream = self._fs.open(self._path_of(self.child(name)))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically. The file must not already exist."""
        temp_path = self._path_of(self.child(f".draft-{uuid.uuid4().hex}"))
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(
            temp_path, self._path_of(self.child(name))
        ):
            raise FileExistsError(f"{self.child(name)} was written by another run")


class TemporaryFolder(Folder):
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/askmart-scratch-{uuid.uuid4().hex}")
        self.make()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the temporary directory and its contents."""
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


class Journal:
    """An append-only log of JSON records in one directory, with sequence numbers starting at 1."""

    def __init__(self, spark: SparkSession, location: str):
        self._folder = Folder(spark, location)

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Binary search avoids a file listing."""
        low, high = 0, 1
        while self._folder.has(self._name(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.has(self._name(mid)):
                low = mid
            else:
                high = mid
        return low

    def read(self, sequence_number: int) -> dict | None:
        """Return the record with the given sequence number, or None if it doesn't exist."""
        return self._folder.read_json(self._name(sequence_number))

    def latest(self) -> dict | None:
        """Return the latest record, or None if the journal is empty."""
        return self.read(self.last_number())

    def write(self, sequence_number: int, record: dict) -> None:
        """Write a record, failing if another writer has already used the sequence number."""
        self._folder.create_json(self._name(sequence_number), record)

    def append(self, record: dict) -> int:
        """Append a record and return its sequence number."""
        sequence_number = self.last_number() + 1
        self.write(sequence_number, record)
        return sequence_number

    @staticmethod
    def _name(sequence_number: int) -> str:
        return f"{sequence_number:010d}.json"
