"""Small-file operations using the Hadoop FileSystem API, so paths resolve as they do in Spark."""

from __future__ import annotations

import json
import math
import re
import uuid
from typing import Any

from pyspark.sql import SparkSession


def to_json(document: Any, indent: int | None = None) -> str:
    """Serialize to standard JSON. NaN and infinities become null; dates and decimals become strings."""
    return json.dumps(
        _replace_non_finite(document), ensure_ascii=False, indent=indent, default=str
    )


def json_round_trip(document: Any) -> Any:
    """Serialize and deserialize a document so it can be compared with a stored one."""
    return json.loads(to_json(document))


def _replace_non_finite(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _replace_non_finite(member) for key, member in value.items()}
    if isinstance(value, (list, tuple)):
        return [_replace_non_finite(element) for element in value]
    return None if isinstance(value, float) and not math.isfinite(value) else value


def file_name_for(identifier: str) -> str:
    """Escape an ID as a non-hidden file name, preventing path traversal and collisions between IDs."""
    return re.sub(
        r"\A[._]|[^A-Za-z0-9._-]", lambda match: f"~{ord(match.group()):x}~", identifier
    )


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


class FileSystemClient:
    """File system client that uses a Spark session's Hadoop configuration."""

    def __init__(self, spark: SparkSession):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsc.hadoopConfiguration()

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, with its scheme and no relative segments."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it does not exist."""
        fs, hadoop_path = self._locate(folder)
        entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
        return sorted(
            name
            for entry in entries
            if not is_hidden(name := entry.getPath().getName())
        )

    def any_data_file(self, path: str) -> str | None:
        """Return `path` if it is a file, otherwise any file under it that Spark would read, or None."""
        fs, hadoop_path = self._locate(path)
        if not fs.isDirectory(hadoop_path):
            return path if fs.exists(hadoop_path) else None
        entries = fs.listStatusIterator(hadoop_path)
        while entries.hasNext():
            entry = entries.next().getPath()
            if not is_hidden(entry.getName()) and (
                data_file := self.any_data_file(entry.toString())
            ):
                return data_file
        return None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def read_bytes(self, path: str, limit: int | None = None) -> bytes:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        return json.loads(self.read_bytes(path))

    def write_text(self, path: str, text: str) -> None:
        """Atomically write a new UTF-8 file, creating parent folders as needed."""
        staging_path = (
            f"{self.absolute(path).rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        fs, hadoop_path = self._locate(staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(staging_path, path)

    def write_json(self, path: str, document: Any) -> None:
        self.write_text(path, to_json(document, indent=2) + "\n")

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, creating parent folders as needed. The target must not exist."""
        fs, destination = self._locate(target)
        if fs.exists(destination):
            raise FileExistsError(target)
        fs.mkdirs(destination.getParent())
        if not fs.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")


class StagedOutput:
    """A unique hidden staging path next to `destination` for uncommitted output."""

    def __init__(self, fs_client: FileSystemClient, destination: str):
        self._files, self._is_published = fs_client, False
        self.destination = fs_client.absolute(destination)
        self.path = f"{self.destination.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"

    def publish(self) -> None:
        self._files.move(self.path, self.destination)
        self._is_published = True

    def discard(self) -> None:
        """Delete the staged output."""
        self._delete(self.path)

    def retract(self, subfolder: str = "") -> None:
        """Delete the output published by this instance, or one of its subfolders."""
        if not self._is_published:
            raise ValueError(f"{self.destination} was not published by this draft")
        self._delete(f"{self.destination}/{subfolder}")

    def _delete(self, path: str) -> None:
        """Delete a path recursively. This is the only place the library deletes files."""
        fs, hadoop_path = self._files._locate(path)
        fs.delete(hadoop_path, True)
