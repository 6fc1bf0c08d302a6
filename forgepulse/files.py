"""File utilities built on the Hadoop FileSystem API, so they work on any path Spark can access."""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def build_glob_pattern(folder: str, names: Sequence[str] | None) -> str:
    """Return a glob for the named entries in a folder, or the folder if ``names`` is None."""
    return folder if names is None else f"{folder}/{{{','.join(names) or '_none'}}}"


class FileSystemClient:
    """A Hadoop file system client that uses a Spark session's configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(folder)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def empty_files(self, folder: str) -> list[str]:
        """Return the names of a folder's zero-byte files, which Spark skips when reading."""
        fs, hadoop_path = self._resolve(folder)
        empty_entries = (
            entry for entry in fs.listStatus(hadoop_path) if not entry.getLen()
        )
        return [entry.getPath().getName() for entry in empty_entries if entry.isFile()]

    def partition_values(self, folder: str) -> list[str]:
        """Return the partition values from a folder's ``column=value`` entries."""
        return [name.partition("=")[2] for name in self.names_in(folder) if "=" in name]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def stamp(self, path: str) -> list[int]:
        """Return the total bytes and latest modification time of the files at or under ``path``."""
        fs, hadoop_path = self._resolve(path)
        stack = [fs.getFileStatus(hadoop_path)]
        size = 0
        mtime = 0
        while stack:
            status = stack.pop()
            if status.isDirectory():
                stack += fs.listStatus(status.getPath())
            else:
                size = size + status.getLen()
                mtime = max(mtime, status.getModificationTime())
        return [size, mtime]

    def make_folder(self, folder: str) -> None:
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a fully written file or folder to its final path, failing if that path exists."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        if not fs.rename(self._new_path(temp_path), hadoop_path):
            raise OSError(f"could not rename {temp_path} to {path}")

    def read_json(self, path: str) -> Any:
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        """Create a JSON file atomically, so that readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        self.publish(temp_path, path)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder under ``parent`` and delete it on exit.

        The leading underscore hides it from Spark jobs that read ``parent`` concurrently.
        """
        folder = f"{parent}/_temporary-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(folder)
        fs.mkdirs(hadoop_path)
        try:
            yield folder
        finally:
            fs.delete(hadoop_path, True)
