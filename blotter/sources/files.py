"""File listing and small text file I/O through Spark's Hadoop FileSystem."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A directory on local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_type(location)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri: str = self._files.makeQualified(root).toString()

    def glob(self, pattern: str, older_than: float | None = None) -> list[str]:
        """Return sorted relative paths matching `pattern`. `older_than` is an mtime cutoff in Unix seconds."""
        statuses = (
            self._files.globStatus(
                self._path_type(f"{escape_glob(self.uri)}/{pattern}")
            )
            or ()
        )
        if older_than is not None:
            statuses = [
                status
                for status in statuses
                if status.getModificationTime() <= 1000 * older_than
            ]
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def is_file(self) -> bool:
        """Return whether the location is a file."""
        return self._files.isFile(self._path_type(self.uri))

    def has(self, name: str) -> bool:
        """Return whether the file or subdirectory `name` exists in this directory."""
        return self._files.exists(self._path_type(f"{self.uri}/{name}"))

    def remove(self) -> None:
        """Delete the directory recursively. Only use this on directories created by the current run."""
        self._files.delete(self._path_type(self.uri), True)

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path_type(f"{self.uri}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise `FileExistsError` if it already exists."""
        temp_path = self._path_type(f"{self.uri}/.draft-{uuid.uuid4().hex}")
        target_path = self._path_type(f"{self.uri}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(f"{self.uri}/{name}")
