"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which does not depend on a machine's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        entries = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._path_type(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, target_path):
            raise FileExistsError(target_path.toString())


class ScratchFolder(Folder):
    """A temporary directory with a unique random name. It is not shared, so its creator can safely delete it."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
