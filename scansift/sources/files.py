"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _system(self, path: str):
        return self._path(path).getFileSystem(self._configuration)

    def exists(self, path: str) -> bool:
        return self._system(path).exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system(path).isFile(self._path(path))

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system(folder).getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system(folder).listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system(source).rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}.")

    def read_text(self, path: str) -> str:
        stream = self._system(path).open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system(temp_path).create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_path, path)
