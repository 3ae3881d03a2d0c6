"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class FileSystem:
    """The Hadoop file system for ``location``, using the session's settings and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def glob(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern."""
        matches = self._files.globStatus(self._path(pattern)) or []
        return [match.getPath().toString() for match in matches]

    def qualified(self, path: str) -> str:
        """Return the fully qualified path."""
        return self._files.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file and its parent directories; fail if the file exists."""
        self._files.create(self._path(path), False).close()

    def remove(self, path: str) -> None:
        self._files.delete(self._path(path), True)
