"""Directory listings and small text file I/O on any file system that Spark can access."""

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so that it resolves the same way everywhere."""
        return self._system.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the number of path components from the file system root to ``path``."""
        return self._system.makeQualified(self._path(path)).depth()

    def remove_on_exit(self, directory: str) -> None:
        """Mark a directory that this application just created for deletion on exit."""
        self._system.deleteOnExit(self._path(directory))

    def remove_scratch(self, directory: str) -> None:
        """Delete a directory immediately, but only if it is marked for deletion on exit."""
        if self._system.cancelDeleteOnExit(self._path(directory)):
            self._system.delete(self._path(directory), True)

    def rename(self, source: str, target: str) -> None:
        """Move a completed file to its final path. Fails if the target already exists."""
        self._system.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(f"{target} was written by another job")
