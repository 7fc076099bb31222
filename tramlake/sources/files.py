"""Directory operations using the Hadoop FileSystem API, so that they work wherever Spark can write."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

from tramlake.session import make_scratch_path


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the cluster's default file system if the path has no scheme."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def entries(self) -> list[str]:
        """List file and subdirectory names non-recursively. Return an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def file_times(self) -> dict[str, int]:
        """Map the full path of each top-level part file to its modification time in epoch milliseconds."""
        statuses = self._files.globStatus(self._path.suffix("/part-*")) or []
        return {
            status.getPath().toString(): status.getModificationTime()
            for status in statuses
        }

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file unless it already exists."""
        path = self._path.suffix(f"/{name}")
        if not self._files.exists(path):
            with closing(self._files.create(path, False)) as file:
                file.write(text.encode())

    def move_to(self, target: "Folder") -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self._path} to {target._path}")

    def remove(self) -> bool:
        return self._files.delete(self._path, True)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    path = make_scratch_path(spark, label)
    folder = Folder(spark, path)
    folder.create()
    try:
        yield path
    finally:
        folder.remove()
