"""Directory operations on any file system that Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/") or "/"
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def require_absent(self) -> None:
        """Fail fast if the path already exists, to avoid overwriting it."""
        if self.exists():
            raise FileExistsError(f"output already exists: {self.path}")

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def create_empty_file(self) -> None:
        self._files.create(self._path, False).close()

    def size(self) -> int:
        """Return the total size in bytes of this file or directory tree, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def rename(self, target: HadoopPath) -> None:
        target.require_absent()
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def delete_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
