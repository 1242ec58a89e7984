"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def path_of(uri: str) -> str:
    """Convert a file URI reported by Spark to a path that Spark's readers accept."""
    return unquote(uri).replace(":///", ":/", 1)


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(map(path_of, df.inputFiles()))


class Location:
    """A file or directory path, such as ``/data/payroll``, ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def stamps(self) -> list[tuple[str, int, int]]:
        """Return the name, size and modification time of this file or of each directory entry."""
        stats = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(
            (f.getPath().getName(), f.getLen(), f.getModificationTime()) for f in stats
        )

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        self.create_with_bytes(text.encode())

    def create_with_bytes(self, content: bytes) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.uri)
