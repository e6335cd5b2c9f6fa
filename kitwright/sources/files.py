"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from urllib.parse import unquote

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession


class HadoopPath:
    """A path on any file system accessible to the session, such as HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = path.rstrip("/")
        self._path = self._hadoop("Path")(self._text)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether the path, which may be a glob pattern, matches anything."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self) -> str | None:
        """Return the lexicographically last name matching the glob pattern, or None if nothing matches."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def children(self) -> list[str]:
        """Return the entry names in this folder, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._files.makeQualified(self._path).depth()

    def hidden_paths(self) -> list[str]:
        """Return the qualified paths of glob matches and direct children whose names start with ``_`` or ``.``."""
        matches = self._files.globStatus(
            (self / "../[_.]*")._path, self._hadoop("GlobFilter")(self.name)
        )
        children = self._files.globStatus((self / "[_.]*")._path)
        listings = [
            self._hadoop("FileUtil").stat2Paths(statuses)
            for statuses in (matches, children)
            if statuses
        ]
        return [
            path
            for paths in listings
            for path in _jvm_array_to_strings(self._spark, paths)
        ]

    def read_end(self, num_bytes: int) -> bytes:
        """Read the last ``num_bytes`` bytes of a file, or the whole file if it is shorter."""
        size = self._files.getFileStatus(self._path).getLen()
        stream = self._files.open(self._path)
        try:
            stream.seek(max(size - num_bytes, 0))
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_whole(self, content: str | bytes) -> None:
        """Create a small file atomically by renaming a temporary file. Fails if the target exists."""
        temp_file = HadoopPath(self._spark, f"{self._text}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_file._path, self._path
        ):
            raise FileExistsError(self._text)

    def _hadoop(self, name: str) -> JavaClass:
        return getattr(self._spark._jvm, f"org.apache.hadoop.fs.{name}")


def input_files(df: DataFrame) -> list[str]:
    """Return the DataFrame's input files as URL-decoded ``scheme://authority/path`` strings."""
    return [
        unquote(uri)
        for uri in _jvm_array_to_strings(df.sparkSession, df._jdf.inputFiles())
    ]


def _jvm_array_to_strings(spark: SparkSession, array: JavaObject) -> list[str]:
    """Convert a JVM array to strings in bulk, avoiding a Py4J round trip per element."""
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(array).mkString("\0")
    return joined.split("\0") if joined else []
