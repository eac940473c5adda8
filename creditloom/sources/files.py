"""File utilities for any file system the Spark session can access (HDFS, S3, local, ...)."""

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from creditloom.sources.inputs import MissingTableError


class Folder:
    """A directory accessed through the Hadoop FileSystem API, as in Spark's own readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._as_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._as_path(self.path))

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._as_path(self.path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of ``names(pattern)``, if any, without fetching the others."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._as_path(f"{self.path}/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically write a small UTF-8 file. The file must not already exist."""
        temp_name = f"_{uuid.uuid4().hex}.tmp"
        stream = self._fs.create(self._as_path(f"{self.path}/{temp_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, destination: str) -> None:
        """Rename an entry within the file system, failing if the destination exists."""
        target = self._as_path(destination)
        if self._fs.exists(target):
            raise FileExistsError(destination)
        if not self._fs.rename(self._as_path(f"{self.path}/{name}"), target):
            raise OSError(f"could not move {self.path}/{name} to {destination}")

    def _matches(self, pattern: str):
        escaped_path = re.sub(r"([*?\[\]{}\\])", r"\\\1", self.path)
        return self._fs.globStatus(self._as_path(f"{escaped_path}/{pattern}")) or []


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hex digest of the metadata of all files at or under ``path``.

    The digest changes when a file is added, removed or rewritten.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(path)
        )
    except AnalysisException as error:
        raise MissingTableError(f"cannot list the files at {path}") from error
    (digest,) = files.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{(digest or 0) % 2**64:016x}"
