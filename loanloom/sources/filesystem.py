"""Small-file I/O and listings on any Hadoop-compatible file system (HDFS, S3, local, etc.).

Used only for metadata: commit markers, listings and header lines.
"""

import hashlib
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot create the folder {self.path}")

    def make_temporary_folder(self, prefix: str) -> "TemporaryFolder":
        """Create a subfolder that is deleted when the application exits."""
        return TemporaryFolder(self, prefix)

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob, or an empty list if this folder is missing."""
        return sorted(match.getName() for match in (self / pattern)._matches())

    def first_line(self, keep_line_ending: bool = False) -> str | None:
        """Return the first non-blank line, decompressing if needed, or None if there is none."""
        jvm = self.spark._jvm
        codec_factory = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._conf
        )
        stream = self._fs.open(self._path)
        if codec := codec_factory.getCodec(self._path):
            stream = codec.createInputStream(stream)
        with closing(jvm.java.util.Scanner(stream, "UTF-8")) as scanner:
            lines = iter(
                lambda: scanner.findWithinHorizon(r"[^\r\n]+(?:\r\n?|\n)?", 0), None
            )
            line = next(filter(str.strip, lines), None)
        return line if keep_line_ending or line is None else line.rstrip("\r\n")

    def total_bytes(self) -> int:
        """Return the size of this file, or the total size of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def write_line(self, line: str) -> None:
        """Create or overwrite this file with a line of text."""
        self.write_bytes(line.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create or overwrite this file."""
        with closing(self._fs.create(self._path, True)) as stream:
            stream.write(content)

    def rename(self, target: "Location") -> None:
        """Move to ``target``, which must not exist yet."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot rename {self.path} to {target.path}")

    def fingerprint(self) -> str:
        """Hash each file's path, size and modification time, recursively, for change detection."""
        file_stats = []
        pending_paths = self._matches()
        while pending_paths:
            for status in self._fs.listStatus(pending_paths.pop()):
                path = status.getPath()
                if status.isDirectory():
                    pending_paths.append(path)
                else:
                    file_stats.append(
                        (str(path), status.getLen(), status.getModificationTime())
                    )
        return digest(sorted(file_stats))

    def _matches(self) -> list[JavaObject]:
        return [status.getPath() for status in self._fs.globStatus(self._path) or ()]


class TemporaryFolder(Location):
    """A uniquely named folder owned by this application, and thus the only kind it deletes."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        )
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder without waiting for the application to exit."""
        self._fs.delete(self._path, True)


def digest(*values: object) -> str:
    """Return a short, deterministic, path-safe hash of plain Python values."""
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]
