"""Small files and versioned folders on any Hadoop-compatible file system.

Published data is never overwritten in place. Each write goes to the next version subfolder
(``v000001``, ``v000002``, ...), and readers use the latest version that has a ``_SUCCESS``
marker. A partially failed write therefore leaves the previous version intact.
"""

import re
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"
VERSION_GLOB = "v[0-9]*"


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


@dataclass(frozen=True)
class Location:
    """A file or folder URI, resolved as Spark does. ``location / name`` returns a child path."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent folder."""
        return Location(self.spark, self.uri.rstrip("/").rpartition("/")[0])

    def in_hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute(self) -> "Location":
        """Return the fully qualified location, with its scheme and absolute path."""
        fs, path = self.in_hadoop()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether the file or folder exists."""
        fs, path = self.in_hadoop()
        return fs.exists(path)

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        fs, path = self.in_hadoop()
        return fs.getFileStatus(path).getModificationTime() / 1000

    def _matches(self, pattern: str):
        fs, path = (Location(self.spark, escape_glob(self.uri)) / pattern).in_hadoop()
        return fs.globStatus(path) or ()

    def glob(self, pattern: str) -> list["Location"]:
        """Return the locations under this folder that match the pattern, sorted by path."""
        uris = sorted(status.getPath().toString() for status in self._matches(pattern))
        return [Location(self.spark, uri) for uri in uris]

    def last_match(self, pattern: str) -> "Location | None":
        """Return the last ``glob`` match, if any, without fetching the others from the JVM."""
        statuses = self._matches(pattern)
        return (
            Location(self.spark, statuses[-1].getPath().toString())
            if statuses
            else None
        )

    def move_to(self, target: "Location") -> None:
        """Move a file with a single rename. Raise FileExistsError if the target exists."""
        fs, path = self.in_hadoop()
        if target.exists() or not fs.rename(path, target.in_hadoop()[1]):
            raise FileExistsError(target.uri)

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        fs, path = self.in_hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, replace: bool = True) -> None:
        """Write a small UTF-8 file. Raise FileExistsError if it exists and ``replace`` is False."""
        self.write_bytes(text.encode(), replace)

    def write_bytes(self, content: bytes, replace: bool = True) -> None:
        """Write a small file. Raise FileExistsError if it exists and ``replace`` is False."""
        fs, path = self.in_hadoop()
        try:
            stream = fs.create(path, replace)
        except Py4JJavaError as error:
            if not replace and self.exists():
                raise FileExistsError(self.uri) from error
            raise
        try:
            stream.write(content)
        finally:
            stream.close()

    def latest_version(self) -> "Location | None":
        """Return the latest version in this folder that has a ``_SUCCESS`` marker, if any."""
        marker = self.last_match(f"{VERSION_GLOB}/{SUCCESS_MARKER}")
        return marker and marker.parent

    def next_version(self) -> "Location":
        """Return the location of the next version, skipping any left by failed writes."""
        last_version = self.last_match(VERSION_GLOB)
        return self / f"v{int(last_version.name[1:]) + 1 if last_version else 1:06d}"
