"""Basic file operations backed by the Spark session's Hadoop FileSystem API."""

import copy
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        raw_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._hadoop_path = self._fs.makeQualified(raw_path)

    def __truediv__(self, name: str) -> "Location":
        return self._other(self._hadoop_path.suffix(f"/{name}"))

    @property
    def path(self) -> str:
        return self._hadoop_path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """List this directory's non-hidden entries, or return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def draft(self) -> "Location":
        """Return a unique, hidden sibling path to write to before calling ``publish``."""
        return self._other(self._hadoop_path.getParent()) / f".draft-{uuid.uuid4().hex}"

    def publish(self, source: "Location") -> None:
        """Rename a fully written ``source`` to this path, which must not already exist."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        if not self._fs.rename(source._hadoop_path, self._hadoop_path):
            raise OSError(f"Could not rename {source.path} to {self.path}")

    def create_text(self, text: str) -> None:
        """Create a small text file atomically."""
        temp_file = self.draft()
        stream = self._fs.create(temp_file._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_file)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)

    def _other(self, hadoop_path: JavaObject) -> "Location":
        """Return a location that reuses this file system handle, avoiding another lookup."""
        location = copy.copy(self)
        location._hadoop_path = hadoop_path
        return location
