"""File utilities for any Hadoop-compatible file system accessible to the Spark session."""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A Hadoop file system path. Intended for marker and config files, not bulk data."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)

    def __str__(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def require_absent(self) -> None:
        """Raise if the path exists, so a job can fail fast before computing its output."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def next_number(self) -> int:
        """Return the highest numeric file name in this folder plus one, or 0 if there is none."""
        return (
            max((int(name) for name in self.names() if name.isdigit()), default=-1) + 1
        )

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write ``text`` to this file in place, overwriting any existing content."""
        self._write(self._path, text)

    def write_json(self, value: Any) -> None:
        self.write_text(_json_text(value))

    def publish_json(self, value: Any) -> None:
        """Create this file atomically so it can serve as a commit marker."""
        self.require_absent()
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        self._write(temp_path, _json_text(value))
        if not self._fs.rename(temp_path, self._path):
            raise FileExistsError(f"another writer created {self} first")

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self} to {target}")

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def _write(self, path: Any, text: str) -> None:
        stream = self._fs.create(path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def _json_text(value: Any) -> str:
    return json.dumps(value, indent=1) + "\n"
