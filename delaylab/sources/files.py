"""Small-file I/O on the storage that Spark reads: local disk, HDFS or object stores."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def pattern(self) -> str:
        """The escaped path for Spark readers, which interpret paths as glob patterns."""
        return escape_glob(str(self))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def holds(self, name_glob: str) -> int:
        """Count the entries in this directory that match ``name_glob``."""
        pattern = self.spark._jvm.org.apache.hadoop.fs.Path(
            f"{self.pattern}/{name_glob}"
        )
        return len(self._system.globStatus(pattern) or ())

    def data_files(self) -> tuple[int, int]:
        """Return the number of Spark part files and the directory's total size in bytes."""
        return (
            self.holds("part-*"),
            self._system.getContentSummary(self._path).getLength(),
        )

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_json(self) -> Any:
        return json.loads(self.read_text())

    def write_bytes(self, content: bytes) -> None:
        """Create the file atomically. An existing file is never overwritten."""
        temp_file = Location(
            self.spark, f"{self._path.getParent()}/_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self} has been written already")

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_json(self, value: Any, indent: int | None = 2) -> None:
        self.write_text(json.dumps(value, indent=indent, ensure_ascii=False) + "\n")

    def write_table(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Write ``df`` as Parquet to a new directory at this path and read it back."""
        df.write.parquet(str(self), compression=compression)
        return self.spark.read.schema(df.schema).parquet(self.pattern)


class ManagedFolder(Location):
    """A randomly named directory created by this run. The library deletes no other directories."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)


def escape_glob(path: str) -> str:
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def resolve_task_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve ``str(Location)`` with PyArrow for Python tasks, which cannot use the Hadoop API."""
    scheme, authority, path = re.fullmatch(r"([^:/]+):(?://([^/]*))?(.*)", uri).groups()
    scheme = {"s3a": "s3"}.get(scheme, scheme)
    return FileSystem.from_uri(f"{scheme}://{authority or ''}{quote(path)}")
