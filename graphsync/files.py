"""Small files on shared storage, through Hadoop's file system layer."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def literal_glob(name: str) -> str:
    """Glob pattern that matches ``name`` and nothing else."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", name)


class SharedFolder:
    """Small files and existence checks on whatever file system Spark writes to."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def names(self, path: str) -> list[str]:
        return [s.getPath().getName() for s in self._fs.listStatus(self._path(path))] if self.exists(path) else []

    def read(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write(self, path: str, text: str) -> None:
        """Write a new file that other readers see whole or not at all."""
        partial = self._path(f"{path}.{uuid.uuid4().hex}.tmp")
        stream = self._fs.create(partial, True)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()
        if not self._fs.rename(partial, self._path(path)):
            raise OSError(f"could not write {path}")
