"""File operations using the Hadoop FileSystem API, which supports local, HDFS and object store paths."""

from __future__ import annotations

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*\.parquet|_SUCCESS|_temporary|\..*\.crc")


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if the folder doesn't exist."""
        if not self.exists(folder):
            return []
        # Joining the paths in the JVM saves three Py4J calls per entry.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path(folder))
        )
        joined_paths = self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named folder that is deleted when the application exits."""
        folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._fs.deleteOnExit(self._path(folder))
        return folder

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder. Raise ``OSError`` if the target exists or the rename fails."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Cannot rename {source} to {target}")

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid.uuid4().hex}"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_path, path)

    def write_json(self, path: str, content: Any) -> None:
        self.write_bytes(path, json.dumps(content).encode())

    def read_json(self, path: str) -> Any:
        stream = self._fs.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if the path contains anything other than Spark output files."""
    if unexpected_names := [
        name
        for name in FileSystem(spark, path).names_in(path)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]:
        raise FileExistsError(
            f"{path} isn't an earlier output: it holds {unexpected_names[0]}"
        )


def overwrite_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a previous Spark output with ``df``. Fail without writing if the path contains anything else."""
    check_safe_to_overwrite(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def count_sequential_files(exists: Callable[[int], bool]) -> int:
    """Count files numbered 0, 1, 2, ... with no gaps, using binary search to avoid a directory listing."""
    upper_bound = 1
    while exists(upper_bound - 1):
        upper_bound *= 2
    return bisect_left(
        range(upper_bound - 1),
        True,
        lo=upper_bound // 2,
        key=lambda index: not exists(index),
    )
