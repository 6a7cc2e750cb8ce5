"""A commit log that makes multiple Parquet writes visible atomically.

Data is always written to a new folder and becomes visible only once a commit record references it. An interrupted
job therefore exposes no partial output, readers are isolated from writes, and nothing has to be deleted.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

Record = dict[str, Any]


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the same table first."""


class CommitLog:
    """A log of JSON commit records, numbered from 1, on any file system that Spark can write to.

    Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = f"{folder}/_commits"
        self._files = _get_file_system(spark, folder)

    def __len__(self) -> int:
        # Commit numbers are contiguous, so use exponential search to avoid listing a large log.
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound), True, key=lambda number: not self._has(number)
        )

    def read(self, number: int) -> Record:
        """Read the commit record with the given number."""
        stream = self._files.open(self._path(f"{number}.json"))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def latest(self) -> Record | None:
        """Return the latest record, including its ``number``, or None if the log is empty."""
        count = len(self)
        return self.read(count) if count else None

    def append(self, record: Record, number: int | None = None) -> None:
        """Append a record. If it depends on the previous one, pass its expected ``number`` to detect conflicts."""
        number = number or len(self) + 1
        temp_path = self._path(f"draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(json.dumps({**record, "number": number}).encode())
        finally:
            stream.close()
        if self._has(number) or not self._files.rename(
            temp_path, self._path(f"{number}.json")
        ):
            raise ConcurrentWriteError(
                f"commit {number} in {self._folder} is already taken"
            )

    def _has(self, number: int) -> bool:
        return self._files.exists(self._path(f"{number}.json"))

    def _path(self, name: str) -> Any:
        return to_hadoop_path(self._spark, f"{self._folder}/{name}")


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    return _get_file_system(spark, path).exists(to_hadoop_path(spark, path))


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a folder."""
    return _get_file_system(spark, path).isFile(to_hadoop_path(spark, path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    return (
        _get_file_system(spark, path)
        .makeQualified(to_hadoop_path(spark, path))
        .toString()
    )


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted subfolder names that don't start with ``_``, or an empty list if ``folder`` doesn't exist."""
    fs = _get_file_system(spark, folder)
    path = to_hadoop_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    names = (entry.getPath().getName() for entry in entries if entry.isDirectory())
    return sorted(name for name in names if not name.startswith("_"))


def read_committed(spark: SparkSession, schema: Record, *paths: str) -> DataFrame:
    """Read Parquet folders using the schema from their commit record, avoiding a schema inference job."""
    struct_type = StructType.fromJson(schema)
    if not paths:
        return (
            spark.range(0)
            .select(F.lit(None).cast(struct_type).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return spark.read.schema(struct_type).parquet(*paths)


def to_hadoop_path(spark: SparkSession, path: str) -> Any:
    """Convert a path string to a Hadoop ``Path``."""
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str) -> Any:
    return to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
