"""Small job state files, accessed through Spark's configured Hadoop file system."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date
from typing import Any

from pyspark.sql import SparkSession


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file rather than a directory."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(path)
    return _file_system(spark, hadoop_path).isFile(hadoop_path)


def count_glob_matches(spark: SparkSession, pattern: str) -> int:
    """Count the files and directories that match a glob pattern."""
    hadoop_path = _get_hadoop_fs_class(spark, "Path")(pattern)
    return len(_file_system(spark, hadoop_path).globStatus(hadoop_path) or ())


class Record:
    """A JSON value that is updated atomically, even on storage without an atomic rename.

    Revisions alternate between two files. An interrupted write can only corrupt the newer one,
    in which case reads fall back to the previous revision.
    """

    def __init__(self, spark: SparkSession, path_prefix: str) -> None:
        self._files = [
            _get_hadoop_fs_class(spark, "Path")(f"{path_prefix}.{slot}.json")
            for slot in (0, 1)
        ]
        self._file_system = _file_system(spark, self._files[0])

    def read(self) -> Any:
        """Return the last successfully written value, or None if there is none."""
        return self._newest()["value"]

    def write(self, value: Any) -> None:
        """Write ``value`` as a new revision."""
        revision = self._newest()["revision"] + 1
        text = json.dumps({"revision": revision, "value": value}, indent=2, default=str)
        stream = self._file_system.create(self._files[revision % 2], True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _newest(self) -> dict[str, Any]:
        valid_records = filter(None, map(self._load, self._files))
        return max(
            valid_records,
            key=lambda r: r["revision"],
            default={"revision": -1, "value": None},
        )

    def _load(self, hadoop_path: Any) -> dict[str, Any] | None:
        if not self._file_system.exists(hadoop_path):
            return None
        stream = self._file_system.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        finally:
            stream.close()


class Bookmark:
    """A checkpoint of a job's first unprocessed date. It only moves forward."""

    def __init__(self, record: Record) -> None:
        self._record = record
        self.day = date.fromisoformat(record.read() or date.min.isoformat())

    def advance(self, day: date) -> None:
        """Mark all dates before ``day`` as processed."""
        if day > self.day:
            self._record.write(day)
            self.day = day


class PersistentDateSet:
    """A set of dates persisted across job runs."""

    def __init__(self, record: Record) -> None:
        self._record = record
        self.days = frozenset(map(date.fromisoformat, record.read() or ()))

    def add(self, days: Iterable[date]) -> None:
        """Add ``days`` to the set and persist any change."""
        self._keep(self.days.union(days))

    def discard(self, days: Iterable[date]) -> None:
        """Remove ``days`` from the set and persist any change."""
        self._keep(self.days.difference(days))

    def _keep(self, days: frozenset[date]) -> None:
        if days != self.days:
            self._record.write(sorted(days))
            self.days = days


def _get_hadoop_fs_class(spark: SparkSession, class_name: str) -> Any:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")


def _file_system(spark: SparkSession, hadoop_path: Any) -> Any:
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_system = hadoop_path.getFileSystem(hadoop_conf)
    uri = file_system.getUri()
    if uri.getScheme() == "file":
        # LocalFileSystem stores checksums in a sidecar file, which a crash could leave out of sync.
        file_system = _get_hadoop_fs_class(spark, "RawLocalFileSystem")()
        file_system.initialize(uri, hadoop_conf)
    return file_system
