"""Removal of table folders that newer ones have replaced.

A replaced folder may still be open in a running query, so it goes only after a
grace period.  Only folders that this process wrote are ever removed; what earlier
runs left behind is for the storage's own retention rules.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import SparkSession

#: Seconds for which a replaced folder stays readable.
GRACE_SECONDS = 7 * 24 * 3600.0


@dataclass
class Version:
    """A folder, or a pattern of folders, written by this process; times are in seconds since 1970."""

    path: str
    written_at: float
    superseded_at: float | None = None


_versions: dict[str, Version] = {}


def written(path: str, at: float | None = None) -> None:
    """Note that this process is writing the folder or folders, which did not exist before."""
    _versions[path] = Version(path, time.time() if at is None else at)


def superseded(path: str, at: float | None = None) -> None:
    """Note that no table uses the folder any more.  Folders of other processes are passed over."""
    if (version := _versions.get(path)) and version.superseded_at is None:
        version.superseded_at = time.time() if at is None else at


def remove_expired(spark: SparkSession, grace_seconds: float = GRACE_SECONDS, now: float | None = None) -> list[str]:
    """Delete folders replaced more than `grace_seconds` ago; returns their paths."""
    now = time.time() if now is None else now
    expired = [v for v in _versions.values() if v.superseded_at is not None and now - v.superseded_at > grace_seconds]
    for version in expired:
        place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(version.path)
        files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        for found in files.globStatus(place) or []:
            files.delete(found.getPath(), True)
        del _versions[version.path]
    return [v.path for v in expired]
