"""Atomic writes using versioned directories and commit markers.

Spark's overwrite mode deletes the old files before the new ones are committed, so a failure in
between loses the output. Instead, every write goes to a new numbered directory and is committed by
a marker file written last. Nothing is ever deleted and no atomic rename is needed, so this also
works on object stores. Each output is assumed to have one writer at a time.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from chalkline.sources import storage

VERSION_PREFIX = "table_version="
_COMMIT_MARKER = "_COMPLETE"
_VERSION_DIGITS = 9


@contextmanager
def new_version(spark: SparkSession, path: str, suffix: str = "") -> Iterator[str]:
    """Yield a new version directory under ``path`` and commit it if the block succeeds."""
    version = _get_last_started_version(spark, path) + 1
    folder = f"{path}/{VERSION_PREFIX}{version:0{_VERSION_DIGITS}d}{suffix}"
    yield folder
    storage.write_json(spark, f"{folder}/{_COMMIT_MARKER}", {"version": version})


def list_committed_versions(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the committed versions, oldest first."""
    markers = storage.glob_paths(spark, path, f"{VERSION_PREFIX}*/{_COMMIT_MARKER}")
    return [marker.partition("/")[0] for marker in markers]


def build_future_version_globs(
    spark: SparkSession, path: str, suffix: str
) -> list[str]:
    """Build glob patterns matching versions with this suffix that have not been started yet."""
    last_version = f"{_get_last_started_version(spark, path):0{_VERSION_DIGITS}d}"
    prefixes = (
        f"{last_version[:i]}[{int(digit) + 1}-9]"
        for i, digit in enumerate(last_version)
        if digit < "9"
    )
    return [f"{VERSION_PREFIX}{prefix}*{suffix}" for prefix in prefixes]


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the directory of the latest committed version."""
    versions = list_committed_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"Nothing has been completely written to {path}.")
    return f"{path}/{versions[-1]}"


def _get_last_started_version(spark: SparkSession, path: str) -> int:
    versions = storage.glob_paths(spark, path, f"{VERSION_PREFIX}*")
    return (
        int(versions[-1].removeprefix(VERSION_PREFIX)[:_VERSION_DIGITS])
        if versions
        else 0
    )
