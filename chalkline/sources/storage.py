"""Hadoop file system utilities and access to the cluster's shared working directory."""

import json
import re
import tempfile
import uuid
from contextlib import closing
from typing import Any
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the durable directory shared by all executors, and use it for checkpoints.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="chalkline-")
    if urlparse(folder).path not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique run path under the shared directory."""
    return (
        out_dir.rstrip("/")
        if out_dir
        else f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, preserving its partitions."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small JSON document, such as a model's parameters."""
    write_bytes(spark, path, json.dumps(document, indent=1).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document written by :func:`write_json`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
