"""SparkSession setup and helpers for concurrency, checkpointing and caching."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from io import BytesIO
from pathlib import Path
from threading import Lock
from typing import TypeVar
from weakref import WeakSet
from zipfile import ZipFile

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from chalkline.sources import storage

T = TypeVar("T")

_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # The JVM does not JIT-compile larger methods, which codegen easily produces for wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for each column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Inputs are small in local mode, so use small file splits and keep per-task overhead low.
_LOCAL_SETTINGS = {
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.buffer.pageSize": "4m",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.ui.showConsoleProgress": "false",
}

_ship_lock = Lock()
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a SparkSession, in local mode if ``local_cores`` is set or else on the submitted master.

    Jobs also run on any other session; these settings only affect performance.
    """
    conf = dict(_SETTINGS)
    if local_cores:
        conf |= _LOCAL_SETTINGS | {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
        }
    conf |= settings or {}
    return SparkSession.builder.appName("chalkline").config(map=conf).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so Python tasks can import it without installation."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it was already submitted as an archive.
        if sc in _contexts_with_package or not package_dir.is_dir():
            return
        with ZipFile(buffer := BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{storage.resolve_output_folder(spark, None)}/{package_dir.name}.zip"
        storage.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(storage.qualify_path(spark, path))
        _contexts_with_package.add(sc)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently so that short stages do not leave the cluster idle.

    Results are returned in input order. Each step inherits the caller's job group.
    """
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def checkpoint_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint several DataFrames to shared storage concurrently."""
    steps = (partial(storage.checkpoint, df) for df in dfs)
    return run_concurrently(dfs[0].sparkSession, *steps)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
