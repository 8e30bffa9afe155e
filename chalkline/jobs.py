"""Registry of the jobs available from the CLI."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_JOBS: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir)`` as a job and return it unchanged."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package_name in ("chalkline.plans", "chalkline.streaming"):
        package = importlib.import_module(package_name)
        for module in pkgutil.walk_packages(package.__path__, f"{package_name}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda entry: entry[1].__module__))
