"""Registry of the jobs that run on a directory of the standard tables, keyed by name."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_JOB_REGISTRY: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function that takes `(spark, data_dir)` in the job catalog."""
    _JOB_REGISTRY[function.__name__] = function
    return function


def get_registered_jobs() -> dict[str, Job]:
    for package in map(
        importlib.import_module, ("latewatch.plans", "latewatch.streaming")
    ):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOB_REGISTRY.items()))
