"""Job registry: all ``(spark, data_dir)`` functions in ``plans`` and ``streaming``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tillroll import plans, streaming

Job = Callable[[SparkSession, str], DataFrame]


@cache
def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: job for module in modules for name, job in discover_jobs(module).items()
    }


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return a module's jobs keyed by name."""
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_job_description(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
