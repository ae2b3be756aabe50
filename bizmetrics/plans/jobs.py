"""Look up a job by its name across the job modules."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

JOB_MODULES = (
    "bizmetrics.plans.finance",
    "bizmetrics.plans.users",
    "bizmetrics.plans.economics",
    "bizmetrics.plans.reports",
    "bizmetrics.plans.quality",
    "bizmetrics.plans.landing",
    "bizmetrics.plans.streams",
)

Job = Callable[[SparkSession, str], DataFrame]


def find_job(name: str) -> Job:
    """The job function called ``name`` in one of the job modules."""
    for module_name in JOB_MODULES:
        try:
            module = import_module(module_name)
        except ModuleNotFoundError:
            continue
        fn = getattr(module, name, None)
        if callable(fn) and getattr(fn, "__module__", None) == module_name:
            return fn
    raise KeyError(name)
