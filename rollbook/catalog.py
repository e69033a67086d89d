"""Discovery of built-in jobs and reports by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from rollbook import models, plans, streaming

JobFunction = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, JobFunction]:
    """Return the public functions in the job packages whose required parameters are exactly `(spark, data_dir)`."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and _get_required_parameters(function) == [
                    "spark",
                    "data_dir",
                ]:
                    jobs[name] = function
    return jobs


def _get_required_parameters(function: Callable) -> list[str]:
    parameters = inspect.signature(function).parameters
    return [
        name
        for name, parameter in parameters.items()
        if parameter.default is parameter.empty
    ]
