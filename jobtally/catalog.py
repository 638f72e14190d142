"""Registry of dataset queries: every public function with the signature ``(spark, data_dir)``."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "streaming",
    "backoffice",
    "audits",
    "reports",
    "journeys",
    "sketches",
    "models",
)


def all_queries() -> dict[str, Query]:
    """Discover all queries and return them keyed by function name, in package order."""
    queries = {}
    for package_name in PACKAGES:
        package = import_module(f"jobtally.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for function_name, function in vars(
                import_module(module_info.name)
            ).items():
                if not function_name.startswith("_") and _is_query(function):
                    queries[function_name] = function
    return queries


def _is_query(candidate: object) -> bool:
    if not inspect.isfunction(candidate):
        return False
    parameters = inspect.signature(candidate).parameters.values()
    return [p.name for p in parameters if p.default is p.empty] == ["spark", "data_dir"]
