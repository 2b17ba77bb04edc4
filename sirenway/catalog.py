"""Registry of built-in queries by name. Each takes `(spark, data_dir)` and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans.maps",
    "plans.matching",
    "plans.ingest",
    "plans.weather",
    "plans.response",
    "plans.traffic",
    "plans.spatial",
    "plans.network",
    "plans.estimates",
    "plans.inspection",
    "streaming",
    "models",
)


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_package_queries(package: str) -> dict[str, Query]:
    return get_public_functions(import_module(f"sirenway.{package}.queries"))


def load_all_queries() -> dict[str, Query]:
    return {
        name: query
        for package in QUERY_PACKAGES
        for name, query in load_package_queries(package).items()
    }
