"""Discover named queries: public functions in `queries` modules that take (spark, data_dir)."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("operators", "plans", "audits", "reports", "models", "streaming")


def get_queries(*packages: str) -> dict[str, Query]:
    """Return queries keyed by name from the given packages, defaulting to all of `PACKAGES`."""
    modules = (
        import_module(f"courseline.{package}.queries")
        for package in packages or PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
