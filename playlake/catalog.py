"""Catalog of named queries: functions in each package's `queries` module that take a session and a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "behaviour",
    "estimates",
    "graphs",
    "maintenance",
    "matching",
    "models",
    "plans",
    "quality",
    "reports",
    "sources",
    "star",
    "streaming",
)


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the `queries` modules of `PACKAGES`, keyed by name."""
    modules = [
        importlib.import_module(f"playlake.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
