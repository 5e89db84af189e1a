"""Registry of named queries: the public functions in each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "sources",
    "operators",
    "reports",
    "quality",
    "risk",
    "merchants",
    "sketches",
    "learning",
    "streaming",
)


def named_queries() -> dict[str, Query]:
    """Return queries by name. Each takes a session and a data directory and returns a DataFrame."""
    modules = (import_module(f"tallymill.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
