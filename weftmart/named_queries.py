"""Registry of named queries: the public functions in each package's ``queries`` module.

Each query takes a SparkSession and a directory of input tables, and returns a DataFrame.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "ingest",
    "warehouse",
    "quality",
    "plans",
    "analytics",
    "streaming",
    "learning",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = (import_module(f"weftmart.{package}.queries") for package in PACKAGES)
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
