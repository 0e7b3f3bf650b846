"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = ("trips", "eventlog", "diagnostics", "plans", "streaming")


def queries() -> dict[str, Query]:
    """Return the public functions of each area's ``queries`` module. Each takes a session and a data directory."""
    modules = [import_module(f"tripflow.{area}.queries") for area in AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
