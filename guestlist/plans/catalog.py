"""Look up the predefined queries by name."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "messages",
    "archive",
    "keywords",
    "topics",
    "places",
    "people",
    "live",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every area's ``queries`` module, keyed by name."""
    modules = [
        importlib.import_module(f"guestlist.plans.{area}.queries") for area in AREAS
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
