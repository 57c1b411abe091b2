"""Registry of named queries: functions that take a SparkSession and a dataset directory."""

import importlib
import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    queries = {}
    for path in sorted(Path(__file__).parent.glob("*/queries.py")):
        module = importlib.import_module(f"{__package__}.{path.parent.name}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
