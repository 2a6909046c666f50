"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

_QUERY_MODULES = (
    "reports",
    "counts",
    "parsing",
    "loads",
    "sampling",
    "traffic",
    "content",
    "clients",
    "networks",
    "navigation",
    "sketches",
)


def build_query_catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function in the query modules that takes a ``data_dir``, keyed by name."""
    modules = (
        import_module(f"{__package__}.{module_name}") for module_name in _QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }
