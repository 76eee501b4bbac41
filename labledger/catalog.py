"""Discovery of named order queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = (
    "analytics",
    "functions",
    "incremental",
    "matching",
    "models",
    "operators",
    "plans",
    "quality",
    "sources",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session and a data directory; most take ``options``."""
    modules = [import_module(f"labledger.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
