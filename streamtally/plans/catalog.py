"""Query discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from streamtally import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public ``(spark, data_dir)`` functions in the ``plans`` subpackages, by name."""
    queries = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        if module_info.name.rpartition(".")[0] == plans.__name__:
            continue
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public_definition = (
                function.__module__ == module_info.name and not name.startswith("_")
            )
            if is_public_definition and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "data_dir"]:
                queries[name] = function
    return queries
