"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_AREAS = (
    "inputs",
    "transitions",
    "portfolio",
    "last_touch",
    "multi_touch",
    "publishing",
    "retention",
    "propensity",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each area's ``queries`` module, in definition order."""
    modules = [import_module(f"subsight.plans.{area}.queries") for area in QUERY_AREAS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
