"""Query discovery. A query is a public function that requires only `spark` and `data_dir`."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "shopmill.plans",
    "shopmill.reports",
    "shopmill.streaming",
    "shopmill.models",
)

Query = Callable[..., DataFrame]


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    parameters = inspect.signature(member).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return required == ["spark", "data_dir"]


def discover_queries() -> dict[str, Query]:
    """Return all query functions keyed by name, in module order."""
    queries = {}
    for package in map(importlib.import_module, PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = inspect.getmembers(
                importlib.import_module(module.name), _is_query
            )
            queries |= {
                name: query
                for name, query in members
                if query.__module__ == module.name
            }
    return queries
