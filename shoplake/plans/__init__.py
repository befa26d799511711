"""Predefined plans that run the library's jobs and reports on a directory of Parquet tables.

Every public function in the modules listed here takes ``(spark, data_dir)`` and returns a
DataFrame. Plans that write data use a new lake in the session's shared directory and leave
``data_dir`` untouched. If a plan has a DuckDB equivalent, the query is stored in a constant named
``<PLAN_NAME>_SQL``, and the tests compare the two results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable, Iterable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

MODULES = (
    "orders",
    "layers",
    "files",
    "feeds",
    "explore",
    "quality",
    "analytics",
    "models",
    "streams",
    "storage",
    "steps",
)


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by function name."""
    return discover_plans(f"{__name__}.{name}" for name in MODULES)


def discover_plans(module_names: Iterable[str]) -> dict[str, Plan]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: plan
        for module in map(import_module, module_names)
        for name, plan in vars(module).items()
        if inspect.isfunction(plan)
        and plan.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_plan_sql(plan: Plan) -> str | None:
    """Return the equivalent DuckDB query for ``plan``, or None if it has none."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
