"""Preconfigured job runs over a directory of raw tables.

Each plan is a function of ``(spark, data_dir)`` that runs its job in an isolated workspace and returns the
result. Its keyword parameters have defaults suited to the sample data. Each module has a companion ``<module>_sql``
that defines the expected results for those defaults in plain DuckDB SQL, for use in tests.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from farebox.names import get_public_functions

Plan = Callable[..., DataFrame]

PLAN_MODULES = (
    "loading",
    "api",
    "revenue",
    "lakehouse",
    "warehouse",
    "tables",
    "layouts",
    "quality",
    "reports",
    "streams",
)


def discover_plans() -> dict[str, Plan]:
    """Return all plans by name. Plans are the public functions of the modules in ``PLAN_MODULES``."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in PLAN_MODULES
    ]
    return {
        name: plan
        for module in modules
        for name, plan in get_public_functions(module).items()
    }
