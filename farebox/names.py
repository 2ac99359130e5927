"""Helpers for column, table and function names."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from types import ModuleType

_WORD_BREAK = re.compile(r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|[\W_]+")


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. ``Trip_Pickup_DateTime`` to ``trip_pickup_date_time``."""
    return "_".join(word for word in _WORD_BREAK.split(name) if word).lower()


def quoted(name: str) -> str:
    """Quote a single identifier so that any characters in it are safe to use in SQL or ``col()``."""
    return "`" + name.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a ``catalog.schema.table`` name for use in SQL."""
    return ".".join(map(quoted, name.split(".")))


def quote_string_literal(text: str) -> str:
    """Return an escaped SQL string literal, for clauses that don't support bound parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the functions defined in ``module`` that have no leading underscore, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
