"""Generate command-line options from function signatures."""

from __future__ import annotations

import inspect
from argparse import ArgumentParser
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import Any, Literal, Union, get_args, get_origin, get_type_hints

TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def add_command(subparsers, command_name: str, command: Callable) -> ArgumentParser:
    """Add a subcommand with an option for each keyword-only parameter. Options without a default are required."""
    description = inspect.getdoc(command).replace("``", "")
    parser = subparsers.add_parser(
        command_name, help=description.partition("\n")[0], description=description
    )
    parser.set_defaults(command=command)
    type_hints = get_type_hints(command)
    for name, parameter in inspect.signature(command).parameters.items():
        if parameter.kind is not parameter.KEYWORD_ONLY:
            continue
        if parameter.default is parameter.empty:
            option_kwargs = {"required": True}
        else:
            option_kwargs = {
                "default": parameter.default,
                "help": "default: %(default)s" if parameter.default else None,
            }
        parser.add_argument(
            f"--{to_kebab_case(name)}",
            **option_kwargs,
            **_get_argument_kwargs(type_hints[name]),
        )
    return parser


def setting(text: str) -> tuple[str, str]:
    """Parse ``name=value`` into a ``(name, value)`` tuple."""
    name, value = text.split("=", 1)
    return name, value


def _get_argument_kwargs(type_hint: Any) -> dict[str, Any]:
    origin = get_origin(type_hint)
    type_args = [arg for arg in get_args(type_hint) if arg is not NoneType]
    if origin in (Union, UnionType):
        return _get_argument_kwargs(type_args[0])
    if origin is Sequence:
        return {"nargs": "+", **_get_argument_kwargs(type_args[0])}
    if origin is Literal:
        return {"choices": type_args}
    return (
        {"action": "store_true"}
        if type_hint is bool
        else {"type": TYPE_PARSERS.get(type_hint, type_hint)}
    )


def to_kebab_case(name: str) -> str:
    """Convert a snake_case name to kebab-case for the command line."""
    return name.replace("_", "-")
