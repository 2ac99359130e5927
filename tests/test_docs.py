"""Tests that the documentation stays in sync with the plans and CLI commands."""

from __future__ import annotations

import re
import shlex
from pathlib import Path

from farebox.cli import get_commands, make_parser

ROOT = Path(__file__).parent.parent
README = (ROOT / "README.md").read_text(encoding="utf-8")


def test_readme_mentions_all_commands():
    assert [
        name
        for name in get_commands()
        if f"`{name}`" not in README and f" {name} --" not in README
    ] == []


def test_readme_cli_examples_parse():
    for line in re.findall(r"(?m)^farebox (.*)", README):
        make_parser().parse_args(shlex.split(line))
