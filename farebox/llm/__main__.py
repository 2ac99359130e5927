"""Entry point for ``python -m farebox.llm``: run a corpus plan on a data directory and write the result."""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from farebox.cli.options import add_command
from farebox.llm import plans
from farebox.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        prog="python -m farebox.llm",
        description="Prepare a text corpus for model training.",
    )
    parser.add_argument(
        "--cores",
        type=int,
        help="run on this many local cores instead of the configured master",
    )
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in plans.PLANS:
        subparser = add_command(subparsers, plan.__name__, plan)
        subparser.add_argument("--data-dir", required=True)
        subparser.add_argument(
            "--output", required=True, help="a new folder for the result, as Parquet"
        )
    options = vars(parser.parse_args(argv))
    plan = options.pop("command")
    output_path = options.pop("output")
    plan(
        build_session(f"farebox {plan.__name__}", options.pop("cores")), **options
    ).write.parquet(output_path)


if __name__ == "__main__":
    main()
