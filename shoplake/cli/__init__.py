"""Command-line interface with one subcommand per job, for interactive and scheduled use.

The exit status is 0 on success, 1 when a job reports a failure and 2 for invalid arguments.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from shoplake.cli import files, orders, reports, streams, tables
from shoplake.errors import LakeError
from shoplake.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands registered."""
    parser = argparse.ArgumentParser(
        prog="shoplake", description="Jobs of a retail data lake on Spark."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit, or all local cores",
    )
    parser.add_argument(
        "--log",
        type=str.upper,
        default="WARNING",
        choices=["DEBUG", "INFO", "WARNING", "ERROR"],
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for module in (orders, files, reports, tables, streams):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s [%(levelname)s] %(name)s: %(message)s")
    logging.getLogger("shoplake").setLevel(args.log)
    try:
        args.run(build_session(args.master), args)
    except LakeError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
