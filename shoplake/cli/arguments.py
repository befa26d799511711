"""Arguments and helpers shared across subcommands."""

from __future__ import annotations

import argparse
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoplake.days import parse_day
from shoplake.errors import InvalidDayError, UnsafePathError
from shoplake.lake import Lake
from shoplake.orders.store import Store
from shoplake.sources.storage import SUCCESS_MARKER, Storage
from shoplake.sources.tables import (
    JdbcDatabase,
    ParquetFolder,
    read_parquet,
    replace_parquet,
)
from shoplake.sources.web import LiveFetcher, RecordedFetcher, Fetcher

Subparsers = argparse._SubParsersAction
OptionGroup = Callable[[ArgumentParser], None]
Handler = Callable[[SparkSession, Namespace], None]

# Name prefixes of the files and directories that Spark writes to an output directory.
OUTPUT_PREFIXES = ("part-", "year=", "_temporary", SUCCESS_MARKER)


def add_command(
    subparsers: Subparsers, name: str, handler: Handler, *option_groups: OptionGroup
) -> ArgumentParser:
    """Register a subcommand with shared ``option_groups``, using the ``handler`` docstring as its help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for add_options in option_groups:
        add_options(parser)
    return parser


def day(text: str) -> date:
    """Parse a date argument, for use as an argparse ``type``."""
    try:
        return parse_day(text)
    except InvalidDayError as error:
        raise argparse.ArgumentTypeError(str(error)) from None


def lake_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`open_lake`."""
    parser.add_argument("--lake", required=True, help="root folder of the lake")
    parser.add_argument(
        "--database", help="name of the lake's warehouse in the catalog"
    )


def open_lake(spark: SparkSession, args: Namespace) -> Lake:
    """Open the lake specified by the CLI arguments."""
    return Lake(spark, args.lake, args.database)


def store_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`open_store`."""
    parser.add_argument(
        "--store",
        help="the operational tables: a folder of Parquet tables, a jdbc: URL or catalog:<database>; "
        "by default those that 'seed' put in the lake",
    )
    parser.add_argument(
        "--prefix",
        default="",
        help="what precedes the names orders, customers and products",
    )


def open_store(spark: SparkSession, args: Namespace) -> Store:
    """Open the operational store specified by the CLI arguments."""
    if args.store is None:
        return Store.open(open_lake(spark, args).seeded_store)
    if args.store.startswith("catalog:"):
        return Store.open(spark, f"{args.store.removeprefix('catalog:')}.{args.prefix}")
    if args.store.startswith("jdbc:"):
        key_columns = {
            f"{args.prefix}orders": "order_id",
            f"{args.prefix}customers": "customer_id",
        }
        return Store.open(JdbcDatabase(spark, args.store, key_columns), args.prefix)
    return Store.open(ParquetFolder(spark, args.store), args.prefix)


def web_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`open_web`."""
    parser.add_argument(
        "--responses", help="answer URLs from this Parquet table instead of the network"
    )


def open_web(spark: SparkSession, args: Namespace) -> Fetcher:
    """Return a live URL fetcher, or one that replays recorded responses if ``--responses`` is set."""
    return (
        LiveFetcher()
        if args.responses is None
        else RecordedFetcher(read_parquet(spark, args.responses))
    )


def validate_overwrite_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it is safe to overwrite: new, empty or containing only previous Spark output.

    Raises ``UnsafePathError`` otherwise, since overwriting would delete unrelated files.
    """
    unexpected = [
        name
        for name in Storage(spark).names(path)
        if not name.lstrip(".").startswith(OUTPUT_PREFIXES)
    ]
    if unexpected:
        raise UnsafePathError(
            f"{path} holds {unexpected[0]}, which is not an earlier output; choose another folder"
        )
    return path


def output_options(parser: ArgumentParser) -> None:
    """Add the options used by :func:`output_result`."""
    parser.add_argument("--output", help="also store the whole result here, as Parquet")
    parser.add_argument("--rows", type=int, default=20, help="how many rows to print")


def output_result(result: DataFrame, args: Namespace) -> None:
    """Write the full ``result`` as Parquet if ``--output`` is set, then print its first rows."""
    if args.output is not None:
        result = replace_parquet(
            result, validate_overwrite_path(result.sparkSession, args.output)
        )
    result.show(args.rows, truncate=False)
