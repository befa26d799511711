"""Subcommands for generic table operations and built-in plans."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from shoplake.cli.arguments import (
    Subparsers,
    add_command,
    output_result,
    output_options,
    validate_overwrite_path,
)
from shoplake.explore.convert import convert_csv
from shoplake.explore.metrics import MOVING_SUMS_LIMIT
from shoplake.explore.overview import HEAD_ROWS, explore
from shoplake.explore.partition import partition_table
from shoplake.explore.profile import profile
from shoplake.explore.roles import KEY_COLUMN_CANDIDATES, METRIC_COLUMN_CANDIDATES
from shoplake.functions.values import MISSING_MARKERS
from shoplake.plans import get_all_plans
from shoplake.sources.tables import read_parquet


def add_commands(subparsers: Subparsers) -> None:
    """Register the table and plan subcommands."""
    parser = add_command(subparsers, "convert", _convert)
    parser.add_argument("csv")
    parser.add_argument("parquet")
    parser.add_argument(
        "--missing",
        nargs="+",
        default=MISSING_MARKERS,
        metavar="TEXT",
        help="what means null: NA",
    )

    parser = add_command(subparsers, "explore", _explore)
    parser.add_argument("table")
    parser.add_argument("--export", help="folder for the top ten as CSV")

    add_command(subparsers, "profile", _profile, output_options).add_argument("table")

    parser = add_command(subparsers, "partition", _partition, output_options)
    parser.add_argument("table")
    parser.add_argument("target")
    parser.add_argument(
        "--rows-per-day", type=int, default=1, help="for a table without a date column"
    )

    add_command(subparsers, "plans", _list_plans)
    parser = add_command(subparsers, "plan", _run_plan, output_options)
    parser.add_argument(
        "name",
        choices=sorted(get_all_plans()),
        metavar="name",
        help="one that 'plans' lists",
    )
    parser.add_argument("data_dir", help="folder of Parquet tables")


def _convert(spark: SparkSession, args: Namespace) -> None:
    """Convert a CSV with an unknown schema to Parquet, falling back to the demo table if the CSV is missing."""
    output_path = validate_overwrite_path(spark, args.parquet)
    result = convert_csv(spark, args.csv, output_path, missing=args.missing)
    print(f"{result.rows} rows in {args.parquet}")
    result.table.show(HEAD_ROWS)


def _explore(spark: SparkSession, args: Namespace) -> None:
    """Show a Parquet table's first rows, row count, columns, top days and moving sum."""
    df = read_parquet(spark, args.table)
    overview = explore(df, args.export and validate_overwrite_path(spark, args.export))
    df.show(HEAD_ROWS)
    overview.count.show()
    overview.columns.show(len(df.columns), truncate=False)
    if overview.roles is None:
        print(
            f"Totals need a key ({', '.join(KEY_COLUMN_CANDIDATES)}) and a metric ({', '.join(METRIC_COLUMN_CANDIDATES)})."
        )
    else:
        overview.top.orderBy("position").show()
        overview.window.show(MOVING_SUMS_LIMIT)


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Show the null count, distinct count and value range for each column of a Parquet table."""
    output_result(profile(read_parquet(spark, args.table)), args)


def _partition(spark: SparkSession, args: Namespace) -> None:
    """Rewrite a Parquet table partitioned by year, month and day, and show per-partition counts."""
    result = partition_table(
        spark,
        args.table,
        validate_overwrite_path(spark, args.target),
        args.rows_per_day,
    )
    result.files.show(args.rows, truncate=False)
    output_result(result.counts, args)


def _list_plans(spark: SparkSession, args: Namespace) -> None:
    """List the built-in reports and jobs."""
    for name, plan in get_all_plans().items():
        print(f"{name:28}{plan.__doc__}")


def _run_plan(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in report or job on a directory of tables."""
    output_result(get_all_plans()[args.name](spark, args.data_dir), args)
