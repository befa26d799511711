"""Subcommands for file ingestion."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shoplake.cli.arguments import (
    Subparsers,
    add_command,
    day,
    output_result,
    lake_options,
    open_lake,
    open_web,
    output_options,
    web_options,
)
from shoplake.feeds.load import Feed, load_feed
from shoplake.feeds.tables import load_feed_tables
from shoplake.ingest.audit import verify_files
from shoplake.ingest.landing import Ingestion
from shoplake.ingest.repair import repair
from shoplake.ingest.targets import landed_files
from shoplake.sources.tables import read_parquet


def add_commands(subparsers: Subparsers) -> None:
    """Register the file ingestion subcommands."""
    parser = add_command(subparsers, "fetch", _fetch, lake_options, web_options)
    parser.add_argument("--url", required=True)
    parser.add_argument(
        "--id", required=True, help="the source, which names the file's folder"
    )
    parser.add_argument("--date", type=day, help="the day folder; today by default")
    parser.add_argument(
        "--force", action="store_true", help="fetch even if the file is there"
    )

    parser = add_command(subparsers, "ingest", _ingest, lake_options, web_options)
    parser.add_argument(
        "requests",
        help="Parquet table of request_id, requested_at, url, source_id, run_date, force",
    )

    add_command(subparsers, "verify", _verify, lake_options, output_options)
    add_command(
        subparsers, "repair", _repair, lake_options, web_options, output_options
    )

    parser = add_command(subparsers, "load-feed", _load_feed, lake_options)
    parser.add_argument("--id", required=True, help="the source")
    parser.add_argument(
        "--columns",
        required=True,
        help="for example 'date date, store string, sales double'",
    )
    parser.add_argument("--date-column", default="date")

    add_command(subparsers, "load-feeds", _load_feeds, lake_options)


def _build_ingestion(spark: SparkSession, args: Namespace) -> Ingestion:
    return Ingestion(open_lake(spark, args), open_web(spark, args))


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Download one URL to the raw zone and print the file path."""
    ingestion = _build_ingestion(spark, args)
    print(
        f"{ingestion.lake.raw_zone.root}/{ingestion.ingest_url(args.url, args.id, args.date, args.force)}"
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Download the URLs in a request table to the raw zone."""
    ingestion = _build_ingestion(spark, args)
    run_id = ingestion.ingest(read_parquet(spark, args.requests))
    print(
        f"run {run_id}: {dict(ingestion.outcomes(run_id).groupBy('status').count().collect())}"
    )


def _verify(spark: SparkSession, args: Namespace) -> None:
    """List landed files that do not match the manifest."""
    lake = open_lake(spark, args)
    results = verify_files(lake.manifest.read(), landed_files(lake))
    output_result(results.filter(col("verdict") != "ok"), args)


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Re-download missing and corrupt files."""
    output_result(repair(_build_ingestion(spark, args)), args)


def _load_feed(spark: SparkSession, args: Namespace) -> None:
    """Load one source's landed CSVs into a typed dataset."""
    result = load_feed(
        open_lake(spark, args),
        Feed(args.id, StructType.fromDDL(args.columns), args.date_column),
    )
    print(
        f"{result.dataset.path}: left out {result.unreadable_files} files and {result.bad_records} records"
    )


def _load_feeds(spark: SparkSession, args: Namespace) -> None:
    """Convert all landed CSVs into one table per source, with inferred types."""
    result = load_feed_tables(open_lake(spark, args))
    for table in result.tables:
        print(f"{table.path}: {', '.join(table.stored_names.values())}")
    print(
        f"left out {result.unreadable_files} files and {result.overlong_records} records"
    )
