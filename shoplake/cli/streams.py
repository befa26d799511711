"""Subcommand for running streaming jobs."""

from __future__ import annotations

from argparse import Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from shoplake.cli.arguments import (
    Subparsers,
    add_command,
    lake_options,
    open_lake,
    open_store,
    open_web,
    store_options,
    web_options,
)
from shoplake.ingest.landing import Ingestion
from shoplake.streaming.files import FileCatalog, FileIngest
from shoplake.streaming.job import StreamJob
from shoplake.streaming.orders import (
    BronzeLoad,
    CurrentOrders,
    CustomerDimension,
    CustomerVisits,
    DailyTotals,
    OrderExtract,
)

ORDER_JOBS = (
    BronzeLoad,
    OrderExtract,
    DailyTotals,
    CurrentOrders,
    CustomerDimension,
    CustomerVisits,
)
JOBS = {job.name: job for job in (*ORDER_JOBS, FileIngest, FileCatalog)}


def add_commands(subparsers: Subparsers) -> None:
    """Register the ``stream`` subcommand."""
    parser = add_command(
        subparsers, "stream", _stream, lake_options, store_options, web_options
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "inbox", help="folder in which the input arrives as Parquet files"
    )
    parser.add_argument(
        "--once", action="store_true", help="stop after what has arrived so far"
    )
    parser.add_argument(
        "--every",
        type=float,
        default=60,
        metavar="SECONDS",
        help="least time between batches",
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from files arriving in an input directory."""
    job = _open_job(spark, args)
    job.run(args.inbox, args.once, timedelta(seconds=args.every))
    job.read().show(truncate=False)


def _open_job(spark: SparkSession, args: Namespace) -> StreamJob:
    job_class = JOBS[args.job]
    lake = open_lake(spark, args)
    if job_class is OrderExtract:
        store = open_store(spark, args)
        return OrderExtract(lake, store.customers, store.products)
    if job_class is FileIngest:
        return FileIngest(Ingestion(lake, open_web(spark, args)))
    return job_class(lake)
