"""Subcommand for running reports on lake data."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics import customers, products, revenue, sketches
from shoplake.cli.arguments import (
    Subparsers,
    add_command,
    output_result,
    lake_options,
    open_lake,
    output_options,
)
from shoplake.feeds import discover
from shoplake.ingest import audit, reports
from shoplake.ingest.targets import landed_files
from shoplake.lake import Lake
from shoplake.models import forecast, recommend, segments
from shoplake.orders.bronze import read_bronze
from shoplake.quality import history


def _read_manifest(lake: Lake) -> DataFrame:
    return lake.manifest.read()


# Maps each report name to its (input reader, report function) pair.
REPORTS = {
    "rule-violations": (read_bronze, history.rule_violations),
    "id-gaps": (read_bronze, history.id_gaps),
    "volumes": (read_bronze, history.volume_verdicts),
    "conflicts": (read_bronze, history.attribute_conflicts),
    "revenue-trend": (read_bronze, revenue.category_trend),
    "order-values": (read_bronze, sketches.order_value_quantiles),
    "customer-ranking": (read_bronze, customers.value_ranking),
    "customer-spend": (read_bronze, customers.spend_per_order),
    "customer-history": (read_bronze, customers.contact_history),
    "retention": (read_bronze, customers.weekly_retention),
    "prices": (read_bronze, products.price_periods),
    "pairs": (read_bronze, products.bought_together),
    "bundles": (read_bronze, products.frequent_sets),
    "forecast": (read_bronze, forecast.forecast_revenue),
    "segments": (read_bronze, segments.segment_customers),
    "recommendations": (read_bronze, recommend.recommend),
    "ingest-summary": (_read_manifest, reports.daily_summary),
    "url-versions": (_read_manifest, reports.content_versions),
    "collisions": (_read_manifest, reports.shared_targets),
    "freshness": (_read_manifest, reports.freshness),
    "duplicate-files": (landed_files, audit.duplicate_files),
    "feed-files": (landed_files, discover.describe_feeds),
    "feed-types": (landed_files, discover.column_types),
    "feed-layouts": (landed_files, discover.header_layouts),
    "feed-best-days": (landed_files, discover.best_days),
}


def add_commands(subparsers: Subparsers) -> None:
    """Register the ``report`` subcommand."""
    parser = add_command(subparsers, "report", _report, lake_options, output_options)
    parser.add_argument(
        "name", choices=REPORTS, metavar="name", help="one of: %(choices)s"
    )


def _report(spark: SparkSession, args: Namespace) -> None:
    """Report on the lake's order history, manifest or landed files."""
    read_input, build_report = REPORTS[args.name]
    output_result(build_report(read_input(open_lake(spark, args))), args)
