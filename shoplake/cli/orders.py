"""Subcommands for the order pipeline."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from datetime import timedelta

from pyspark.sql import SparkSession

from shoplake.cli.arguments import (
    Subparsers,
    add_command,
    day,
    output_result,
    lake_options,
    open_lake,
    open_store,
    output_options,
    store_options,
)
from shoplake.days import get_date_range
from shoplake.orders import seed
from shoplake.orders.bronze import load_raw_days, require_loaded
from shoplake.orders.catchup import catch_up, catch_up_silver
from shoplake.orders.compaction import compact
from shoplake.orders.daily import DailyRun, RetryPolicy
from shoplake.orders.erasure import erase_deleted_customers, erase_from_extracts
from shoplake.orders.extract import extract_day
from shoplake.orders.health import require_healthy_day, require_healthy
from shoplake.orders.migration import migrate_bronze
from shoplake.orders.repair import KEPT, repair_layers, require_repaired
from shoplake.orders.silver import merge_days, replace_star, count_star_rows
from shoplake.quality.layers import audit_layers


def add_commands(subparsers: Subparsers) -> None:
    """Register the order pipeline subcommands."""
    parser = add_command(subparsers, "seed", _seed, lake_options)
    parser.add_argument("--customers", type=int, default=seed.DEMO_CUSTOMERS)
    parser.add_argument(
        "--per-day",
        type=int,
        nargs=2,
        default=seed.DEMO_ORDERS_PER_DAY,
        metavar=("LEAST", "MOST"),
    )
    parser.add_argument("--days", type=int, default=seed.DEMO_DAYS)
    parser.add_argument(
        "--end", type=day, help="last day with orders; today by default"
    )
    parser.add_argument("--seed", type=int, default=seed.DEMO_SEED)

    parser = add_command(subparsers, "extract", _extract, lake_options, store_options)
    parser.add_argument("--date", type=day, help="today by default")

    parser = add_command(subparsers, "bronze", _load_bronze, lake_options)
    parser.add_argument("--date", type=day, nargs="+", required=True)
    parser.add_argument(
        "--strict", action="store_true", help="refuse a day that has a malformed line"
    )

    parser = add_command(subparsers, "silver", _build_silver, lake_options)
    parser.add_argument(
        "--merge",
        type=day,
        nargs="+",
        metavar="DATE",
        help="merge these days instead of rebuilding",
    )

    parser = add_command(subparsers, "health", _check_health, lake_options)
    parser.add_argument("--date", type=day, required=True)

    parser = add_command(
        subparsers, "daily", _run_daily, lake_options, store_options, _add_run_options
    )
    parser.add_argument("--date", type=day, required=True)

    parser = add_command(
        subparsers, "backfill", _backfill, lake_options, store_options, _add_run_options
    )
    parser.add_argument("--first", type=day)
    parser.add_argument("--last", type=day)

    parser = add_command(subparsers, "audit", _audit, lake_options, output_options)
    parser.add_argument("--first", type=day, help="every day of any layer by default")
    parser.add_argument("--last", type=day, help="the same as the first by default")

    add_command(subparsers, "reconcile", _reconcile, lake_options)
    add_command(subparsers, "migrate", _migrate, lake_options)
    add_command(
        subparsers, "catch-up", _catch_up, lake_options, store_options, output_options
    )
    add_command(subparsers, "compact", _compact, lake_options)
    add_command(subparsers, "erase", _erase, lake_options, store_options)


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument("--retries", type=int, default=RetryPolicy.retries)
    parser.add_argument(
        "--retry-seconds", type=float, default=RetryPolicy.delay.total_seconds()
    )
    parser.add_argument(
        "--days-per-step",
        type=int,
        help="days taken through a stage at once; all by default",
    )
    parser.add_argument(
        "--incremental",
        action="store_true",
        help="merge into the star instead of rebuilding it",
    )
    parser.add_argument(
        "--fresh",
        action="store_true",
        help="start over even if the same run was stopped midway",
    )


def _build_daily_run(spark: SparkSession, args: Namespace) -> DailyRun:
    return DailyRun(
        open_lake(spark, args),
        open_store(spark, args),
        RetryPolicy(args.retries, timedelta(seconds=args.retry_seconds)),
        days_per_step=args.days_per_step,
        incremental=args.incremental,
        resume=not args.fresh,
    )


def _seed(spark: SparkSession, args: Namespace) -> None:
    """Create or replace synthetic operational tables in the lake."""
    database = open_lake(spark, args).seeded_store
    store = seed.seed_store(
        database, args.customers, tuple(args.per_day), args.days, args.end, args.seed
    )
    print(f"{store.orders.count()} orders in {database.location}")


def _extract(spark: SparkSession, args: Namespace) -> None:
    """Write one day's orders, with their customers and products, to raw CSV."""
    result = extract_day(open_lake(spark, args), open_store(spark, args), args.date)
    print(f"{result.rows} rows in {result.path}")


def _load_bronze(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the bronze partitions for the given days from raw CSV."""
    results = load_raw_days(open_lake(spark, args), args.date, args.strict)
    print(*results, sep="\n")
    require_loaded(results)


def _build_silver(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the star schema from bronze."""
    lake = open_lake(spark, args)
    if args.merge:
        merge_days(lake, args.merge)
    else:
        replace_star(lake)
    for table_name, row_count in count_star_rows(lake).items():
        print(f"{table_name}: {row_count}")


def _check_health(spark: SparkSession, args: Namespace) -> None:
    """Fail if the warehouse has no fact rows for the given day."""
    print(require_healthy_day(open_lake(spark, args), args.date).message)


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Run extract, bronze, silver and the health check for one day, resuming an interrupted run."""
    print(_build_daily_run(spark, args).run_day(args.date).message)


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Run all four stages for every day with orders in the operational store."""
    health_results = _build_daily_run(spark, args).backfill(args.first, args.last)
    print(*(result.message for result in health_results), sep="\n")
    require_healthy(health_results)


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Reload days with late-arriving orders and merge them into the star schema."""
    lake = open_lake(spark, args)
    store = open_store(spark, args)
    reloaded = catch_up(lake, store).filter("reloaded")
    catch_up_silver(lake, store)
    output_result(reloaded.orderBy("order_day"), args)


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Check that raw, bronze and silver contain the same orders for each day."""
    bounds = [bound for bound in (args.first, args.last) if bound]
    days = get_date_range(bounds[0], bounds[-1]) if bounds else None
    output_result(
        audit_layers(open_lake(spark, args), days).orderBy("extract_day"), args
    )


def _reconcile(spark: SparkSession, args: Namespace) -> None:
    """Rewrite days where bronze differs from valid raw extracts, or silver differs from bronze."""
    repairs = repair_layers(open_lake(spark, args))
    for repair in repairs:
        if repair.bronze_action != KEPT or repair.silver_replaced:
            silver_action = "replaced" if repair.silver_replaced else KEPT
            print(
                f"{repair.extract_day}: bronze {repair.bronze_action}, facts {silver_action}"
            )
    require_repaired(repairs)


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Build the star schema from bronze partitions with per-day inferred types, and migrate them to one schema."""
    print(f"rewrote {len(migrate_bronze(open_lake(spark, args)))} bronze partitions")


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact bronze partitions that contain many small files."""
    for partition in compact(open_lake(spark, args).bronze):
        if partition.files_after != partition.files_before:
            print(
                f"{partition.day}: {partition.files_before} files became {partition.files_after}"
            )


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the names and emails of customers deleted from the operational store."""
    lake = open_lake(spark, args)
    customers = open_store(spark, args).customers
    result = erase_from_extracts(lake, customers)
    days = erase_deleted_customers(lake, customers)
    print(
        f"rewrote {result.files} raw files, {len(result.quarantine_days)} quarantine days and {len(days)} bronze days"
    )
    print(
        f"{result.unattributed_records} malformed records name no customer and were left as they are"
    )
