"""End-to-end CLI tests that invoke commands as a scheduler would."""

import pytest

from shoplake.cli import main
from shoplake.cli.reports import REPORTS
from tests.support import data_dir


@pytest.fixture
def run(spark, capsys):
    """Provide a function that runs a CLI command and returns its exit code and combined stdout and stderr."""

    def run_command(command):
        exit_code = main(command.split())
        captured = capsys.readouterr()
        return exit_code, captured.out + captured.err

    return run_command


def test_stages_run_individually_on_seeded_store(run, tmp_path):
    lake_args = f"--lake {tmp_path}"
    assert run(f"seed {lake_args} --end 2025-08-26 --days 2 --per-day 5 5")[
        1
    ].startswith("10 orders")
    assert run(f"extract {lake_args} --date 2025-08-26")[1].startswith("5 rows")
    assert run(f"bronze {lake_args} --date 2025-08-26 --strict") == (
        0,
        "LOADED 2025-08-26: 5 good lines, 0 set aside\n",
    )
    assert "fact_orders: 5" in run(f"silver {lake_args}")[1]
    assert run(f"health {lake_args} --date 2025-08-26") == (
        0,
        "OK: 5 rows for 2025-08-26\n",
    )
    assert run(f"health {lake_args} --date 2025-08-25") == (
        1,
        "FAIL: no rows for 2025-08-25\n",
    )
    assert "2025-08-25" in run(f"catch-up {lake_args}")[1]
    assert (
        run(f"audit {lake_args} --first 2025-08-25 --last 2025-08-26")[1].count("NULL")
        == 2
    )
    assert "fact_orders: 10" in run(f"silver {lake_args} --merge 2025-08-25")[1]
    assert run(f"daily {lake_args} --date 2025-08-25 --retries 0 --incremental") == (
        0,
        "OK: 5 rows for 2025-08-25\n",
    )
    commands = ("backfill --retries 0", "compact", "erase", "reconcile", "migrate")
    assert {run(f"{command} {lake_args}")[0] for command in commands} == {0}


def test_extract_reads_store_from_directory_or_catalog(run, tmp_path):
    lake_args = f"--lake {tmp_path} --database cli_shop"
    exit_code, output = run(
        f"extract {lake_args} --store {data_dir('sf0.001')} --prefix ops_ --date 2025-08-15"
    )
    assert exit_code == 0 and int(output.split()[0]) > 0
    run(f"seed {lake_args} --end 2025-08-26 --days 1 --per-day 3 3")
    assert run(f"extract {lake_args} --store catalog:cli_shop_ops --date 2025-08-26")[
        1
    ].startswith("3 rows")


def test_invalid_date_exits_with_usage_error(run, tmp_path):
    with pytest.raises(SystemExit) as exc_info:
        run(f"extract --lake {tmp_path} --date 2025-8-5")
    assert exc_info.value.code == 2 and not list(tmp_path.iterdir())


def test_ingest_reports_failures_and_leaves_raw_zone_consistent(run, tmp_path):
    tables_dir = data_dir("sf0.001")
    lake_args = f"--lake {tmp_path} --responses {tables_dir}/http_responses.parquet"
    exit_code, output = run(f"ingest {lake_args} {tables_dir}/ingest_requests.parquet")
    assert exit_code == 1 and "failed" in output
    assert list(tmp_path.glob("raw/files/*/*/*"))
    assert run(f"fetch {lake_args} --url https://nowhere.example/a --id a")[0] == 1
    assert (
        "files/"
        not in run(f"verify --lake {tmp_path}")[1] + run(f"repair {lake_args}")[1]
    )
    assert "feed_tables/tills" in run(f"load-feeds --lake {tmp_path}")[1]


def test_all_reports_run_on_populated_lake(run, tmp_path):
    tables_dir = data_dir("sf0.001")
    lake_args = f"--lake {tmp_path}"
    run(
        f"backfill {lake_args} --store {tables_dir} --prefix ops_ --first 2025-08-14 --last 2025-08-16 --retries 0"
    )
    run(
        f"ingest {lake_args} --responses {tables_dir}/http_responses.parquet {tables_dir}/ingest_requests.parquet"
    )
    results = {name: run(f"report {name} {lake_args}") for name in REPORTS}
    assert {exit_code for exit_code, _ in results.values()} == {0}
    assert (
        "2025-08-15" in results["volumes"][1] and "files/" in results["feed-files"][1]
    )


def test_convert_explore_profile_and_partition_commands(run, tmp_path):
    assert run(f"convert {tmp_path}/absent.csv {tmp_path}/data")[0] == 0
    assert "metric_ma3" in run(f"explore {tmp_path}/data --export {tmp_path}/top")[1]
    assert "distinct_count" in run(f"profile {tmp_path}/data")[1]
    assert (
        "year=2024/month=01/day=07"
        in run(f"partition {tmp_path}/data {tmp_path}/parts")[1]
    )


def test_convert_overwrites_only_previous_output(run, tmp_path):
    assert [
        run(f"convert {tmp_path}/absent.csv {tmp_path}/data")[0] for _ in range(2)
    ] == [0, 0]
    (tmp_path / "data/thesis.txt").write_text("precious")
    for target in ("data", "data/thesis.txt"):
        exit_code, output = run(f"convert {tmp_path}/absent.csv {tmp_path}/{target}")
        assert exit_code == 1 and "not an earlier output" in output
    assert (tmp_path / "data/thesis.txt").read_text() == "precious"


def test_plan_output_can_be_written_and_streamed(spark, run, tmp_path):
    assert "orders_as_of" in run("plans")[1]
    assert (
        run(f"plan orders_as_of {data_dir('sf0.001')} --output {tmp_path}/inbox")[0]
        == 0
    )
    assert (
        "late_rows"
        in run(f"stream daily_totals {tmp_path}/inbox --lake {tmp_path}/lake --once")[1]
    )
