"""Generate a directory of small tables covering as many edge cases as their schemas allow.

All data here, including the malformed CSV, unsafe paths and addresses, is synthetic test data.
"""

from __future__ import annotations

import csv
import hashlib
import io
import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from shoplake.functions.csv_text import BYTE_ORDER_MARK
from shoplake.orders.lines import HEADER_LINE
from shoplake.plans.inputs import TABLE_SCHEMAS

LEDGER = pa.schema(
    {
        "entry_id": pa.int64(),
        "date": pa.timestamp("us"),
        "day": pa.int64(),
        "account": pa.string(),
        "revenue": pa.float64(),
        "amount": pa.decimal128(12, 2),
        "example_metric": pa.string(),
        "memo": pa.string(),
        "tags": pa.list_(pa.string()),
        "origin": pa.struct({"channel": pa.string(), "terminal": pa.int32()}),
    }
)
SCHEMAS = {name: to_arrow_schema(schema) for name, schema in TABLE_SCHEMAS.items()} | {
    "ledger_entries": LEDGER
}

TEXTS = [
    *(
        None,
        "",
        " ",
        "NA",
        "null",
        "\\N",
        "plain",
        "Plain",
        " edges ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
    ),
    *(
        "two\nlines",
        "crlf\r\nhere",
        "\r",
        "\n",
        "#hash",
        "\t",
        "é",
        "é",
        "😀",
        "\uffff",
        "\ufeffmark",
    ),
    *("a b", "nul\0byte", '\0"', "long " * 3000),
]
EMAILS = [
    None,
    "",
    "junk",
    "@",
    *(
        f"{pad}{name}@example.com"
        for name in "aAbBcdeéÉfghi"
        for pad in ("", " ", "\t")
    ),
]
AMOUNTS = [
    None,
    0.0,
    -0.0,
    0.01,
    0.07,
    0.1,
    0.29,
    1.15,
    5.0,
    10.0,
    19.99,
    -10.0,
    12345678.91,
]
STATUSES = [None, "", "paid", "paid", "PAID", "paid ", "refunded"]
NUMERIC_STRINGS = [
    *(
        "",
        "NA",
        "na",
        "0",
        "-0",
        "007",
        "12",
        "-3",
        "2.0",
        "1.5",
        "+7",
        ".5",
        "5.",
        "2.5E-1",
        "1e3",
        "1e999",
        "1e",
    ),
    *(
        "NaN",
        "Infinity",
        "3d",
        "0x1F",
        " 4",
        "4 ",
        "4\n",
        "\t4",
        "1,204.5",
        "٣",
        "1_000",
        "-",
        ".",
    ),
]
HUGE_INTEGERS = ["9223372036854775807", "9223372036854775808", "-9223372036854775808"]
DATES = [
    "",
    "NA",
    "2025-08-01",
    "2024-02-29",
    "2025-02-29",
    "2025-8-1",
    "0000-01-01",
    "0001-01-01",
    "9999-12-31",
    "7",
]
HEADERS = [
    "date",
    "DATE",
    "day",
    "dt",
    "sales",
    "Amount",
    "value",
    "units",
    "store",
    "note",
    " note",
    "",
    "É",
    "a,b",
]
FILENAMES = [
    "a.csv",
    "A.csv",
    "b.csv?x=1#top",
    "",
    "_hidden",
    ".dot",
    "x:y",
    "s p%20é.gz",
    "*",
    "é" * 127,
    "é" * 128,
]
URLS = [f"https://{host}.example/{name}" for host in "abcd" for name in FILENAMES] + [
    "",
    "bare",
    "x/..",
]
SOURCES = ["tills", "tills", "Tills", "_s p", "..", ".", "", "a/b", "nul\0"]

# In the test time zone, the DST transition skips the first hour of 2025-09-07.
STORE_DAYS = [
    date(2025, 8, 14),
    date(2025, 8, 15),
    date(2025, 8, 16),
    date(2025, 9, 7),
    date(2025, 9, 10),
]
HISTORY_DAYS = [
    date(2025, 5, 25) + timedelta(days=offset)
    for offset in (0, 1, 2, 6, 7, 8, 14, 21, 28, 35)
]
TIMES = [
    time(0),
    time(0, 30),
    time(1, 0, 0, 1),
    time(6, 9, 59),
    time(6, 10),
    time(23, 45),
    time(23, 59, 59, 999999),
]


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write ``tables`` to ``output_dir`` as Parquet, creating empty tables for any not provided."""
    for name, schema in SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def csv_record(fields: list, quote_all: bool = False) -> str:
    """Format ``fields`` as a CSV record without a line terminator."""
    buffer = io.StringIO()
    csv.writer(
        buffer, quoting=csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    ).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


class EdgeCaseGenerator:
    """Generates tables from small value pools so that ties, duplicates and collisions are common."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[tuple]]:
        """Generate rows for all tables, keyed by table name."""
        pick, files = self.pick, self.landed_files()
        extract_days = [*HISTORY_DAYS[-2:], date(2025, 7, 9)]
        lines = [(pick(extract_days), self.line()) for _ in range(400)]
        lines += [
            (HISTORY_DAYS[0], HEADER_LINE),
            (HISTORY_DAYS[1], csv_record(self.bronze_row()[:-1])),
        ]
        tables = {
            "ops_customers": [
                (pick(range(-2, 60)), pick(TEXTS), pick(EMAILS)) for _ in range(70)
            ],
            "ops_products": [
                (product_id, pick(TEXTS), pick(TEXTS[:9]), pick(AMOUNTS))
                for product_id in range(-1, 14)
            ],
            "ops_orders": self.with_repeats(self.order_versions()),
            "raw_order_lines": [
                (3 * index - 5, day, line) for index, (day, line) in enumerate(lines)
            ],
            "bronze_orders": self.with_repeats([self.bronze_row() for _ in range(500)]),
            "ingest_requests": [
                self.request(request_id)
                for request_id in self.random.sample(range(500), 400)
            ],
            "http_responses": [self.response(url) for url in URLS[3:]],
            "landed_files": files,
            "ingest_log": self.with_repeats(
                [self.log_row(pick(files[:60])) for _ in range(200)]
            ),
            "ledger_entries": [
                self.ledger_entry(entry_id)
                for entry_id in self.random.sample(range(-9, 400), 300)
            ],
        }
        conflicting_paths = [
            f"files/tills/{STORE_DAYS[1]}/a.csv/inner",
            f"files/Tills/{STORE_DAYS[2]}",
        ]
        tables["landed_files"] = files + [
            (path, self.moment(), b"in the way") for path in conflicting_paths
        ]
        return tables | self.past_layers(tables["bronze_orders"])

    def past_layers(self, bronze: list[tuple]) -> dict[str, list[tuple]]:
        """Generate raw files (matching bronze, incomplete or corrupt), old quarantine rows and drifted facts."""
        full_day, partial_day, empty_day, *corrupt_days = HISTORY_DAYS[:5]
        lines_by_day = {
            day: [csv_record(row[:-1]) for row in bronze if row[-1] == day]
            for day in (full_day, partial_day)
        }
        files = [
            (full_day, [HEADER_LINE, *lines_by_day[full_day]]),
            (partial_day, lines_by_day[partial_day][1:]),
            (empty_day, []),
        ]
        files += [
            (STORE_DAYS[0], []),
            *(
                (day, [self.line() or "" for _ in range(60)])
                for day in corrupt_days * 2
            ),
        ]
        facts = [(*row[:3], row[5], *row[8:]) for row in bronze]
        return {
            "raw_order_files": [
                (index - 2, day, self.file(lines))
                for index, (day, lines) in enumerate(files)
            ],
            "quarantined_lines": [
                (index, self.pick(HISTORY_DAYS), self.line()) for index in range(150)
            ],
            "silver_facts": [*facts[1:], facts[-1], (*facts[0][:-1], STORE_DAYS[3])],
        }

    def file(self, lines: list[str]) -> bytes:
        line_ending = self.pick(["\n", "\r\n"])
        text = self.pick(["", BYTE_ORDER_MARK]) + "".join(
            line + line_ending for line in lines
        )
        return self.pick([text, text.removesuffix(line_ending)]).encode()

    def mostly(self, default: object, *edge_cases: object) -> object:
        """Return ``default`` with 75% probability, otherwise a random value from ``edge_cases``."""
        return default if self.random.random() < 0.75 else self.pick(edge_cases)

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def moment(self) -> datetime:
        return datetime.combine(self.pick(STORE_DAYS), self.pick(TIMES))

    def measures(self) -> tuple:
        return (
            self.pick([None, -1, 0, 1, 2, 3]),
            self.pick(AMOUNTS),
            self.pick(AMOUNTS),
            self.pick(STATUSES),
        )

    def order_versions(self) -> list[tuple]:
        pick = self.pick
        customer_ids = [None, *range(-2, 12)]
        product_ids = [None, *range(-2, 16)]
        mistyped_date = datetime(205, 8, 15)
        keys = sorted(
            {
                (pick(range(-5, 150)), self.moment() + timedelta(days=1))
                for _ in range(400)
            }
        )
        return [
            (
                order_id,
                self.mostly(self.moment(), None, mistyped_date),
                pick(customer_ids),
                pick(product_ids),
                *self.measures(),
                recorded_at,
            )
            for order_id, recorded_at in keys
        ]

    def bronze_row(self) -> tuple:
        pick, day = self.pick, self.pick(HISTORY_DAYS)
        customer = (
            pick([1, pick(range(-2, 90))]),
            pick(TEXTS),
            pick([None] * 300 + EMAILS),
        )
        product = (pick([1, 2, 10, pick(range(-2, 30))]), pick(TEXTS), pick(TEXTS[:9]))
        partition_date = self.mostly(day, pick(HISTORY_DAYS), STORE_DAYS[1])
        return (
            pick(range(-130, 260)),
            day,
            *customer,
            *product,
            *self.measures(),
            partition_date,
        )

    def line(self) -> str | None:
        fields = list(self.bronze_row()[:-1])
        for _ in range(self.pick([0, 0, 1, 2])):
            index = self.pick([0, 1, 2, 5, 8, 9, 10])
            fields[index] = self.pick(
                DATES if index == 1 else NUMERIC_STRINGS + HUGE_INTEGERS * (index < 8)
            )
        line = csv_record(fields, quote_all=self.mostly(False, True))
        malformed_lines = [line[:25], f"{line},", f"{line}\n", f'{line}"', f"\r{line}"]
        return self.mostly(
            line, None, "", " ", HEADER_LINE, HEADER_LINE.upper(), *malformed_lines
        )

    def request(self, request_id: int) -> tuple:
        pick = self.pick
        return (
            request_id,
            self.moment(),
            pick(URLS),
            pick(SOURCES),
            pick([None, STORE_DAYS[0]]),
            request_id % 9 == 0,
        )

    def response(self, url: str) -> tuple:
        status = self.mostly(200, 399, 400, None)
        wait_ms = self.mostly(0, 30000, 30001, None)
        return url, status, wait_ms, self.mostly(url.encode(), b"", None)

    def feed(self) -> bytes:
        pick = self.pick
        header = self.random.choices(HEADERS, k=pick([1, 3, 5, 7]))
        candidate_pools = [NUMERIC_STRINGS, NUMERIC_STRINGS[:8], TEXTS[1:-1]]
        pools = [
            DATES if name.lower() in ("date", "day") else pick(candidate_pools)
            for name in header
        ]
        records = [header] + [
            self.mostly([pick(pool) for pool in pools], ["end"])
            for _ in range(pick([0, 1, 6, 12]))
        ]
        text = "".join(
            csv_record(row, self.mostly(False, True)) + pick(["\n", "\r\n", "\n\r\n"])
            for row in records
        )
        prefix = self.mostly("", "\n", BYTE_ORDER_MARK, BYTE_ORDER_MARK * 2)
        text = prefix + self.mostly(text, text.rstrip("\r\n"), text[:-3], text + "\r")
        return self.mostly(
            text.encode(),
            text.encode("utf-16"),
            text.encode() + b"\xed\xa0\x80",
            b"",
            b"\n\n",
            b'""',
        )

    def landed_files(self) -> list[tuple]:
        paths = [
            f"files/{source}/{STORE_DAYS[0]}/{name}"
            for source in SOURCES[1:4]
            for name in FILENAMES[:8:2]
        ]
        paths += [
            "top.csv",
            "files/flat.csv",
            "other/tills/a/b/c/deep.csv",
            "files/tills/x.CSV",
            "files/tills/.csv",
        ]
        paths += [
            f"files/{self.pick(SOURCES[:4])}/2025-08-01/{index}.csv"
            for index in range(120)
        ]
        return [(path, self.moment(), self.feed()) for path in paths]

    def log_row(self, file: tuple) -> tuple:
        path, _, content = file
        return (
            self.mostly(
                f"{self.moment():%Y-%m-%dT%H:%M:%S}",
                "",
                "soon",
                "2025-02-30T00:00:00",
                "2025-08-02",
            ),
            "http-file",
            self.pick(SOURCES),
            self.pick(URLS[:9]),
            self.mostly(path, f"{path}.lost"),
            None,
            self.mostly(len(content), len(content) + 1),
            self.mostly(hashlib.sha256(content).hexdigest(), None, "0" * 64, "f" * 64),
            self.mostly("OK", "SKIP", "ok"),
            None,
        )

    def ledger_entry(self, entry_id: int) -> tuple:
        pick = self.pick
        amount = pick([None, *AMOUNTS])
        return (
            entry_id,
            pick(
                [
                    None,
                    datetime(2024, 12, 3),
                    datetime(1969, 12, 31, 23),
                    *[self.moment()] * 6,
                ]
            ),
            pick([None, *range(-1, 13)]),
            pick(TEXTS),
            pick([*AMOUNTS, 1e-7, 1.5e300]),
            None if amount is None else Decimal(f"{amount:.2f}"),
            pick([None, *NUMERIC_STRINGS]),
            pick(TEXTS),
            pick([None, [], [None], [""], ["a", "b"], ["b", "a"], ["a", None]]),
            pick([None, (None, None), ("web", None), ("web", 1), ("", 0)]),
        )
