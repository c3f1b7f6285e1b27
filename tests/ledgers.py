"""Small test ledgers. All accounts and amounts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ledgersift import schemas
from ledgersift.sources.dataset import TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
}

# Ten transfers on the boundaries of the night hours, the burst gap, midnight and the recency windows.
EXAMPLE_TRANSFERS = [
    ("A", "B", "N", 1000.0, 1, "01:00:00", "TWD", "01"),
    ("A", "B", "N", 100.0, 1, "01:30:00", "USD", "03"),
    ("B", "C", "N", 2000.0, 1, "02:30:00", "TWD", "03"),
    ("B", "C", "UNK", 5000.0, 1, "06:00:00", "JPY", "UNK"),
    ("B", "B", "Y", 500.0, 10, "05:59:59", "TWD", "02"),
    ("B", "D", "N", 300.0, 12, "00:59:59", "TWD", "02"),
    ("A", "B", "N", 700.0, 33, "23:59:59", "TWD", "01"),
    ("B", "C", "N", 700.0, 34, "00:00:01", "TWD", "01"),
    ("D", "B", "N", 50.0, 40, "12:00:00", "XXX", "04"),
    ("B", "C", "Y", 4000.0, 40, "12:00:00", "TWD", "04"),
]
EXAMPLE_ALERTS = [("B", 1), ("B", 1), ("C", 2), ("Z", 40)]

# Keys that differ only in case or whitespace, need CSV quoting, or sort differently in UTF-16.
EDGE_CASE_KEYS = [
    "",
    " ",
    "hub ",
    "HUB",
    'q"uo,te',
    "two\nlines",
    "#1",
    "null",
    "back\\",
    "～",
    "\U0001f600",
]


def transfer(
    sender: str | None,
    receiver: str | None,
    day: int = 1,
    clock: str = "12:00:00",
    amount: float | None = 100.0,
    currency: str | None = "TWD",
    flag: str | None = "N",
    channel: str = "01",
) -> tuple:
    return sender, receiver, flag, amount, day, clock, currency, channel


def clock_at(seconds: int) -> str:
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


def timestamp_of(row: Sequence) -> int:
    hours, minutes, seconds = map(int, row[5].split(":"))
    return row[4] * 86_400 + hours * 3600 + minutes * 60 + seconds


def arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()})
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def ledger(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schemas.TRANSFERS, rows))


def make_alerts_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schemas.ALERTS, rows))


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write every input table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            arrow_table(columns, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()
    ]


def _make_edge_case_transfers(
    rng: random.Random, accounts: list[str], days: Sequence[int], min_rows: int
) -> list[tuple]:
    def sample_account() -> str | None:
        return rng.choices(["hub", None, rng.choice(accounts)], [33, 3, 64])[0]

    edge_seconds = [0, 1, 3599, 3600, 7200, 21_599, 21_600, 86_399]
    edge_amounts = [None, 0.0, -20.0, 1000.0, 1000.0, 4000.0, 0.005]
    currencies = ["TWD", "USD", "usd", "JPY", "X.`Y' Z", "type", None]
    rows = []
    while len(rows) < min_rows:
        sender = sample_account()
        row = transfer(
            sender,
            sender if rng.random() < 0.04 else sample_account(),
            day=rng.choice(days),
            clock=clock_at(rng.choice([*edge_seconds, rng.randrange(86_400)])),
            amount=rng.choice([*edge_amounts, round(rng.lognormvariate(7, 3), 2)]),
            currency=rng.choices(currencies, [20, 3, 1, 2, 1, 1, 2])[0],
            flag=rng.choices(["N", "Y", "UNK", "y", "Y ", None], [20, 1, 3, 1, 1, 1])[
                0
            ],
            channel=rng.choice(["01", "03", "3", "UNK", "999999999"]),
        )
        rows += [row] * rng.choices([1, 2, 9], [30, 2, 1])[0]
    rng.shuffle(rows)
    return rows


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Build a dataset with nulls, duplicates, ties, unusual keys and codes, and a hot key on a third of all legs."""
    rng = random.Random(7)
    accounts = [f"acct{i:02d}" for i in range(45)] + EDGE_CASE_KEYS
    days = [
        -3,
        0,
        1,
        2,
        3,
        7,
        8,
        29,
        30,
        31,
        61,
        62,
        63,
        64,
        65,
        86,
        87,
        88,
        90,
        93,
        94,
    ]
    transfers = _make_edge_case_transfers(rng, accounts, days, 900)
    transfers += [
        transfer("lone", None, 8),
        transfer(None, "unvalued", 94, amount=None, currency=None),
    ]
    feed_transfers = _make_edge_case_transfers(
        rng, [*accounts[10:], "new1", "new2"], [2, 50, 94, 95, 96, 97], 150
    )
    feed = [(3 * i, 97, *row) for i, row in enumerate(feed_transfers)]
    feed += rng.choices(feed, k=20) + [feed[0]] * 60
    rng.shuffle(feed)
    alerts = [
        (rng.choice(accounts), rng.choice([*days, 45, 96, 125, 126])) for _ in range(16)
    ]
    alerts += [
        alerts[0],
        (None, 5),
        ("stranger", 20),
        ("hub", 64),
        ("hub", 96),
        ("", 95),
        ("lone", 2),
    ]
    files = [
        ["h", "a", "b"],
        ["h", "b", "a"],
        ["h", "a", "b", "b"],
        ["a", "h", "b"],
        ["h"],
        ["h"],
        ["h", ""],
    ]
    lines = [
        (file_id, n, line)
        for file_id, file in enumerate(files)
        for n, line in enumerate(file, start=1)
    ]
    lines += [(20, 2, "h"), (21, 5, "h")]
    return {
        "transfers": transfers,
        "alerts": alerts,
        "fx_rates": [("TWD", 1.0), ("USD", 30.75), ("JPY", 0.25)],
        "transfer_feed": feed,
        "transfer_lines": lines,
    }
