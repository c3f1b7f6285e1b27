"""Tests for CSV extract ingestion. The corrupt lines are synthetic test data."""

import csv
import re
from collections import Counter

import pytest

from ledgersift import schemas
from ledgersift.operators.extracts import parse_transfer_extracts
from ledgersift.plans import ingest
from ledgersift.queries import ledger as queries
from ledgersift.sources.tables import Table
from tests.comparing import assert_rows_equal, index_by_key
from tests.ledgers import make_alerts_df, arrow_table, read_rows

HEADER = ",".join([*schemas.TRANSFERS, "memo"])
VALID_LINE = "A,B,N,10.5,7,01:02:03,TWD,03,"
EXPECTED_REJECT_REASONS = {
    VALID_LINE: None,
    '"A,1","B ""x""","",,"007","23:59:59",usd,UNK,""': None,
    VALID_LINE + '"' + 'long, ""quoted"" 楮 ' * 5000 + '"': None,
    "": "malformed",
    VALID_LINE + ",": "malformed",
    VALID_LINE[:-1]: "malformed",
    VALID_LINE + '"open': "malformed",
    VALID_LINE + '"closed"early': "malformed",
    VALID_LINE + 'stray"quote': "malformed",
    HEADER: "bad_amount",
    'A,B,N,"1,250",x,x,TWD,x,': "bad_amount",
    "A,B,N, 1,7,01:02:03,TWD,03,": "bad_amount",
    "A,B,N,1e3,7,01:02:03,TWD,03,": "bad_amount",
    "A,B,N,-1,17.5,x,TWD,x,": "bad_date",
    "A,B,N,1,１,01:02:03,TWD,03,": "bad_date",
    "A,B,N,1,1234567890,01:02:03,TWD,03,": "bad_date",
    "A,B,N,1,7\r,01:02:03,TWD,03,": "bad_date",
    "A,B,N,1,7,24:00:00,TWD,x,": "bad_time",
    "A,B,N,1,7,1:02:03,TWD,03,": "bad_time",
    "A,B,N,1,7,01:02:03,TWD,,": "bad_channel",
}
PATTERNS = {
    "txn_amt": ("bad_amount", r"(-?\d+(\.\d+)?)?"),
    "txn_date": ("bad_date", r"\d{1,9}"),
    "txn_time": ("bad_time", r"([01]\d|2[0-3])(:[0-5]\d){2}"),
    "channel_type": ("bad_channel", r"UNK|\d{1,9}"),
    "acct": ("bad_account", r".+"),
    "event_date": ("bad_date", r"\d{1,9}"),
}


def make_lines_df(spark, files):
    numbered_lines = (
        (file_id, n, line)
        for file_id, lines in files.items()
        for n, line in enumerate(lines, 1)
    )
    rows = [row for row in numbered_lines if None not in row]
    return spark.createDataFrame(arrow_table(schemas.EXTRACT_LINES, rows))


def parse_in_python(lines, columns):
    headers = {
        file_id: next(csv.reader([line]))
        for file_id, line_no, line in lines
        if line_no == 1
    }
    converters = {"string": str, "int": int, "double": float}
    accepted, rejected = [], []
    for file_id, line_no, line in (row for row in lines if row[1] > 1):
        header = headers.get(file_id, [])
        try:
            record = dict(
                zip(header, next(csv.reader([line], strict=True)), strict=True)
            )
            checks = (
                (record.get(name, ""), *PATTERNS[name])
                for name in columns
                if name in PATTERNS
            )
            errors = [
                reason
                for value, reason, pattern in checks
                if not re.fullmatch(pattern, value, re.ASCII)
            ]
        except (ValueError, csv.Error):
            errors = ["malformed"]
        if any(header.count(name) != 1 for name in columns):
            errors = ["bad_header"]
        if errors:
            rejected.append((file_id, line_no, errors[0], line))
        else:
            values = (
                converters[dtype](record[name]) if record[name] else None
                for name, dtype in columns.items()
            )
            accepted.append((file_id, line_no, *values))
    return accepted, rejected


def test_sample_extracts_match_python_csv_parser(spark, medium_dir):
    accepted, rejected = parse_in_python(
        read_rows(medium_dir, "transfer_lines"), schemas.TRANSFERS
    )
    assert_rows_equal(queries.load_transfer_extracts(spark, medium_dir), accepted)
    assert_rows_equal(queries.quarantine_transfer_lines(spark, medium_dir), rejected)


def test_sample_alert_extracts_match_python_csv_parser(spark, medium_dir):
    accepted, _ = parse_in_python(read_rows(medium_dir, "alert_lines"), schemas.ALERTS)
    delivery_counts = Counter(row[2:] for row in accepted)
    existing_alerts = {
        row for row in read_rows(medium_dir, "alerts") if row[0] is not None
    }
    expected = [
        (*alert, delivery_counts[alert], alert not in existing_alerts)
        for alert in existing_alerts | set(delivery_counts)
    ]
    assert_rows_equal(queries.merge_alert_extracts(spark, medium_dir), expected)


def test_reject_reason_is_first_failed_validation(spark, large_plans):
    wrong_case_header = HEADER.replace("txn_date", "TXN_DATE")
    duplicate_column_header = HEADER.replace("memo", "to_acct")
    bad_headers = [None, wrong_case_header, duplicate_column_header, HEADER + '"']
    files = {
        0: [HEADER, *EXPECTED_REJECT_REASONS],
        **{n: [header, VALID_LINE] for n, header in enumerate(bad_headers, 1)},
    }
    parsed = index_by_key(
        parse_transfer_extracts(make_lines_df(spark, files)), "file_id", "line_no"
    )
    assert [
        parsed[0, n].reason for n in range(2, len(EXPECTED_REJECT_REASONS) + 2)
    ] == list(EXPECTED_REJECT_REASONS.values())
    assert [parsed[n, 2].reason for n in range(1, 5)] == ["bad_header"] * 4
    assert parsed[0, 3][4:] == ("A,1", 'B "x"', None, None, 7, "23:59:59", "usd", "UNK")


@pytest.mark.parametrize("stopped_at", ["/quarantine/", "/file_counts/"])
def test_files_are_loaded_exactly_once_after_interruption(
    spark, tmp_path, stop_before_publishing, stopped_at
):
    files = {1: [HEADER, VALID_LINE, VALID_LINE, ""], 2: [HEADER]}
    with stop_before_publishing(stopped_at):
        ingest.load_transfer_extracts(make_lines_df(spark, files), str(tmp_path))
    for _ in range(2):
        store = ingest.load_transfer_extracts(
            make_lines_df(spark, {**files, 3: files[1]}), str(tmp_path)
        )
    assert_rows_equal(
        store.accepted.read().select("file_id", "line_no"),
        [(1, 2), (1, 3), (3, 2), (3, 3)],
    )
    assert_rows_equal(
        store.quarantine.read(), [(1, 4, "malformed", ""), (3, 4, "malformed", "")]
    )
    assert_rows_equal(store.file_counts.read(), [(1, 2, 1), (2, 0, 0), (3, 2, 1)])


def test_merge_alert_extracts_is_idempotent(spark, tmp_path):
    lines = make_lines_df(
        spark, {1: ["event_date,acct", "007,A", "7,A", "8,A", '9,""', "soon,B"]}
    )
    alerts = make_alerts_df(spark, [("A", 7), ("A", 7), ("C", 1), (None, 2)])
    for _ in range(2):
        merged = ingest.merge_alert_extracts(lines, alerts, str(tmp_path))
        assert_rows_equal(
            merged.read(), [("A", 7, 2, False), ("A", 8, 1, True), ("C", 1, 0, False)]
        )
    quarantine_df = Table(spark, f"{tmp_path}/quarantine").read()
    assert_rows_equal(quarantine_df.select("reason"), [("bad_account",), ("bad_date",)])
