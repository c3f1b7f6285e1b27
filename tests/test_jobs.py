"""End-to-end job tests, from CSV inputs to published tables."""

import csv
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgersift import cli, read_alerts, read_transactions, schemas
from ledgersift.operators.bounds import LedgerBounds, filter_as_of
from ledgersift.plans import exports, jobs
from ledgersift.sources.dataset import Dataset
from ledgersift.sources.files import MissingColumnsError
from ledgersift.sources.publishing import ExportedTable
from ledgersift.sources.tables import Table
from tests.comparing import assert_rows_equal, index_by_key
from tests.ledgers import (
    EXAMPLE_ALERTS,
    EXAMPLE_TRANSFERS,
    make_alerts_df,
    ledger,
    transfer,
)


def write_csv(path, columns, rows):
    """Write a CSV file with the columns reversed and an extra leading column that requires quoting."""
    with open(path, "w", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(["memo", *reversed(list(columns))])
        writer.writerows(['a "quoted",\ntext', *reversed(row)] for row in rows)
    return str(path)


def read_csv_output(output_dir):
    parts = (
        part.read_text().splitlines() for part in Path(output_dir).glob("part-*.csv")
    )
    return [row for lines in parts for row in csv.DictReader(lines)]


def write_csv_inputs(input_dir, transfers=EXAMPLE_TRANSFERS, alerts=EXAMPLE_ALERTS):
    return jobs.JobInputs(
        write_csv(input_dir / "transactions.csv", schemas.TRANSFERS, transfers),
        write_csv(input_dir / "alerts.csv", schemas.ALERTS, alerts),
    )


def run_command(capsys, command, inputs, output_dir, *options):
    path_args = [
        "--transactions",
        inputs.transactions,
        "--alerts",
        inputs.alerts,
        "--output",
        str(output_dir),
    ]
    cli.main([command, *path_args, *options])
    return capsys.readouterr().out.splitlines()


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    rows = [
        *EXAMPLE_TRANSFERS,
        transfer(None, "007 ", amount=None, currency=None, flag=None),
    ]
    inputs = write_csv_inputs(tmp_path, [*rows, transfer("A", "B", amount="NaN")])
    assert_rows_equal(
        read_transactions(spark, inputs.transactions),
        [*rows, transfer("A", "B", amount=None)],
    )
    assert_rows_equal(read_alerts(spark, inputs.alerts), EXAMPLE_ALERTS)


def test_csv_headers_are_resolved_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("acct,event_date\n1,2\n")
    (tmp_path / "b [50%].csv").write_text("event_date,acct\n3,4\n")
    (tmp_path / "c.csv").write_text('acct,event_date\n"two\nlines",5\n')
    (tmp_path / "d.csv").write_bytes(
        b'memo,acct,event_date\r\n"a ""b""\r\nacct,c",6,7\r\n'
    )
    (tmp_path / "empty.csv").write_text("")
    assert_rows_equal(
        read_alerts(spark, str(tmp_path)),
        [("1", 2), ("4", 3), ("two\nlines", 5), ("6", 7)],
    )
    (tmp_path / "e.csv").write_text("account,event_date\n8,9\n")
    with pytest.raises(MissingColumnsError, match="acct"):
        read_alerts(spark, str(tmp_path))


def test_plain_csv_stays_splittable_alongside_multiline_csv(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 4096,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    (tmp_path / "large.csv").write_text(
        "acct,event_date\n" + '"quoted acct",1\n' * 5000
    )
    (tmp_path / "broken.csv").write_text('acct,event_date\n"two\nlines",5\n')
    alerts = read_alerts(spark, str(tmp_path))
    assert alerts.rdd.getNumPartitions() > 10
    assert_rows_equal(alerts, [("quoted acct", 1)] * 5000 + [("two\nlines", 5)])


def test_basic_command_uses_default_rates_and_overwrites_output(
    spark, tmp_path, capsys
):
    inputs = write_csv_inputs(tmp_path)
    (output_dir,) = run_command(capsys, "basic", inputs, tmp_path / "out")
    assert {row["acct"]: row["total_sent_twd"] for row in read_csv_output(output_dir)}[
        "A"
    ] == "4942.0"
    rates_path = write_csv(
        tmp_path / "rates.csv", schemas.RATES, [("TWD", 1), ("USD", 30)]
    )
    run_command(capsys, "basic", inputs, output_dir, "--rates", rates_path)
    assert (
        index_by_key(ExportedTable(spark, output_dir).read())["A"].total_sent_twd
        == 4700
    )
    assert (
        index_by_key(spark.read.csv(output_dir, header=True))["A"].total_sent_twd
        == "4700.0"
    )


def test_daily_command_writes_currency_columns_and_prints_report(
    spark, tmp_path, capsys
):
    report, output_dir = run_command(
        capsys, "daily", write_csv_inputs(tmp_path), tmp_path / "out"
    )
    rows = read_csv_output(output_dir)
    assert len(rows) == 13
    assert list(rows[0])[-3:] == [
        f"{prefix}_currency_XXX_so_far" for prefix in ("sent", "received", "total")
    ]
    codes = ["TWD", "USD", "JPY", "XXX"]
    usage = {
        code: sum(int(row[f"total_currency_{code}_so_far"]) for row in rows)
        for code in codes
    }
    assert json.loads(report) == {
        "row_count": 13,
        "feature_count": 36,
        "alert_days": 1,
        "alert_rate": pytest.approx(1 / 13),
        "currencies": sorted(codes, key=lambda code: (-usage[code], code)),
        "usage_totals": sorted(usage.values(), reverse=True),
    }


def test_full_command_reports_as_of_cutoff(spark, tmp_path, capsys):
    report, _ = run_command(
        capsys, "full", write_csv_inputs(tmp_path), tmp_path / "out", "--as-of", "1"
    )
    assert json.loads(report) == {
        "cutoff_day": 1,
        "transfer_count": 4,
        "currency_count": 4,
        "account_count": 3,
        "feature_count": 94,
        "label_mode": "prediction",
        "flagged_accounts": 1,
        "positives": 1,
        "positive_rate": pytest.approx(1 / 3),
    }


def test_query_and_list_commands(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "ledger_input_profile",
            f"--data={small_dir}",
            f"--output={tmp_path}",
            "--format=csv",
        ]
    )
    (profile,) = read_csv_output(capsys.readouterr().out.strip())
    assert int(profile["transfer_count"]) == Dataset(spark, small_dir).transfers.count()
    cli.main(["list"])
    assert "account_degrees: Distinct senders and recipients" in capsys.readouterr().out


@pytest.mark.parametrize(
    "fault",
    [{"day": "17.5"}, {"clock": "25:00:00"}, {"channel": "web"}, {"amount": "1,250"}],
    ids=str,
)
def test_unparseable_value_fails_job_even_if_unused(spark, tmp_path, fault):
    inputs = write_csv_inputs(
        tmp_path, [*EXAMPLE_TRANSFERS, transfer(None, None, **fault)]
    )
    with pytest.raises(Exception, match="Unparseable"):
        jobs.run_basic(spark, inputs, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("day", ["soon", None])
def test_unparseable_alert_day_fails(spark, tmp_path, day):
    with pytest.raises(Exception, match="Unparseable event_date"):
        write_csv_inputs(tmp_path, alerts=[("A", day)]).load(spark)


def test_cutoff_filter_prunes_date_partitions(spark, tmp_path, capsys):
    ledger(spark, EXAMPLE_TRANSFERS).write.partitionBy("txn_date").parquet(
        f"{tmp_path}/ledger"
    )
    first_day_df = filter_as_of(read_transactions(spark, f"{tmp_path}/ledger"), 1)
    assert_rows_equal(first_day_df, EXAMPLE_TRANSFERS[:4])
    first_day_df.explain()
    assert re.search(r"PartitionFilters: \[[^]]*<= 1", capsys.readouterr().out)


def test_missing_column_fails_before_anything_is_written(spark, tmp_path):
    inputs = write_csv_inputs(tmp_path)
    Path(inputs.alerts).write_text("acct,day\nA,1\n")
    with pytest.raises(MissingColumnsError, match="event_date"):
        jobs.run_all(spark, inputs, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_interrupted_run_resumes_and_changed_inputs_trigger_rebuild(
    spark, tmp_path, stop_before_publishing
):
    inputs = write_csv_inputs(tmp_path)
    output_dir = str(tmp_path / "out")

    def get_write_counts():
        return [
            len(ExportedTable(spark, f"{output_dir}/{name}").history())
            for name in ("basic", "daily", "full")
        ]

    with stop_before_publishing("/daily/"):
        jobs.run_all(spark, inputs, output_dir)
    assert get_write_counts() == [1, 0, 0]
    summary_df = jobs.run_all(spark, inputs, output_dir)
    assert_rows_equal(
        summary_df,
        [
            ("basic", 4, 9, 2, 0.5),
            ("daily", 13, 36, 1, 1 / 13),
            ("full", 4, 94, 2, 0.5),
        ],
    )
    assert get_write_counts() == [1, 1, 1]
    with stop_before_publishing("/daily/"):
        jobs.run_all(
            spark, write_csv_inputs(tmp_path, EXAMPLE_TRANSFERS[:2]), output_dir
        )
    assert get_write_counts() == [2, 1, 1]


def test_export_file_names_sort_chronologically(spark, odd_dir, tmp_path):
    transfers_df = Dataset(spark, odd_dir).transfers
    export = exports.export_chronologically(transfers_df, str(tmp_path))
    files = sorted(Path(export.path).glob("part-*"))
    timestamps = [
        (row["txn_date"], row["txn_time"])
        for file in files
        for row in pq.read_table(file).to_pylist()
    ]
    assert len(files) > 1
    assert len(timestamps) == transfers_df.count()
    assert timestamps == sorted(timestamps)


def test_backfill_rerun_overwrites_only_requested_snapshot(spark, tmp_path):
    transfers_df = ledger(spark, EXAMPLE_TRANSFERS)
    output_dir = str(tmp_path)
    exports.backfill_snapshots(
        transfers_df, make_alerts_df(spark, []), output_dir, cutoffs=[10, 30]
    )
    exports.backfill_snapshots(
        transfers_df, make_alerts_df(spark, [("A", 35)]), output_dir, cutoffs=[30]
    )
    labels = [
        index_by_key(Table(spark, f"{output_dir}/cutoff_{day}").read())["A"].is_alert
        for day in (10, 30)
    ]
    assert labels == [0, 1]
    assert exports.get_periodic_cutoffs(LedgerBounds(-31, 60)) == [-30, 0, 30, 60]


def test_wide_currency_counts_cover_every_account(spark, tmp_path):
    rows = [transfer("A", "B", 1, currency="USD"), transfer("A", "A", 9)]
    rows.append(transfer("C", None, 9, currency=None))
    exports.export_currency_counts(ledger(spark, rows), str(tmp_path))
    wide_df = ExportedTable(spark, str(tmp_path)).read()
    assert wide_df.columns[1:5] == [
        "sent_currency_TWD_total",
        "received_currency_TWD_total",
        "total_currency_TWD_total",
        "total_currency_TWD_last_7d",
    ]
    assert_rows_equal(
        wide_df,
        [("A", 1, 1, 2, 2, 1, 0, 1, 0), ("B", 0, 0, 0, 0, 0, 1, 1, 0), ("C", *[0] * 8)],
    )
