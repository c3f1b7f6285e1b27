"""Tests that streaming results match batch results despite out-of-order data, restarts and crashes."""

import os
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from ledgersift.operators.labels import label_accounts
from ledgersift.operators.legs import get_distinct_accounts
from ledgersift.queries import streams
from ledgersift.sources.dataset import TABLES, Dataset
from ledgersift.sources.files import read_stream
from ledgersift.streaming import bursts, fan_in, features, lateness
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.ledgers import arrow_table, read_rows, transfer, write_dataset


class FileStreamSource:
    """A directory-backed streaming source that delivers a table's rows as one file per micro-batch."""

    def __init__(self, spark, folder, table):
        self.folder = folder / "inbox"
        self.columns = TABLES[table]
        self.folder.mkdir()
        self.stream = read_stream(
            spark, str(self.folder), self.columns, files_per_batch=1
        )

    def deliver(self, rows):
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(arrow_table(self.columns, rows), self.folder / file_name)


def run_with_crash_and_restart(source, rows, job_factory, stop_before_publishing):
    """Run two micro-batches, crash before the second is published, then restart with a third."""
    source.deliver(rows[0::3])
    source.deliver(rows[1::3])
    with stop_before_publishing("/table/00000002"):
        job_factory().catch_up()
    source.deliver(rows[2::3])
    return job_factory().catch_up()


def test_lateness_audit_with_load_days_out_of_order(
    spark, odd_dir, tmp_path, stop_before_publishing
):
    messages = [
        (msg_id, 95 + msg_id % 4, *rest)
        for msg_id, _, *rest in read_rows(odd_dir, "transfer_feed")
    ]
    folder = write_dataset(
        tmp_path / "data",
        transfers=read_rows(odd_dir, "transfers"),
        transfer_feed=messages,
    )
    source = FileStreamSource(spark, tmp_path, "transfer_feed")
    dataset = Dataset(spark, folder)
    result_df = run_with_crash_and_restart(
        source,
        messages,
        lambda: lateness.late_transfer_audit(
            source.stream, dataset.transfers, str(tmp_path)
        ),
        stop_before_publishing,
    )
    assert_matches_sql(spark, folder, streams.stream_late_transfer_audit, result_df)


def test_late_row_merges_two_burst_sessions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "transfers")
    job = bursts.burst_sessions(source.stream, str(tmp_path))
    txn_times = ("00:00:00", "00:59:59", "01:59:59", "02:00:00")
    source.deliver([transfer("A", None, 0, txn_time) for txn_time in txn_times])
    assert_rows_equal(
        job.catch_up().select("start_time", "end_time"), [(0, 3599), (7199, 7200)]
    )
    source.deliver([transfer(None, "A", 0, "01:00:00")])
    assert_rows_equal(job.catch_up(), [("A", 0, 7200, 4, 1, 400.0, 100.0)])


def test_late_row_updates_earlier_and_later_fan_in_windows(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "transfers")
    job = fan_in.fan_in_windows(source.stream, str(tmp_path), days=3, min_senders=2)
    source.deliver(
        [transfer(sender, "M", day) for sender, day in zip("ABCD", (7, 8, 12, 13))]
    )
    source.deliver([transfer("C", "M", 10)])
    windows_df = job.catch_up().select(
        "window_end_day", "sender_count", "received_count"
    )
    assert_rows_equal(
        windows_df, [(8, 2, 2), (9, 2, 2), (10, 2, 2), (13, 2, 2), (14, 2, 2)]
    )
    source.deliver([transfer("B", "M", 10)])
    updated_df = (
        job.catch_up()
        .select(windows_df.columns)
        .filter("window_end_day BETWEEN 9 AND 13")
    )
    assert_rows_equal(
        updated_df, [(9, 2, 2), (10, 2, 3), (11, 2, 2), (12, 2, 3), (13, 2, 2)]
    )


def test_late_row_retracts_new_currency_event(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "transfers")
    job = features.new_currency_use(source.stream, str(tmp_path))
    source.deliver([transfer("A", None, 1), transfer("A", None, 2, currency="USD")])
    assert_rows_equal(job.catch_up().select("currency_type"), [("USD",)])
    source.deliver([transfer("A", None, 1, currency="USD")])
    assert job.catch_up().isEmpty()
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
