"""Test CSV reads with many small input splits against Python's csv module. All rows are synthetic."""

import csv
import gzip
import io
import random
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from ledgersift import full_account_features, read_alerts, read_transactions, schemas
from ledgersift.plans import jobs
from ledgersift.sources.dataset import Dataset
from tests.comparing import assert_rows_equal, collect_rows
from tests.ledgers import read_rows


def to_csv_bytes(rows, columns=schemas.ALERTS, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows([list(columns), *rows])
    return buffer.getvalue().encode()


def reference_alerts(content):
    rows = csv.DictReader(io.StringIO(content.decode("utf-8-sig").lstrip(), newline=""))
    return [(row["acct"], int(row["event_date"])) for row in rows]


@pytest.fixture
def splits_of(configure):
    def set_split_size(size):
        configure(
            {
                "spark.sql.files.maxPartitionBytes": size,
                "spark.sql.files.openCostInBytes": 0,
            }
        )

    return set_split_size


def test_large_file_with_multiline_record_is_parsed_in_parallel(
    spark, tmp_path, splits_of
):
    splits_of(16_384)
    rows = [(f"account {i}", i) for i in range(20_000)]
    rows[9_000] = ("two\nlines", 1)
    (tmp_path / "large.csv").write_bytes(to_csv_bytes(rows))
    alerts = read_alerts(spark, str(tmp_path))
    rows_per_task = [
        pq.read_metadata(urlparse(file).path).num_rows for file in alerts.inputFiles()
    ]
    assert len(rows_per_task) > 20 and max(rows_per_task) < len(rows) / 10
    assert_rows_equal(alerts, rows)


@pytest.mark.parametrize(
    "dialect",
    [{}, {"lineterminator": "\n", "quoting": csv.QUOTE_ALL}],
    ids=["CRLF", "LF"],
)
def test_multiline_records_are_reassembled_across_splits(
    spark, tmp_path, splits_of, large_plans, dialect
):
    splits_of(1_500)
    rng, rows = random.Random(1), []
    for name in ("a", "b [1]"):
        tokens = [
            "\n",
            "\n",
            "\r\n",
            "\r",
            '"',
            ",",
            " ",
            "é",
            "x,1",
            "acct,event_date",
            "\\",
            "#",
        ]
        file_rows = [
            ("".join(rng.choices(tokens, k=rng.randint(1, 7))), i) for i in range(500)
        ]
        file_rows.insert(250, ("not,a record\n" * 400, -1))
        (tmp_path / f"{name}.csv").write_bytes(to_csv_bytes(file_rows, **dialect))
        rows += file_rows
    assert_rows_equal(read_alerts(spark, str(tmp_path)), rows)


def test_irregular_quotes_headers_and_line_endings_do_not_drop_records(
    spark, tmp_path, splits_of
):
    splits_of(40)
    contents = [
        b'acct,event_date\n5" pipe,1\nplain,2\n12",3\n"two\nlines",4\n',
        b'acct,event_date\n"two\nlines",5\nplain,6\n\n"last\nline",7',
        b'acct,event_date\r"two\nlines",8\rplain,9\r',
        b'"long\nname",acct,event_date\nx,"two\nlines",10\n',
        b'\xef\xbb\xbfevent_date,acct\n11,"two\nlines"\n',
        b'\nacct,event_date\n"two\nlines",12\n',
        b'memo,acct,event_date\n5" pipe,"two\nlines",13\n',
    ]
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(contents[1]))
    expected = [
        row for content in [*contents, contents[1]] for row in reference_alerts(content)
    ]
    assert_rows_equal(read_alerts(spark, str(tmp_path)), expected)


def test_file_with_unmatched_quote_remains_splittable(spark, tmp_path, splits_of):
    splits_of(2_048)
    content = b'acct,event_date\n5" pipe,1\n' + b"plain,2\n" * 5_000
    (tmp_path / "large.csv").write_bytes(content)
    alerts = read_alerts(spark, str(tmp_path / "large.csv"))
    assert alerts.rdd.getNumPartitions() > 10
    assert_rows_equal(alerts, reference_alerts(content))


def test_multiline_records_preserve_partition_columns(spark, tmp_path):
    for day in (3, 4):
        (tmp_path / f"event_date={day}").mkdir()
        (tmp_path / f"event_date={day}" / "list.csv").write_text(
            f'acct\n"two\nlines"\nday {day}\n'
        )
    assert_rows_equal(
        read_alerts(spark, str(tmp_path)),
        [("two\nlines", 3), ("day 3", 3), ("two\nlines", 4), ("day 4", 4)],
    )


def write_csv_copies(source_dir, output_dir):
    for name, columns in (("transfers", schemas.TRANSFERS), ("alerts", schemas.ALERTS)):
        rows = (row[::-1] for row in read_rows(source_dir, name))
        (output_dir / f"{name}.csv").write_bytes(to_csv_bytes(rows, reversed(columns)))
    return jobs.JobInputs(f"{output_dir}/transfers.csv", f"{output_dir}/alerts.csv")


def test_csv_round_trip_reads_empty_fields_as_null(spark, data_dir, tmp_path):
    inputs = write_csv_copies(data_dir, tmp_path)
    tables = {
        "transfers": read_transactions(spark, inputs.transactions),
        "alerts": read_alerts(spark, inputs.alerts),
    }
    for name, df in tables.items():
        assert_rows_equal(
            df,
            [
                tuple(None if value == "" else value for value in row)
                for row in read_rows(data_dir, name)
            ],
        )


def test_full_job_output_matches_for_csv_and_parquet_inputs(spark, small_dir, tmp_path):
    data = Dataset(spark, small_dir)
    published_df = jobs.run_full(
        spark, write_csv_copies(small_dir, tmp_path), f"{tmp_path}/out", as_of=90
    ).table.read()
    assert_rows_equal(
        published_df,
        collect_rows(full_account_features(data.transfers, data.alerts, as_of=90)),
    )
