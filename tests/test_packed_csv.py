"""The gzipped daily CSV table matches the uncompressed output at a fraction of the size."""

import gzip

import pytest

from ledgersift import settings
from ledgersift.plans.jobs import JobInputs, run_daily
from ledgersift.queries import jobs
from ledgersift.sources.dataset import Dataset
from ledgersift.sources.formats import GZIP_CSV
from ledgersift.sources.publishing import CatalogTable
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.ledgers import EDGE_CASE_KEYS, make_alerts_df


@pytest.fixture
def output(tmp_path, configure):
    configure({settings.QUERY_OUTPUT: tmp_path / "packed"})
    return tmp_path / "packed"


def read_decompressed_lines(output_dir):
    compressed = b"".join(file.read_bytes() for file in output_dir.glob("part-*"))
    decompressed = gzip.decompress(compressed)
    assert len(compressed) < len(decompressed) / 3
    return set(decompressed.splitlines())


def test_gzipped_daily_table_matches_uncompressed_output(
    spark, odd_dir, output, tmp_path
):
    assert_matches_sql(spark, odd_dir, jobs.daily_account_features)
    inputs = JobInputs(
        *map(Dataset(spark, odd_dir).path, ("transfers", "alerts", "fx_rates"))
    )
    run_daily(spark, inputs, f"{tmp_path}/plain")
    uncompressed = b"".join(
        file.read_bytes() for file in tmp_path.glob("plain/part-*.csv")
    )
    assert read_decompressed_lines(output) == set(uncompressed.splitlines())


def test_gzipped_table_is_readable_from_catalog(spark, tmp_path):
    rows = [(key, 1) for key in (*EDGE_CASE_KEYS, None)]
    table = CatalogTable(spark, str(tmp_path), "packed_under_test")
    table.replace(make_alerts_df(spark, rows), file_format=GZIP_CSV)
    assert_rows_equal(spark.table(table.name), rows)
    table.unregister()


def test_csv_reader_row_count_matches_report_after_rerun(
    spark, odd_dir, small_dir, output
):
    jobs.daily_feature_run_report(spark, odd_dir)
    report = jobs.daily_feature_run_report(spark, small_dir).first()
    assert (
        report.row_count
        == spark.read.csv(str(output), header=True).count()
        == len(read_decompressed_lines(output)) - 1
    )


def test_coverage_is_computed_from_committed_gzip_files(spark, odd_dir, output):
    assert_matches_sql(spark, odd_dir, jobs.published_daily_coverage)
    assert read_decompressed_lines(output)
