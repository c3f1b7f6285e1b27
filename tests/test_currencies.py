"""Tests for high-cardinality and arbitrary currency codes, and for rate tables of different sizes."""

import pytest
from pyarrow.dataset import dataset as arrow_dataset

from ledgersift import daily_account_features, full_account_features, schemas
from ledgersift.functions.currency_columns import exact_names
from ledgersift.operators.normalize import convert_currency
from ledgersift.plans import exports
from ledgersift.plans.jobs import JobInputs, publish_all
from ledgersift.queries import accounts, diagnostics, jobs
from ledgersift.queries import ledger as ledger_queries
from ledgersift.sources.dataset import Dataset
from ledgersift.sources.publishing import read_exported
from tests.comparing import assert_matches_sql, assert_rows_equal, index_by_key
from tests.ledgers import make_alerts_df, arrow_table, ledger, transfer, write_dataset

# Synthetic codes that resemble a helper column, a Spark variable substitution, and SQL syntax.
ADVERSARIAL_CODES = ["number", "${system:java.version}", "$'`.\\\U0001f600"]


def test_handles_1001_currency_codes_and_null(spark, tmp_path):
    rows = [
        transfer("A", "B", currency=code) for code in [*map(str, range(1001)), None]
    ]
    dataset_dir = write_dataset(tmp_path, transfers=rows)
    for query in (jobs.basic_account_features, ledger_queries.currency_indicators):
        assert_matches_sql(spark, dataset_dir, query)


def test_currency_codes_are_treated_as_literal_names(spark, tmp_path):
    rows = [
        transfer("A", None, currency=code)
        for n, code in enumerate(ADVERSARIAL_CODES, 1)
        for _ in range(n)
    ]
    dataset_dir = write_dataset(tmp_path, transfers=rows)
    for query in (ledger_queries.currency_indicators, accounts.account_currency_counts):
        assert_matches_sql(spark, dataset_dir, query)
    for build_features, period in (
        (daily_account_features, "so_far"),
        (full_account_features, "total"),
    ):
        (row,) = build_features(
            ledger(spark, rows), make_alerts_df(spark, [])
        ).collect()
        assert [
            row[f"sent_currency_{code}_{period}"] for code in ADVERSARIAL_CODES
        ] == [1, 2, 3]


@pytest.mark.parametrize("others", [0, 300])
def test_conversion_is_consistent_for_small_and_large_rate_tables(spark, others):
    def convert_with_rates(*usd_rates):
        rate_rows = [
            *((f"C{i}", 1.0) for i in range(others)),
            *(("USD", rate) for rate in usd_rates),
        ]
        return convert_currency(
            ledger(spark, [row]),
            spark.createDataFrame(arrow_table(schemas.RATES, rate_rows)),
        )

    row = transfer("A", "B", currency="USD")
    assert_rows_equal(convert_with_rates(30.0, 30.0), [(*row, 3000.0)])
    with pytest.raises(ValueError, match="several rates"):
        convert_with_rates(30.0, 31.0)


def write_mixed_case_ledger(output_dir):
    codes = ["USD", "usd", "usd", "usd_2", "usd_2", "usd_2", "type"]
    return write_dataset(
        output_dir, transfers=[transfer("A", None, currency=code) for code in codes]
    )


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_published_tables_preserve_exact_currency_codes(spark, tmp_path, file_format):
    data = Dataset(spark, write_mixed_case_ledger(tmp_path))
    inputs = JobInputs(data.path("transfers"), data.path("alerts"))
    tables = publish_all(spark, inputs, f"{tmp_path}/out", file_format=file_format)
    for kind, period in (("daily", "so_far"), ("full", "total")):
        files = sorted((tmp_path / "out" / kind).glob("part-*"))
        (written_row,) = arrow_dataset(files, format=file_format).to_table().to_pylist()
        assert [
            written_row[f"sent_currency_{code}_{period}"]
            for code in ("USD", "usd", "usd_2", "type")
        ] == [1, 2, 3, 1]
        for df in (tables[kind].read(), read_exported(spark, tables[kind].path)):
            assert exact_names(df.schema) == list(written_row)
            assert_rows_equal(
                df.filter(f"sent_currency_usd_2_{period} = 2"),
                [tuple(written_row.values())],
            )
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_wide_exports_and_feature_profile_preserve_currency_code_case(spark, tmp_path):
    dataset_dir = write_mixed_case_ledger(tmp_path)
    transfers = Dataset(spark, dataset_dir).transfers
    exports.export_currency_indicators(transfers, f"{tmp_path}/flags")
    exports.export_currency_counts(transfers, f"{tmp_path}/counts")
    flag_columns, count_columns = (
        arrow_dataset(tmp_path / name).schema.names for name in ("flags", "counts")
    )
    assert flag_columns[8:] == [
        "currency_USD",
        "currency_type_2",
        "currency_usd",
        "currency_usd_2",
    ]
    assert count_columns[1::4] == [
        f"sent_currency_{code}_total" for code in ("USD", "type", "usd", "usd_2")
    ]
    profile = index_by_key(
        diagnostics.full_feature_profile(spark, dataset_dir), "feature"
    )
    assert [profile[name].max_value for name in count_columns[1::4]] == [1, 1, 2, 3]
