"""Tests for the per-row cost of building and writing the daily feature table."""

import pyarrow.parquet as pq

from ledgersift import daily_account_features
from ledgersift.sources.formats import write_files
from tests.ledgers import EXAMPLE_ALERTS, EXAMPLE_TRANSFERS, make_alerts_df, ledger


def test_legs_are_sorted_for_counterparties_without_extra_currency_sort(spark, plan_of):
    plan = plan_of(
        daily_account_features(
            ledger(spark, EXAMPLE_TRANSFERS), make_alerts_df(spark, EXAMPLE_ALERTS)
        )
    )
    assert plan.count("row_number()") == 1


def test_wide_table_dictionary_encodes_only_low_cardinality_columns(spark, tmp_path):
    count_exprs = [f"id % 5 AS count{i}" for i in range(40)]
    write_files(
        spark.range(0, 40_000, 1, 1).selectExpr("double(id DIV 4)", *count_exprs),
        f"{tmp_path}/wide",
        "parquet",
    )
    (file,) = tmp_path.glob("wide/part-*")
    row_group = pq.read_metadata(file).row_group(0)
    assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [False, True]
