"""Tests that the query plans for writing legs and aggregating them by account keep per-row overhead low."""

from pyspark.sql import DataFrameWriter

from ledgersift.plans.feature_tables import full_table
from ledgersift.plans.prepared import PreparedLedger
from tests.ledgers import EXAMPLE_ALERTS, EXAMPLE_TRANSFERS, make_alerts_df, ledger


def test_bucketed_write_sorts_legs_by_account_only(spark, tmp_path, monkeypatch):
    plans = []
    original_insert = DataFrameWriter.insertInto

    def explain_and_insert(writer, table_name):
        writer._df.createOrReplaceTempView("inserted_legs")
        plans.append(
            spark.sql(f"EXPLAIN INSERT INTO {table_name} TABLE inserted_legs").first()[
                0
            ]
        )
        spark.catalog.dropTempView("inserted_legs")
        original_insert(writer, table_name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", explain_and_insert)
    PreparedLedger.of(ledger(spark, EXAMPLE_TRANSFERS)).store(str(tmp_path), buckets=2)
    (sort_node,) = (
        line for plan in plans for line in plan.splitlines() if "Sort [" in line
    )
    assert sort_node.count("ASC") == 1 and "Sort [acct" in sort_node


def test_account_lists_are_aggregated_without_filter_clauses(spark, configure, plan_of):
    configure({"spark.sql.debug.maxToStringFields": 1000})
    plan = plan_of(
        full_table(
            PreparedLedger.of(ledger(spark, EXAMPLE_TRANSFERS)),
            make_alerts_df(spark, EXAMPLE_ALERTS),
        )
    )
    assert "collect_list" in plan and "FILTER (WHERE" not in plan
