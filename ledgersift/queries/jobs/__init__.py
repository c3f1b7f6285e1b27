"""End-to-end jobs. Each publishes its tables and returns the published data or a report on it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgersift import schemas
from ledgersift.functions.formulas import aggregate
from ledgersift.operators.assembly import union_all
from ledgersift.operators.currency import get_distinct_currencies
from ledgersift.operators.labels import LABEL_HORIZON
from ledgersift.plans import jobs, other_grains, reconciliation
from ledgersift.plans.exports import backfill_snapshots
from ledgersift.plans.feature_tables import daily_feature_names
from ledgersift.plans.incremental import AccountTable, DailyTotalsTable
from ledgersift.plans.prepared import add_delivery
from ledgersift.queries.inputs import QueryInputs
from ledgersift.sources.formats import GZIP_CSV
from ledgersift.sources.publishing import read_exported
from ledgersift.sources.releases import Release


def _paths(spark: SparkSession, data_dir: str) -> tuple[jobs.JobInputs, str]:
    data = QueryInputs(spark, data_dir)
    return (
        jobs.JobInputs(*map(data.path, ("transfers", "alerts", "fx_rates"))),
        data.output(),
    )


def basic_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish nine features and a label per account as CSV, and return the table."""
    return jobs.run_basic(spark, *_paths(spark, data_dir)).read()


def daily_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the labelled daily table as gzipped CSV and return it without the per-currency columns."""
    daily_df = jobs.run_daily(spark, *_paths(spark, data_dir), GZIP_CSV).read()
    return daily_df.select("acct", "txn_date", *daily_feature_names(), "is_alert")


def daily_feature_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table as gzipped CSV and return a one-row summary of its shape, labels and currency ranking."""
    return jobs.run_daily(spark, *_paths(spark, data_dir), GZIP_CSV).report()


def full_account_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return 78 features, four more per currency, and a label per account, as of the ledger's last day."""
    return jobs.run_full(spark, *_paths(spark, data_dir)).table.read()


def full_feature_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full table and return a one-row summary of its shape, inputs and labels."""
    return jobs.run_full(spark, *_paths(spark, data_dir)).report()


def all_feature_tables_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the basic, daily and full tables in one resumable run and return one summary row per table."""
    return jobs.run_all(spark, *_paths(spark, data_dir))


def feature_tables_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and reconcile all three tables, returning the totals and mismatch count for each measure."""
    inputs, output_dir = _paths(spark, data_dir)
    table_paths = [
        table.path for table in jobs.publish_all(spark, inputs, output_dir).values()
    ]
    return reconciliation.run_reconciliation(
        spark, *table_paths, f"{output_dir}/mismatches"
    )


def published_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the daily table as gzipped CSV and return row and alert counts per day from its committed files."""
    inputs, output_dir = _paths(spark, data_dir)
    jobs.run_daily(spark, inputs, output_dir, GZIP_CSV)
    count_exprs = {
        "account_count": "count(*)",
        "alerted_accounts": "count_if(is_alert = 1)",
    }
    return aggregate(read_exported(spark, output_dir), ["txn_date"], count_exprs)


def feature_tables_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three tables to the catalog and join them by table name into a per-account overview."""
    table_prefix = f"ledgersift_{uuid.uuid4().hex}"
    tables = jobs.publish_all(spark, *_paths(spark, data_dir), name=table_prefix)
    overview_df = spark.sql(
        f"""SELECT basic.*, active_days, last_active_day, night_txn_count
        FROM {table_prefix}_basic basic
        JOIN {table_prefix}_full USING (acct)
        JOIN (SELECT acct, count(*) AS active_days, max(txn_date) AS last_active_day FROM {table_prefix}_daily GROUP BY acct)
        USING (acct)"""
    )
    for catalog_entry in (Release(spark, f"{table_prefix}_all"), *tables.values()):
        catalog_entry.unregister()
    return overview_df


def feature_tables_from_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three tables as one release and return each account's labels and sent counts from that release."""
    table_prefix = f"ledgersift_{uuid.uuid4().hex}"
    tables = jobs.publish_all(spark, *_paths(spark, data_dir), name=table_prefix)
    release = Release(spark, f"{table_prefix}_all")
    accounts_df = reconciliation.join_feature_tables(**release.read())
    for catalog_entry in (release, *tables.values()):
        catalog_entry.unregister()
    select_exprs = (
        f"bigint({kind}.{column}) AS {kind}_{column}"
        for column in ("is_alert", "sent_count")
        for kind in tables
    )
    return accounts_df.selectExpr("acct", *select_exprs)


def full_features_from_prepared_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the ledger's legs bucketed by account, then publish the full table from them without another shuffle."""
    raw_inputs, output_dir = _paths(spark, data_dir)
    jobs.run_prepare(
        spark, raw_inputs.transactions, f"{output_dir}/ledger", raw_inputs.rates
    )
    return jobs.run_full(
        spark,
        jobs.JobInputs(f"{output_dir}/ledger", raw_inputs.alerts),
        f"{output_dir}/full",
    ).table.read()


def prepared_ledger_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish full tables for training (cutoff 31 days back) and scoring from one prepared ledger; report on each."""
    raw_inputs, output_dir = _paths(spark, data_dir)
    bounds = jobs.run_prepare(
        spark, raw_inputs.transactions, f"{output_dir}/ledger", raw_inputs.rates
    ).profile.bounds()
    inputs = jobs.JobInputs(f"{output_dir}/ledger", raw_inputs.alerts)
    cutoffs = {
        "training": bounds.earlier(LABEL_HORIZON).cutoff_day,
        "scoring": bounds.cutoff_day,
    }
    return union_all(
        jobs.run_full(spark, inputs, f"{output_dir}/{split}", day).report()
        for split, day in cutoffs.items()
    )


def _ingest_weekly_deliveries(
    spark: SparkSession, data_dir: str
) -> tuple[jobs.JobInputs, str]:
    """Prepare the ledger and append the feed in weekly batches.

    Duplicate messages share a `load_date`, so deduplicating within each batch is sufficient.
    """
    data, (raw_inputs, output_dir) = QueryInputs(spark, data_dir), _paths(
        spark, data_dir
    )
    feed_df = data.read("transfer_feed")
    ledger_path = f"{output_dir}/ledger"
    jobs.run_prepare(spark, raw_inputs.transactions, ledger_path, raw_inputs.rates)
    for (week_start,) in sorted(
        feed_df.selectExpr("7 * floor(load_date / 7)").distinct().collect()
    ):
        batch_df = feed_df.filter(
            feed_df["load_date"].between(week_start, week_start + 6)
        ).distinct()
        add_delivery(
            batch_df.select(*schemas.TRANSFERS),
            ledger_path,
            f"week from day {week_start}",
            data.rates,
        )
    return jobs.JobInputs(ledger_path, raw_inputs.alerts), f"{output_dir}/features"


def basic_features_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append weekly feed batches to a prepared ledger without reading its history, then publish the basic table."""
    return jobs.run_basic(spark, *_ingest_weekly_deliveries(spark, data_dir)).read()


def full_features_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append weekly feed batches to a prepared ledger, shuffling each transfer once, then publish the full table."""
    return jobs.run_full(
        spark, *_ingest_weekly_deliveries(spark, data_dir)
    ).table.read()


def cutoff_profile_from_day_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the full table with a cutoff 31 days back and return its input profile.

    The ledger is partitioned by day, so partitions after the cutoff are pruned.
    """
    data = QueryInputs(spark, data_dir)
    output_dir = data.output()
    as_of = data.bounds().earlier(LABEL_HORIZON).cutoff_day
    inputs = jobs.JobInputs(
        data.ledger_by_day(), data.path("alerts"), data.path("fx_rates")
    )
    return jobs.run_full(
        spark,
        inputs,
        output_dir,
        as_of,
        currencies=get_distinct_currencies(data.transfers),
    ).input_profile()


def account_features_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the basic table from the ledger, upsert the feed into it, and return the merged table."""
    data = QueryInputs(spark, data_dir)
    table = AccountTable(spark, data.output(), data.alerts, data.rates)
    table.build(data.transfers)
    table.merge(data.read("transfer_feed"))
    return table.read()


def daily_features_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily running totals, merge the feed into them, and return the changed rows."""
    data = QueryInputs(spark, data_dir)
    table = DailyTotalsTable(spark, data.output(), data.rates)
    table.build(data.transfers)
    table.merge(data.read("transfer_feed"))
    return table.changes()


def feature_backfill_by_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill account feature snapshots at 30-day intervals, each labelled with alerts from the next 31 days."""
    data = QueryInputs(spark, data_dir)
    return backfill_snapshots(data.transfers, data.alerts, data.output(), data.rates)


def owner_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nine basic features and the label per owner, excluding transfers between an owner's accounts."""
    data = QueryInputs(spark, data_dir)
    return other_grains.build_owner_features(data.valued_tx(), data.alerts)


def counterparty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's label with the mean basic features of its senders and of its recipients."""
    data = QueryInputs(spark, data_dir)
    return other_grains.build_counterparty_features(data.valued_tx(), data.alerts)


def point_in_time_transfer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transfer with both accounts' features as of the previous day and a 31-day forward label."""
    data = QueryInputs(spark, data_dir)
    return other_grains.transfer_features(data.valued_tx(), data.alerts)
