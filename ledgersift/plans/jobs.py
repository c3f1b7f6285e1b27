"""End-to-end jobs that read input files and publish feature tables.

A job publishes to its output path. If given a `name`, it writes under that path and registers the table in the catalog.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgersift.functions.currency_columns import build_currency_labels
from ledgersift.functions.formulas import aggregate, quoted, text
from ledgersift.operators.assembly import union_all
from ledgersift.operators.labels import label_mode, select_label_alerts
from ledgersift.operators.reports import (
    describe_inputs,
    get_feature_columns,
    summarize_labels,
)
from ledgersift.operators.validation import LedgerProfile, validate_alerts
from ledgersift.plans.feature_tables import basic_table, daily_table, full_table
from ledgersift.plans.prepared import PreparedLedger, add_delivery, is_prepared
from ledgersift.sources import files
from ledgersift.sources.publishing import PublishedTable, get_published_table
from ledgersift.sources.releases import Release
from ledgersift.sources.scratch import save


def _read_and_materialize(
    spark: SparkSession, path: str, until: int | None = None
) -> DataFrame:
    transactions = files.read_transactions(spark, path, until=until)
    return transactions if files.is_parquet(spark, path) else save(transactions).rows


def _read_optional_rates(spark: SparkSession, path: str | None) -> DataFrame | None:
    return files.read_rates(spark, path) if path else None


def _fingerprint_files(spark: SparkSession, *paths: str | None) -> str:
    listing = spark.read.load(
        [str(path) for path in paths if path],
        format="binaryFile",
        recursiveFileLookup=True,
    )
    return listing.selectExpr(
        "hex(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def load_ledger(
    spark: SparkSession,
    path: str,
    rates: str | None = None,
    with_currencies: bool = True,
    until: int | None = None,
) -> PreparedLedger:
    """Read and validate a ledger, failing on a missing column or an unparseable value in any row up to day `until`.

    A CSV ledger is parsed once and materialized to scratch storage. A ledger stored by `run_prepare` is used as is.
    """
    if is_prepared(spark, path):
        if rates:
            raise ValueError(
                "A prepared ledger has been valued already, so it takes no rate sheet."
            )
        return PreparedLedger.open(spark, path, until)
    rates_df = _read_optional_rates(spark, rates)
    return PreparedLedger.of(
        _read_and_materialize(spark, path, until), rates_df, with_currencies
    )


def run_prepare(
    spark: SparkSession, transactions: str, output: str, rates: str | None = None
) -> PreparedLedger:
    """Store a ledger's legs by account. Any job can read `output` in place of the ledger, with far less shuffling."""
    return load_ledger(spark, transactions, rates).store(output)


def run_delivery(
    spark: SparkSession,
    transactions: str,
    prepared: str,
    rates: str | None = None,
    delivery_id: str | None = None,
) -> None:
    """Append transfers to a prepared ledger. Idempotent for a given delivery.

    `delivery_id` defaults to a fingerprint of the files, so adding a file makes the whole directory a new delivery.
    """
    rates_df = _read_optional_rates(spark, rates)
    delivery_id = delivery_id or _fingerprint_files(spark, transactions)
    add_delivery(
        _read_and_materialize(spark, transactions), prepared, delivery_id, rates_df
    )


@dataclass(frozen=True)
class JobInputs:
    """Paths to a job's inputs, as Parquet or CSV with a header. The default exchange rates apply if `rates` is unset."""

    transactions: str
    alerts: str
    rates: str | None = None

    def load(
        self,
        spark: SparkSession,
        with_currencies: bool = True,
        until: int | None = None,
    ) -> tuple[PreparedLedger, DataFrame]:
        """Return the validated ledger (see `load_ledger`) and the validated alerts."""
        alerts = files.read_alerts(spark, self.alerts)
        validate_alerts(alerts)
        return (
            load_ledger(spark, self.transactions, self.rates, with_currencies, until),
            alerts,
        )

    def fingerprint(self, spark: SparkSession) -> str:
        """Return a short hash that changes when an input file is added, removed or rewritten."""
        return _fingerprint_files(spark, self.transactions, self.alerts, self.rates)


def run_basic(
    spark: SparkSession,
    inputs: JobInputs,
    output: str,
    file_format: str = "csv",
    name: str | None = None,
) -> PublishedTable:
    """Publish the basic account table, overwriting any previous output."""
    table = basic_table(*inputs.load(spark, with_currencies=False))
    return files.write_account_features(table, output, file_format, name=name)


@dataclass(frozen=True)
class DailyRunResult:
    """A published daily table, the currencies that it has columns for, and the profile of its ledger."""

    table: PublishedTable
    currencies: Sequence[str]
    profile: LedgerProfile

    def read(self) -> DataFrame:
        """Read the published table. CSV is read in splits unless a key or currency code contains a line break."""
        has_line_breaks = self.profile.keys_break_lines or any(
            "\n" in code or "\r" in code for code in self.currencies
        )
        return self.table.read() if has_line_breaks else self.table.read_in_splits()

    def report(self) -> DataFrame:
        """Return a one-row summary of the published table: its shape, its labels and its currencies ranked by usage.

        A currency's usage is the sum of its running count, so earlier transfers carry more weight.
        """
        published_df = self.read()
        usage_structs_sql = ", ".join(
            f"struct(-sum({quoted(f'total_currency_{label}_so_far')}), {text(code)})"
            for code, label in zip(
                self.currencies, build_currency_labels(self.currencies).values()
            )
        )
        metric_exprs = {
            "row_count": "count(*)",
            "feature_count": f"{len(get_feature_columns(published_df))}L",
            "alert_days": "count_if(is_alert = 1)",
            "alert_rate": "avg(is_alert)",
        }
        usage_array_sql = f"CAST(array({usage_structs_sql}) AS ARRAY<STRUCT<negated: BIGINT, code: STRING>>)"
        ranking_expr = {
            "ranking": f"sort_array(filter({usage_array_sql}, usage -> usage.negated < 0))"
        }
        return aggregate(published_df, [], metric_exprs | ranking_expr).selectExpr(
            *metric_exprs,
            "ranking.code AS currencies",
            "transform(ranking.negated, n -> -n) AS usage_totals",
        )


def run_daily(
    spark: SparkSession,
    inputs: JobInputs,
    output: str,
    file_format: str = "csv",
    name: str | None = None,
    currencies: Sequence[str] | None = None,
) -> DailyRunResult:
    """Publish the daily table, overwriting any previous output. `currencies` defaults to those observed in the ledger."""
    ledger, alerts = inputs.load(spark)
    currency_codes = ledger.profile.currencies if currencies is None else currencies
    features = daily_table(ledger, alerts, currency_codes)
    return DailyRunResult(
        files.write_daily_features(features, output, file_format, name=name),
        currency_codes,
        ledger.profile,
    )


@dataclass(frozen=True)
class FullRunResult:
    """A published full table and the inputs it was built from. Neither report rescans the ledger."""

    table: PublishedTable
    profile: LedgerProfile
    alerts: DataFrame
    as_of: int | None

    def input_profile(self) -> DataFrame:
        """Return one row with the size and day range of the alerts and of the ledger up to the cutoff."""
        return describe_inputs(self.profile, self.table.read(), self.alerts, self.as_of)

    def report(self) -> DataFrame:
        """Return a one-row summary of the published table, its inputs and its labels."""
        bounds = self.profile.bounds(self.as_of)
        return summarize_labels(
            self.table.read(), select_label_alerts(self.alerts, bounds)
        ).select(
            lit(bounds.cutoff_day).cast("int").alias("cutoff_day"),
            lit(self.profile.transfer_count(self.as_of))
            .cast("bigint")
            .alias("transfer_count"),
            lit(len(self.profile.currencies)).cast("bigint").alias("currency_count"),
            col("row_count").alias("account_count"),
            "feature_count",
            lit(label_mode(self.alerts, bounds)).alias("label_mode"),
            "flagged_accounts",
            "positives",
            "positive_rate",
        )


def run_full(
    spark: SparkSession,
    inputs: JobInputs,
    output: str,
    as_of: int | None = None,
    file_format: str = "parquet",
    name: str | None = None,
    currencies: Sequence[str] | None = None,
) -> FullRunResult:
    """Publish the full account table as of a cutoff day (the last day by default), overwriting any previous output.

    Currency columns are derived from the whole ledger. If `currencies` is passed, or the ledger is prepared
    and so already records them, partitions that start after the cutoff are neither read nor validated.
    """
    currencies_known = currencies is not None or is_prepared(spark, inputs.transactions)
    ledger, alerts = inputs.load(spark, until=as_of if currencies_known else None)
    features = full_table(ledger, alerts, as_of, currencies, save_hubs=True)
    table = files.write_account_features(features, output, file_format, name=name)
    return FullRunResult(table, ledger.profile, alerts, as_of)


_TABLES = {"basic": basic_table, "daily": daily_table, "full": full_table}


def publish_all(
    spark: SparkSession,
    inputs: JobInputs,
    output: str,
    run_id: str | None = None,
    file_format: str = "parquet",
    name: str | None = None,
) -> dict[str, PublishedTable]:
    """Publish the `basic`, `daily` and `full` tables under `output`, and as `<name>_basic` etc. if `name` is given.

    The ledger is read twice: once to validate it and once to store the legs that all tables are built from. Readers
    see the previous tables until all three new ones are staged; these are then published in quick succession.
    Consumers that join named tables should read the `<name>_all` `Release`, which switches all three atomically.

    Tables already completed by this run are skipped, so an interrupted run resumes when restarted.
    `run_id` defaults to a fingerprint of the input files; pass a new one to force a rebuild.
    """
    tag = f"{run_id or inputs.fingerprint(spark)}_{file_format}"
    tables = {
        kind: get_published_table(spark, f"{output}/{kind}", name and f"{name}_{kind}")
        for kind in _TABLES
    }
    release = Release(spark, f"{name}_all") if name else None
    pending_kinds = [
        kind
        for kind, table in tables.items()
        if [commit.tag for commit in table.current()] != [tag]
    ]
    if pending_kinds:
        ledger, alerts = inputs.load(spark)
        with ledger.stored_in_scratch() as materialized_ledger:
            for kind in pending_kinds:
                files.stage_features(
                    _TABLES[kind](materialized_ledger, alerts),
                    tables[kind],
                    file_format,
                    tag,
                )
    if release:
        release.expose(tables)
    for table in tables.values():
        table.expose()
    return tables


def run_all(
    spark: SparkSession,
    inputs: JobInputs,
    output: str,
    run_id: str | None = None,
    file_format: str = "parquet",
    name: str | None = None,
) -> DataFrame:
    """Run `publish_all` and return one row per published table summarizing its shape and labels."""
    tables = publish_all(spark, inputs, output, run_id, file_format, name)
    summaries = {kind: summarize_labels(table.read()) for kind, table in tables.items()}
    return union_all(
        summary.select(lit(kind).alias("table_name"), "*")
        for kind, summary in summaries.items()
    )
