"""Export jobs for derived views of the ledger: snapshots, a sorted copy, wide tables and sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersift.functions.currency_columns import with_exact_name_metadata
from ledgersift.operators import currency, sketches
from ledgersift.operators.assembly import union_all
from ledgersift.operators.bounds import LedgerBounds, get_ledger_bounds
from ledgersift.operators.history import features_at_cutoffs
from ledgersift.operators.legs import explode_account_legs
from ledgersift.operators.normalize import Rates, parse_time_of_day, prepare
from ledgersift.operators.ordering import sort_with_ledger_position
from ledgersift.sources.publishing import ExportedTable
from ledgersift.sources.scratch import save
from ledgersift.sources.tables import Table


def get_periodic_cutoffs(bounds: LedgerBounds, step: int = 30) -> list[int]:
    """Return the days in the ledger's date range that are multiples of `step`."""
    if bounds.first_day is None:
        return []
    return list(
        range(bounds.first_day + -bounds.first_day % step, bounds.cutoff_day + 1, step)
    )


def backfill_snapshots(
    transactions: DataFrame,
    alerts: DataFrame,
    output_path: str,
    rates: Rates = None,
    cutoffs: Sequence[int] | None = None,
) -> DataFrame:
    """Publish a labelled snapshot per cutoff at `<output_path>/cutoff_<day>` and return their union.

    Each snapshot is a separate table, so rerunning some cutoffs does not affect the others.
    """
    if cutoffs is None:
        cutoffs = get_periodic_cutoffs(get_ledger_bounds(transactions))
    features = features_at_cutoffs(
        explode_account_legs(prepare(transactions, rates)), alerts, cutoffs
    )
    if not cutoffs:
        return features
    # Sort by cutoff so that each snapshot's filter can skip the row groups of other cutoffs.
    staged = save(features.sortWithinPartitions("cutoff_day"))
    snapshots = []
    for day in sorted(set(cutoffs)):
        table = Table(transactions.sparkSession, f"{output_path}/cutoff_{day}")
        table.replace(staged.rows.filter(col("cutoff_day") == day))
        snapshots.append(table.read())
    staged.discard()
    return union_all(snapshots)


def export_chronologically(transactions: DataFrame, output_path: str) -> ExportedTable:
    """Publish the ledger with `ledger_position`, as files whose names sort in chronological order."""
    ordered = sort_with_ledger_position(parse_time_of_day(transactions))
    table = ExportedTable(transactions.sparkSession, output_path)
    table.replace(ordered.select("ledger_position", *transactions.columns))
    return table


def export_currency_indicators(
    transactions: DataFrame, output_path: str
) -> ExportedTable:
    """Publish the ledger with a one-hot encoded column per observed currency."""
    table = ExportedTable(transactions.sparkSession, output_path)
    table.replace(currency.one_hot_currency(transactions))
    return table


def export_currency_counts(transactions: DataFrame, output_path: str) -> DataFrame:
    """Publish per-account counts pivoted to four columns per currency, and return them in long format."""
    codes = currency.get_distinct_currencies(transactions)
    bounds = get_ledger_bounds(transactions)
    long_counts = save(
        currency.aggregate_account_currencies(
            explode_account_legs(transactions), bounds
        )
    ).rows
    columns = currency.LIFETIME_COLUMNS | currency.RECENT_COLUMNS
    wide_counts = currency.pivot_currencies(
        long_counts, codes, currency.currency_count_formulas(codes, columns)
    )
    ExportedTable(transactions.sparkSession, output_path).replace(
        with_exact_name_metadata(wide_counts, codes, columns)
    )
    return long_counts.dropna(subset=["currency_type"])


def update_degree_sketches(
    transactions: DataFrame, output_path: str, tag: str
) -> Table:
    """Merge transfers into their accounts' stored sketches and upsert them. The first call creates the table."""
    table = Table(transactions.sparkSession, output_path, key=["acct"])
    updates = sketches.build_degree_sketches(explode_account_legs(transactions))
    if table.exists():
        existing = table.read(lambda df: df.join(updates, "acct", "left_semi"))
        updates = sketches.merge_degree_sketches(existing.unionByName(updates))
    table.upsert(updates, tag)
    return table
