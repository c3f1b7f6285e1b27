"""The cutoff day for feature computation, and point-in-time ledger filters relative to it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ledgersift.functions.fields import SECONDS_PER_DAY
from ledgersift.functions.formulas import bigint_literal

_SINGLE_DAY_FALLBACK_SPAN_DAYS = 365


@dataclass(frozen=True)
class LedgerBounds:
    """The first day and cutoff day of a ledger. Either may be None if the ledger is empty.

    Both are inlined into query plans as literals, which avoids a join and lets Spark prune files by day.
    """

    first_day: int | None
    cutoff_day: int | None

    @property
    def span_seconds(self) -> int | None:
        """The length of the history, used as the default time between transfers for accounts with only one."""
        if self.first_day is None:
            return None
        days = self.cutoff_day - self.first_day
        return (days or _SINGLE_DAY_FALLBACK_SPAN_DAYS) * SECONDS_PER_DAY

    @property
    def cutoff(self) -> str:
        """The cutoff day as a SQL literal."""
        return bigint_literal(self.cutoff_day)

    def earlier(self, days: int) -> LedgerBounds:
        """Return bounds with the cutoff moved back by `days` days."""
        return (
            self
            if self.cutoff_day is None
            else LedgerBounds(self.first_day, self.cutoff_day - days)
        )

    def within(self, days: int, day_col: str = "txn_date") -> str:
        """Return a SQL predicate that `day_col` is within the last `days` days, including the cutoff day."""
        return f"({day_col} > {self.cutoff} - {days} AND {day_col} <= {self.cutoff})"


def filter_as_of(transactions: DataFrame, as_of: int | None = None) -> DataFrame:
    """Return transactions up to and including day `as_of`, or all transactions if it is None."""
    return (
        transactions if as_of is None else transactions.filter(col("txn_date") <= as_of)
    )


def filter_as_of_or_undated(transactions: DataFrame, as_of: int | None) -> DataFrame:
    """Like `filter_as_of`, but keep rows with a null `txn_date` so that validation can still detect them."""
    txn_date = col("txn_date")
    return (
        transactions
        if as_of is None
        else transactions.filter((txn_date <= as_of) | txn_date.isNull())
    )


def get_ledger_bounds(
    transactions: DataFrame, as_of: int | None = None
) -> LedgerBounds:
    """Compute the bounds in one scan of `txn_date`. The cutoff is `as_of`, defaulting to the ledger's last day."""
    date_range = filter_as_of(transactions, as_of).agg(
        F.min("txn_date"), F.max("txn_date")
    )
    first_day, last_day = date_range.first()
    return LedgerBounds(first_day, last_day if as_of is None else as_of)


def filter_recent(
    transactions: DataFrame, bounds: LedgerBounds, days: int
) -> DataFrame:
    """Return transactions from the last `days` days, including the cutoff day."""
    return transactions.filter(bounds.within(days))
