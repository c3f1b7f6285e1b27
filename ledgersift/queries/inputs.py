"""Shared inputs for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift import settings
from ledgersift.operators.bounds import LedgerBounds, get_ledger_bounds
from ledgersift.operators.legs import explode_account_legs
from ledgersift.operators.normalize import prepare
from ledgersift.sources.dataset import Dataset
from ledgersift.sources.files import write_ledger_by_day
from ledgersift.sources.scratch import ScratchFolder


class QueryInputs(Dataset):
    """A dataset with normalized transfer and leg views. Only the `valued_*` methods read the exchange rate table."""

    def tx(self) -> DataFrame:
        return prepare(self.transfers)

    def valued_tx(self) -> DataFrame:
        return prepare(self.transfers, self.rates)

    def legs(self) -> DataFrame:
        return explode_account_legs(self.tx())

    def valued_legs(self) -> DataFrame:
        return explode_account_legs(self.valued_tx())

    def bounds(self) -> LedgerBounds:
        return get_ledger_bounds(self.transfers)

    def ledger_by_day(self) -> str:
        """Write a copy of the ledger, partitioned by day, to a scratch folder and return its path."""
        path = f"{ScratchFolder(self.spark).path}/ledger"
        write_ledger_by_day(self.transfers, path)
        return path

    def output(self) -> str:
        """Return the configured output path for tables, models and checkpoints, or a new scratch folder if unset."""
        return (
            self.spark.conf.get(settings.QUERY_OUTPUT, None)
            or ScratchFolder(self.spark).path
        )
