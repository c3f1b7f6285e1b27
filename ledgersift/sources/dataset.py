"""Access to a directory of input tables stored under their standard names, as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgersift import schemas
from ledgersift.sources.files import read_stream

TABLES: Mapping[str, Mapping[str, str]] = {
    "transfers": schemas.TRANSFERS,
    "alerts": schemas.ALERTS,
    "fx_rates": schemas.RATES,
    "transfer_feed": schemas.FEED,
    "transfer_lines": schemas.EXTRACT_LINES,
    "alert_lines": schemas.EXTRACT_LINES,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables with their declared schemas. Each table may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(TABLES[name])).parquet(
            self.path(name)
        )

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, self.path(name), TABLES[name])

    @property
    def transfers(self) -> DataFrame:
        return self.read("transfers")

    @property
    def alerts(self) -> DataFrame:
        return self.read("alerts")

    @property
    def rates(self) -> DataFrame:
        return self.read("fx_rates")
