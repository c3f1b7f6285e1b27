"""Publish several tables through one view, so that a query joining them never mixes two runs.

Per-table views are switched one at a time. A release is a single view over one version of each table, so it
switches them all atomically. Each table is a struct column, and `table_name` identifies which one a row populates:

    SELECT daily.* FROM risk_all WHERE table_name = 'daily'

Spark optimizes this to a scan of the daily table alone, with column pruning and predicate pushdown.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgersift.functions.formulas import quoted, text
from ledgersift.sources.publishing import CatalogTable, validate_table_name

_VIEW_COMMENT = "One version of each table, all from the same run"


class Release:
    """A view over one version of each table, published as `name`, optionally database-qualified."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.name = validate_table_name(name)

    def exists(self) -> bool:
        """Whether it has been exposed. Fails if the name belongs to another writer."""
        if not self.spark.catalog.tableExists(self.name):
            return False
        if self.spark.catalog.getTable(self.name).description != _VIEW_COMMENT:
            raise FileExistsError(
                f"The name {self.name} belongs to another writer's table or view."
            )
        return True

    def expose(self, tables: Mapping[str, CatalogTable]) -> None:
        """Point the release at the latest version of each table, regardless of which version its own view exposes."""

        def build_select(table_name: str) -> str:
            columns = (
                f"{'struct(*)' if column == table_name else 'NULL'} AS {quoted(column)}"
                for column in tables
            )
            return f"SELECT {text(table_name)} AS table_name, {', '.join(columns)} FROM ({tables[table_name].query_of()})"

        ddl_prefix = (
            f"ALTER VIEW {self.name}"
            if self.exists()
            else f"CREATE VIEW {self.name} COMMENT '{_VIEW_COMMENT}'"
        )
        for table in tables.values():
            table.keep_for(self.name)
        self.spark.sql(
            f"{ddl_prefix} AS {' UNION ALL '.join(map(build_select, tables))}"
        )

    def read(self) -> dict[str, DataFrame]:
        """Return a DataFrame per table, pinned to the currently exposed versions even if evaluated later."""
        df = self.spark.table(self.name)
        return {
            name: df.filter(f"table_name = {text(name)}").select(f"{quoted(name)}.*")
            for name in df.columns[1:]
        }

    def unregister(self) -> None:
        if self.exists():
            self.spark.sql(f"DROP VIEW {self.name}")
