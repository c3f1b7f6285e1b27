"""Ingest CSV extracts exactly once per file, quarantining invalid lines instead of failing the load."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgersift import schemas
from ledgersift.functions.formulas import aggregate
from ledgersift.operators import extracts
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save
from ledgersift.sources.tables import Table, Commit

_LINE_COUNTS = {
    "accepted_lines": "count_if(reason IS NULL)",
    "rejected_lines": "count(reason)",
}


class ExtractStore:
    """The `accepted`, `quarantine` and `file_counts` tables for all extracts loaded under a path.

    The counts are written last and mark a file as complete. If a load is interrupted before that, the next
    load reprocesses those files and skips them for whichever of the other two tables already contains them.
    """

    def __init__(
        self, spark: SparkSession, path: str, parse: Callable[[DataFrame], DataFrame]
    ):
        self.accepted = Table(spark, f"{path}/accepted")
        self.quarantine = Table(spark, f"{path}/quarantine")
        self.file_counts = Table(spark, f"{path}/file_counts")
        self._parse = parse

    def load(self, lines: DataFrame) -> None:
        """Load the files in `lines` that have not been loaded yet. Each file must be delivered in full."""
        completed_loads = self.file_counts.history()
        load_tag = f"load-{len(completed_loads) + 1}"
        lines = _exclude_loaded_files(lines, self.file_counts, completed_loads)
        parsed = save(self._parse(lines))
        for table, df in (
            (self.accepted, extracts.accepted_lines(parsed.rows)),
            (self.quarantine, extracts.rejected_lines(parsed.rows)),
        ):
            previous_attempts = [
                commit
                for commit in table.history()
                if commit.tag.startswith(f"{load_tag}.")
            ]
            table.append(
                _exclude_loaded_files(df, table, previous_attempts),
                tag=f"{load_tag}.{len(previous_attempts) + 1}",
            )
        line_counts = aggregate(parsed.rows, ["file_id"], _LINE_COUNTS)
        file_ids = lines.select("file_id").distinct()
        self.file_counts.append(
            file_ids.join(line_counts, "file_id", "left").fillna(0), tag=load_tag
        )
        parsed.discard()


def _exclude_loaded_files(
    df: DataFrame, table: Table, commits: Sequence[Commit]
) -> DataFrame:
    if not commits:
        return df
    incoming_files = df.select("file_id").distinct()
    loaded_files = save(
        incoming_files.join(
            table.read_writes(commits).select("file_id").distinct(), "file_id"
        )
    )
    return lookup_join(
        df, loaded_files.rows, ["file_id"], "left_anti", loaded_files.count
    )


def load_transfer_extracts(lines: DataFrame, path: str) -> ExtractStore:
    """Load ledger extracts. The store's `accepted` table is the typed ledger."""
    store = ExtractStore(lines.sparkSession, path, extracts.parse_transfer_extracts)
    store.load(lines)
    return store


def merge_alert_extracts(lines: DataFrame, alerts: DataFrame, path: str) -> Table:
    """Load alert extracts and merge them with `alerts` into `<path>/alerts`, one row per distinct alert.

    `line_count` is the number of delivered lines for the alert, and `is_new` is true if it is not in `alerts`.
    """
    spark = lines.sparkSession
    store = ExtractStore(spark, path, extracts.parse_alert_extracts)
    store.load(lines)
    key_columns = list(schemas.ALERTS)
    delivered_df = store.accepted.read().select(
        *key_columns, lit(True).alias("is_delivered")
    )
    existing_df = alerts.dropna(subset=["acct"]).select(*key_columns, lit(False))
    provenance_exprs = {
        "line_count": "count_if(is_delivered)",
        "is_new": "bool_and(is_delivered)",
    }
    merged_table = Table(spark, f"{path}/alerts")
    merged_table.replace(
        aggregate(delivered_df.union(existing_df), key_columns, provenance_exprs)
    )
    return merged_table
