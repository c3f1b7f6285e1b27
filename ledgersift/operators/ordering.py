"""Global sorting and ranking of the ledger."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgersift import settings
from ledgersift.functions.fields import SECONDS_PER_HOUR
from ledgersift.functions.formulas import aggregate, extend
from ledgersift.scaling.hot_keys import row_hash_expr
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

TIME_ORDER = ("txn_date", "txn_time_seconds")

# Spark pads part-file numbers to five digits; beyond that, file name order would not match sort order.
_MAX_FILES = 100_000
_HOUR_COLUMN = {"_hour": f"txn_time_seconds DIV {SECONDS_PER_HOUR}"}


def _partition_count(df: DataFrame) -> int:
    return min(settings.shuffle_partitions(df.sparkSession), _MAX_FILES)


def sort_ledger(df: DataFrame, by: Sequence[str] = TIME_ORDER) -> DataFrame:
    """Sort globally in ascending order. Tied rows may span partitions, and their order is not guaranteed."""
    salted = df.withColumn("_tie_break", expr(row_hash_expr(df)))
    partitioned = salted.repartitionByRange(
        _partition_count(df), *by, "_tie_break"
    ).drop("_tie_break")
    return partitioned.sortWithinPartitions(*by)


def _compute_time_ranges(df: DataFrame, num_partitions: int) -> MaterializedFrame:
    """Split the ledger's hours into ranges at partition boundaries, each with its row offset in `_earlier`.

    A second that spans partitions gets its own range. Per-second running totals are partitioned by day,
    so only the daily totals go through an unpartitioned window.
    """
    second_counts = save(aggregate(df, TIME_ORDER, {"transfers": "count(*)"}))
    day_offsets = aggregate(
        second_counts.rows, ["txn_date"], {"transfers": "sum(transfers)"}
    ).selectExpr(
        "txn_date",
        "sum(transfers) OVER (ORDER BY txn_date) - transfers AS on_earlier_days",
        f"sum(transfers) OVER () DIV {num_partitions} + 1 AS _share",
    )
    offset_in_day = "sum(transfers) OVER (PARTITION BY txn_date ORDER BY txn_time_seconds) - transfers"
    offsets = extend(
        second_counts.rows.join(day_offsets, "txn_date"),
        {"earlier": f"on_earlier_days + {offset_in_day}"},
    )
    key_exprs = _HOUR_COLUMN | {
        "first_part": "earlier DIV _share",
        "last_part": "(earlier + transfers - 1) DIV _share",
    }
    range_aggs = {
        "_start": "min(txn_time_seconds)",
        "_end": "max(txn_time_seconds)",
        "_earlier": "min(earlier)",
        "_size": "sum(transfers)",
    }
    ranges = aggregate(
        extend(offsets, key_exprs), ["txn_date", "_share", *key_exprs], range_aggs
    )
    return advance(second_counts, ranges.drop("first_part", "last_part"))


def sort_with_ledger_position(df: DataFrame) -> DataFrame:
    """Sort globally by time and prepend `ledger_position`, which is 1 + the number of strictly earlier rows.

    Partition boundaries come from exact counts instead of sampling, so one shuffle both sorts and ranks.
    """
    num_partitions = _partition_count(df)
    ranges = _compute_time_ranges(df, num_partitions)
    joined = lookup_join(
        extend(df, _HOUR_COLUMN),
        ranges.rows,
        ["txn_date", "_hour"],
        "inner",
        ranges.count,
    )
    partition_id = {
        "_part": f"int((_earlier + pmod({row_hash_expr(df)}, _size)) DIV _share)"
    }
    keyed = extend(
        joined.filter("txn_time_seconds BETWEEN _start AND _end"), partition_id
    )
    ordered = keyed.repartitionById(num_partitions, "_part").sortWithinPartitions(
        "_part", "_earlier", "txn_time_seconds"
    )
    position = expr(
        "_earlier + rank() OVER (PARTITION BY _part, _earlier ORDER BY txn_time_seconds)"
    )
    return ordered.select(position.alias("ledger_position"), *df.columns)
