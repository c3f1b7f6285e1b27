"""Global row numbering without a single-partition sort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from ledgersift.sources.scratch import MaterializedFrame, save


def ordered_ids(rows: DataFrame, *order: Column | str) -> MaterializedFrame:
    """Assign each row a unique `id` that increases with `order`, with gaps between partitions.

    `id_range` is the row's range partition ID. The result is materialized because the partition
    boundaries are sampled and would change on recomputation.
    """
    id_columns = {"id": monotonically_increasing_id(), "id_range": spark_partition_id()}
    return save(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(id_columns)
    )


def numbered(
    rows: DataFrame, column_name: str, *order: Column | str
) -> MaterializedFrame:
    """Add consecutive row numbers from 1, sorted by `order`. Only one row per shuffle partition is collected."""
    ordered = ordered_ids(rows, *order)
    partition_stats = (
        ordered.rows.groupBy("id_range").agg(F.min("id"), count("*")).collect()
    )
    offsets = [0] * (1 + max((row.id_range for row in partition_stats), default=0))
    next_row_number = 1
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_id
        next_row_number += row_count
    offset_expr = f"array({', '.join(f'{offset}L' for offset in offsets)})[id_range]"
    return MaterializedFrame(
        ordered.rows.withColumn(column_name, expr(f"id + {offset_expr}")).drop(
            "id", "id_range"
        ),
        ordered.folder,
    )


def with_row_number(
    rows: DataFrame, column_name: str, *order: Column | str
) -> DataFrame:
    """Return `rows` with a global row number column. The scratch files remain until the application ends."""
    return numbered(rows, column_name, *order).rows
