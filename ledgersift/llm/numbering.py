"""Assign row numbers within groups that are too large for a single window partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, shiftright

from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save


def add_group_row_number(
    df: DataFrame, group_col: str, hash_col: str, num_buckets: Column, output_col: str
) -> DataFrame:
    """Add a zero-based row number within each group, ordered by the 64-bit hash in `hash_col`.

    Hashes are uniform, so splitting their range into `num_buckets` equal buckets balances each group
    without sampling. Each bucket is numbered independently and offset by the sizes of the preceding buckets.
    `df` is evaluated twice, the first time for only two columns, and must not change between evaluations.
    """
    bucketed_df = df.withColumn(
        "part", shiftright((shiftright(hash_col, 32) + (1 << 31)) * num_buckets, 32)
    )
    offset_expr = (
        f"sum(count) OVER (PARTITION BY {group_col} ORDER BY part) - count AS earlier"
    )
    offsets = save(
        bucketed_df.groupBy(group_col, "part")
        .count()
        .selectExpr(group_col, "part", offset_expr)
    )
    row_number_expr = f"earlier + row_number() OVER (PARTITION BY {group_col}, part ORDER BY {hash_col}) - 1"
    joined_df = lookup_join(
        bucketed_df, offsets.rows, [group_col, "part"], "inner", offsets.count
    )
    return joined_df.withColumn(output_col, expr(row_number_expr)).drop(
        "part", "earlier"
    )
