"""Skew-resistant equi-joins that split hot keys across tasks."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from ledgersift import settings
from ledgersift.functions.formulas import aggregate, extend, or_zero, quoted
from ledgersift.scaling.hot_keys import SALT_COLUMN, HotKeys, row_hash_expr
from ledgersift.sources.scratch import MaterializedFrame, save

_STREAM_SALT_BUCKETS = 16
# Broadcast budget for string and binary data, in bytes per row of the broadcast row limit.
_TEXT_BYTES_PER_ROW = 128
# Up to this fraction of the row limit even 1 KB keys fit the budget, so the byte size check is skipped.
_UNMEASURED_LIMIT_FRACTION = 1 / 8


def _can_broadcast(lookup_df: DataFrame, row_count: int | None) -> bool:
    row_limit = settings.broadcast_rows(lookup_df.sparkSession)
    if row_count is None or row_count > row_limit:
        return False
    text_exprs = [
        quoted(name)
        for name, dtype in lookup_df.dtypes
        if dtype in ("string", "binary")
    ]
    text_exprs += [
        f"to_json({quoted(name)})"
        for name, dtype in lookup_df.dtypes
        if re.search("[<:,](string|binary)", dtype)
    ]
    if not text_exprs or row_count <= row_limit * _UNMEASURED_LIMIT_FRACTION:
        return True
    byte_sizes = lookup_df.selectExpr(
        *(or_zero(f"sum(octet_length({expr}))") for expr in text_exprs)
    ).first()
    return sum(byte_sizes) <= row_limit * _TEXT_BYTES_PER_ROW


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    lookup_size: int | None = None,
    measure_on: DataFrame | None = None,
) -> DataFrame:
    """Join a DataFrame with many rows per key to a lookup table with few rows per key.

    `lookup_size` is a counted upper bound on the lookup's rows. The lookup is broadcast if its row
    count and text size are small enough. Otherwise the hot keys of `df` are detected and salted, which
    evaluates its key columns once more. If `df` is expensive to compute, pass a cheaper DataFrame
    with the same keys as `measure_on`.
    """
    if _can_broadcast(lookup_df, lookup_size):
        return df.join(broadcast(lookup_df), list(keys), how)
    if df.isStreaming:
        hot = HotKeys.assumed(keys, _STREAM_SALT_BUCKETS)
    else:
        hot = HotKeys.measure(df if measure_on is None else measure_on, keys)
    # Cast the join keys, because equal values only hash identically when they have the same type.
    dtypes = dict(df.dtypes)
    lookup_df = lookup_df.withColumns({key: col(key).cast(dtypes[key]) for key in keys})
    return (
        hot.scatter(df)
        .join(hot.replicate(lookup_df), hot.join_keys, how)
        .drop(SALT_COLUMN)
    )


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner-join two DataFrames that may both have many rows per key.

    Each hot key's cross product is split into a grid of tiles with a bounded number of rows per
    side, which distributes the work across as many tasks as needed. Both sides are evaluated twice.
    """
    tile_rows = settings.tile_rows(left.sparkSession)
    tagged_keys_df = left.select(*keys, lit(True).alias("is_left")).union(
        right.select(*keys, lit(False))
    )
    grid_size_exprs = {
        "_rows": f"int(ceil(count_if(is_left) / {tile_rows}))",
        "_columns": f"int(ceil(count_if(NOT is_left) / {tile_rows}))",
    }
    grids = save(
        aggregate(tagged_keys_df, keys, grid_size_exprs).filter(
            "_rows > 1 OR _columns > 1"
        )
    )
    if not grids.count:
        return left.join(right, list(keys))
    left_tiles_df = _replicate_to_tiles(left, grids, keys, own="_row", other="_column")
    right_tiles_df = _replicate_to_tiles(
        right, grids, keys, own="_column", other="_row"
    )
    return left_tiles_df.join(right_tiles_df, [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def _replicate_to_tiles(
    df: DataFrame, grids: MaterializedFrame, keys: Sequence[str], own: str, other: str
) -> DataFrame:
    """Salt each row along the `own` axis of its key's grid and replicate it along the `other` axis."""
    with_grid_df = lookup_join(df, grids.rows, keys, "left", grids.count)
    with_grid_df = with_grid_df.fillna(1, ["_rows", "_columns"]).filter(f"{other}s > 0")
    salted_df = extend(with_grid_df, {own: f"int(pmod({row_hash_expr(df)}, {own}s))"})
    return extend(salted_df, {other: f"explode(sequence(0, {other}s - 1))"}).drop(
        "_rows", "_columns"
    )
