"""Shuffle rows uniformly into equal-sized shards, using only built-in Spark functions.

Each input partition is permuted locally and split into one range per shard, with range sizes sampled
from the distribution a uniform shuffle would produce. The ranges are exchanged, and each shard is
permuted again. Every permutation of the rows is then equally likely.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    expr,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from ledgersift import settings
from ledgersift.llm.hypergeometric import sample_communication_matrix
from ledgersift.llm.numbering import add_group_row_number
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import advance, save

# monotonically_increasing_id() stores the row number in this many low bits and the partition id above them.
_ROW_BITS = 33
_PARTITIONS_PER_TASK = 4


def _shuffle_within_partitions(df: DataFrame, seed: int) -> DataFrame:
    """Add each row's partition id as `block` and a random `rank` within that partition.

    The result is materialized because the communication matrix is sampled for these exact blocks,
    and recomputing the input may not reproduce them.
    """
    keyed_df = df.withColumn(
        "lot", xxhash64(lit(seed), lit("block"), monotonically_increasing_id())
    )
    permuted_df = keyed_df.sortWithinPartitions("lot").withColumn(
        "place", monotonically_increasing_id()
    )
    return save(permuted_df.drop("lot")).rows.selectExpr(
        "*",
        f"shiftright(place, {_ROW_BITS}) AS block",
        f"place & {(1 << _ROW_BITS) - 1} AS rank",
    )


def _assign_shards(df: DataFrame, num_shards: int) -> DataFrame:
    """Assign each row's `shard` by binary search for its `rank` in its block's `bounds`."""
    df = df.withColumn("shard", lit(0))
    for bit in reversed(range((num_shards - 1).bit_length())):
        candidate = f"shard + {1 << bit}"
        df = df.withColumn(
            "shard", expr(f"if(get(bounds, {candidate}) <= rank, {candidate}, shard)")
        )
    return df


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a `shard` from 0 to `num_shards` - 1 and a contiguous, zero-based `slot` within it.

    Shard sizes differ by at most one, with the larger shards first. A shard does not need to fit in one task.
    The result is deterministic for a given seed and input partitioning.

    Row contents are never inspected, so nulls pass through and duplicate rows are placed independently.
    Input columns named `shard` or `slot` are replaced. Empty input gives empty output.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    aliases = [f"column_{i}" for i in range(len(df.columns))]
    alias_map = {
        alias: name
        for alias, name in zip(aliases, df.columns)
        if name.lower() not in ("shard", "slot")
    }
    blocks_df = _shuffle_within_partitions(df.toDF(*aliases).select(*alias_map), seed)
    block_sizes = save(blocks_df.groupBy("block").agg(count("*").alias("n")))
    num_blocks = block_sizes.count
    matrix = advance(
        block_sizes,
        sample_communication_matrix(block_sizes.rows, num_blocks, num_shards, seed),
    )
    joined_df = lookup_join(
        blocks_df, matrix.rows, ["block"], "inner", num_blocks * num_shards
    )
    sort_key = xxhash64(lit(seed), lit("shard"), "place").alias("lot")
    num_tasks = max(num_blocks, settings.shuffle_partitions(df.sparkSession))
    num_buckets = lit(math.ceil(_PARTITIONS_PER_TASK * num_tasks / num_shards))
    sharded_df = add_group_row_number(
        _assign_shards(joined_df, num_shards).select(*alias_map, "shard", sort_key),
        "shard",
        "lot",
        num_buckets,
        "slot",
    )
    return sharded_df.select(*alias_map, "shard", "slot").toDF(
        *alias_map.values(), "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write Parquet to a new folder, partitioned by `shard` and sorted by `slot` within each file."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
