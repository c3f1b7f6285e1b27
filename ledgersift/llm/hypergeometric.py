"""Hypergeometric sampling, in Spark SQL, of how many rows each block of a table sends to each shard.

Under a uniform shuffle these counts form a random matrix with fixed row and column sums. The first
half of the blocks samples from the shards' slots without replacement, the second half takes the
remainder, and both halves are bisected recursively down to single blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

# The total probability of outcomes further than this from the mean is below double precision.
_TAIL_BOUND = "(9 * sqrt({mean}) + 30)"
_LEVELS_PER_STAGE = 6


def sample_hypergeometric(good: str, total: str, draws: str, seed: str) -> str:
    """Build SQL that samples the number of `good` items in `draws` from `total`. Arguments are SQL expressions.

    Uses weighted reservoir sampling over the outcomes in ascending order: each replaces the current pick
    with probability equal to its share of the cumulative mass. That share is derived from the ratio of
    consecutive probabilities to avoid overflow.
    """
    mean = "(double(urn.good) * urn.draws / greatest(urn.good + urn.bad, 1))"
    tail_bound = _TAIL_BOUND.format(mean=mean)
    lower = f"greatest(0, urn.draws - urn.bad, floor({mean} - {tail_bound}))"
    upper = f"least(urn.good, urn.draws, ceil({mean} + {tail_bound}))"
    uniform = f"shiftrightunsigned(xxhash64(urn.seed, k), 11) / {1 << 53}D"
    next_mass = "walk.share * (urn.good - k) * (urn.draws - k)"
    cumulative_mass = "(k + 1D) * (urn.bad - urn.draws + k + 1)"
    next_state = f"struct(if({uniform} < walk.share, k, walk.pick), {next_mass} / ({next_mass} + {cumulative_mass}))"
    initial_state = "named_struct('pick', 0L, 'share', 1D)"
    sample = f"aggregate(sequence({lower}, {upper}), {initial_state}, (walk, k) -> {next_state}, walk -> walk.pick)"
    urn = f"named_struct('good', {good}, 'bad', ({total}) - ({good}), 'draws', {draws}, 'seed', {seed})"
    return f"transform(array({urn}), urn -> {sample})[0]"


def _bisect_ranges(ranges: DataFrame, seed: int) -> DataFrame:
    """Split each range of `blocks` in half and randomly divide its `bounds` between the halves."""
    sample = sample_hypergeometric(
        good="bounds[shard + 1] - bounds[shard]",
        total="element_at(bounds, -1) - bounds[shard]",
        draws="draws - taken[shard]",
        seed=f"xxhash64({seed}L, blocks[0].block, half, shard)",
    )
    append_bound = f"(taken, shard) -> concat(taken, array(taken[shard] + {sample}))"
    left_bounds = f"aggregate(sequence(0, size(bounds) - 2), array(0L), {append_bound})"
    left_half = "struct(slice(blocks, 1, half) AS blocks, drawn AS bounds)"
    right_bounds = "zip_with(bounds, drawn, (a, b) -> a - b)"
    right_half = f"struct(slice(blocks, half + 1, size(blocks)) AS blocks, {right_bounds} AS bounds)"
    return (
        ranges.selectExpr("*", "int(size(blocks) / 2) AS half")
        .selectExpr(
            "*",
            "stack(1, aggregate(slice(blocks.n, 1, half), 0L, (a, b) -> a + b)) AS draws",
        )
        .selectExpr("*", f"stack(1, {left_bounds}) AS drawn")
        .selectExpr(f"inline(array({left_half}, {right_half}))")
        .filter("size(blocks) > 0")
    )


def sample_communication_matrix(
    block_sizes: DataFrame, block_count: int, shard_count: int, seed: int
) -> DataFrame:
    """Return `bounds` for each `block` of `n` rows: the prefix sums, from 0, of the rows it sends to each shard.

    `block_sizes` has one row per block and at most `block_count` rows. All shards receive the same total
    number of rows, except that the first ones get one extra if the total does not divide evenly.
    """
    shard_bounds = f"transform(sequence(0, {shard_count}), s -> s * (total DIV {shard_count}) + least(s, total % {shard_count}))"
    all_blocks = block_sizes.selectExpr(
        "sort_array(collect_list(struct(block, n))) AS blocks", "sum(n) AS total"
    )
    ranges = all_blocks.filter("total > 0").selectExpr(
        "blocks", f"{shard_bounds} AS bounds"
    )
    for level in range((block_count - 1).bit_length()):
        if level and level % _LEVELS_PER_STAGE == 0:
            ranges = ranges.repartition(1 << level)
        ranges = _bisect_ranges(ranges, seed)
    return ranges.selectExpr("blocks[0].block AS block", "bounds")
