"""Rank rows by ID within each group using compressed bitmaps instead of a sort.

Each ID maps to one bit of a 64-bit word, and 64 words form a container. Containers store only non-empty
words, with a presence mask and a directory of prefix counts. Tasks set the bits for their own rows and
Spark merges the words, so even very large groups are distributed across all tasks. A row's position is
the count before its container, plus the count before its word, plus a popcount within the word.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, monotonically_increasing_id

from ledgersift.functions.formulas import aggregate, extend
from ledgersift.scaling.joins import lookup_join
from ledgersift.scaling.ranking import numbered
from ledgersift.sources.scratch import MaterializedFrame, advance, save

_WORD_KEYS = ["group_key", "word"]
_CONTAINER_KEYS = ["group_key", "container"]
# Sentinel word for null IDs, one below the word of the minimum long. No bits are set in it.
_NULL_WORD = -(2**57) - 1
# The prefix-sum tree above the containers has a maximum fan-out of 2^16.
_DIRECTORY_BITS = 16
# For broadcast size estimates, a full container counts as this many narrow rows.
_CONTAINER_ROWS = 8


def _count_bits_below(bits: str, bit_index: str) -> str:
    return f"bit_count({bits} & ~shiftleft(-1L, int({bit_index} & 63)))"


def _build_containers(words: DataFrame) -> DataFrame:
    """Pack words into containers in order, with a `directory` of per-word row offsets followed by the total."""
    agg_exprs = {
        "present": "bit_or(shiftleft(1L, int(word & 63)))",
        "by_slot": "map_from_entries(collect_list(struct(int(word & 63), struct(bits, surplus))))",
    }
    words_expr = (
        "array_compact(transform(sequence(0, 63), slot -> by_slot[slot])) AS words"
    )
    prefix_sum_fn = "(before, word) -> array_append(before, element_at(before, -1) + bit_count(word.bits) + word.surplus)"
    containers = aggregate(
        extend(words, {"container": "shiftright(word, 6)"}), _CONTAINER_KEYS, agg_exprs
    )
    return containers.selectExpr(*_CONTAINER_KEYS, "present", words_expr).selectExpr(
        *_CONTAINER_KEYS,
        "present",
        "words.bits AS bits",
        f"aggregate(words, array(0L), {prefix_sum_fn}) AS directory",
    )


def _with_prefix_sums(nodes: DataFrame, min_node: int, max_node: int) -> DataFrame:
    """Add `before`, the exclusive prefix sum of `size` per group, ordered by `node` in [`min_node`, `max_node`].

    Sums are computed among siblings and then offset by the parent's prefix sum, which bounds the window size.
    """
    if max_node - min_node < 1 << _DIRECTORY_BITS:
        return extend(
            nodes,
            {"before": "sum(size) OVER (PARTITION BY group_key ORDER BY node) - size"},
        )
    children = extend(nodes, {"parent": f"shiftright(node, {_DIRECTORY_BITS})"})
    totals = aggregate(
        children, ["group_key", "parent"], {"size": "sum(size)"}
    ).withColumnRenamed("parent", "node")
    parents = _with_prefix_sums(
        totals, min_node >> _DIRECTORY_BITS, max_node >> _DIRECTORY_BITS
    )
    offsets = parents.selectExpr("group_key", "node AS parent", "before AS shift")
    prefix_sum_expr = {
        "before": "shift + sum(size) OVER (PARTITION BY group_key, parent ORDER BY node) - size"
    }
    return extend(
        children.join(offsets, ["group_key", "parent"]), prefix_sum_expr
    ).drop("parent", "shift")


@dataclass(frozen=True)
class RankResult:
    """The ranked `rows`, the row count per group (`widths`), and the `scratch` tables backing both."""

    rows: DataFrame
    widths: DataFrame
    scratch: list[MaterializedFrame]


def rank_by_id(df: DataFrame, tie_break: str) -> RankResult:
    """Add `position`, a zero-based row number ordered by the long `id` within each non-null `group_key`.

    Null IDs sort first, and duplicate IDs are ordered by `tie_break`. A bitmap cannot represent either,
    so they are counted in their word's `surplus`, and only the rows of those words are sorted.
    `df` is evaluated multiple times and must return the same rows each time.
    """
    with_word = extend(df, {"word": f"coalesce(shiftright(id, 6), {_NULL_WORD}L)"})
    bits_expr = "coalesce(bit_or(shiftleft(1L, int(id & 63))), 0L)"
    words = aggregate(
        with_word,
        _WORD_KEYS,
        {"bits": bits_expr, "surplus": f"count(*) - bit_count({bits_expr})"},
    )
    containers = save(
        extend(_build_containers(words), {"size": "element_at(directory, -1)"})
    )
    has_surplus = (
        "bool_or(size > aggregate(bits, 0, (count, word) -> count + bit_count(word)))"
    )
    min_container, max_container, has_ties = containers.rows.selectExpr(
        "min(container)", "max(container)", has_surplus
    ).first()
    with_offsets = _with_prefix_sums(
        containers.rows.withColumnRenamed("container", "node"),
        min_container or 0,
        max_container or 0,
    )
    index = advance(containers, with_offsets.withColumnRenamed("node", "container"))
    group_sizes = aggregate(index.rows, ["group_key"], {"width": "sum(size)"})

    with_container = extend(with_word, {"container": "shiftright(word, 6)"})
    joined = lookup_join(
        with_container,
        index.rows.drop("size"),
        _CONTAINER_KEYS,
        "inner",
        index.count * _CONTAINER_ROWS,
    )
    ranked = extend(joined, {"at": _count_bits_below("present", "word")}).selectExpr(
        *with_word.columns,
        "before + directory[at] AS word_start",
        f"{_count_bits_below('bits[at]', 'id')} AS in_word",
        "directory[at + 1] - directory[at] > bit_count(bits[at]) AS is_tied",
    )
    output_exprs = [*df.columns, "word_start + in_word AS position"]
    if not has_ties:
        return RankResult(ranked.selectExpr(*output_exprs), group_sizes, [index])
    # Add a unique sort key so range partitioning can split even large runs of identical rows.
    tied = save(
        ranked.filter("is_tied").withColumn("copy", monotonically_increasing_id())
    )
    sorted_ties = numbered(
        tied.rows.withColumnRenamed("id", "tied_id"),
        "place",
        *_WORD_KEYS,
        "tied_id",
        tie_break,
        "copy",
    )
    tied.discard()
    word_starts = aggregate(sorted_ties.rows, _WORD_KEYS, {"first_place": "min(place)"})
    with_starts = lookup_join(
        sorted_ties.rows.withColumnRenamed("tied_id", "id"),
        word_starts,
        _WORD_KEYS,
        "inner",
        sorted_ties.count,
    )
    ranked_ties = with_starts.withColumn(
        "in_word", expr("place - first_place")
    ).selectExpr(*output_exprs)
    return RankResult(
        ranked.filter("NOT is_tied").selectExpr(*output_exprs).union(ranked_ties),
        group_sizes,
        [index, sorted_ties],
    )
