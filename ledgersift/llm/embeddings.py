"""Exact near-duplicate detection for embeddings, pruning pairs early with partial dot products.

Unit vectors are rotated onto their principal axes, which preserves cosine similarity and concentrates
variance in the leading dimensions. The remaining dimensions contribute at most the product of their
norms to a dot product (Cauchy-Schwarz), so a pair is pruned once that upper bound is below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, size

from ledgersift import settings
from ledgersift.functions.formulas import aggregate, row_sum
from ledgersift.llm.components import find_duplicate_groups, merged
from ledgersift.llm.tiles import SortedTiles
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, save

_MIN_TILE_ROWS = 1_024
_MAX_TILE_BYTES = 64 << 20
_BOUNDING_BOX_DIMS = 8
_BLOCK_ROWS = 512
_ROUNDING_TOLERANCE = 1e-13
_DENSE_FRACTION = 1 / 32
# The first pass uses enough axes for an unrelated pair to reach this multiple of the maximum cosine distance.
_FIRST_STEP_MARGIN = 4
_IS_VALID_VECTOR = (
    "label IS NOT NULL AND exists(vector, x -> x <> 0) "
    "AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    """Normalize rows to unit length, rescaling first to avoid overflow or underflow when squaring."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class PrincipalAxes:
    """PCA basis of the unit vectors: orthonormal axes as columns, in descending order of variance."""

    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame) -> PrincipalAxes:
        """Fit on every `vector` of the most common length. Only moment sums are collected to the driver."""
        num_dims = df.selectExpr("coalesce(mode(size(vector), true), 1)").first()[0]

        def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((num_dims + 1, num_dims + 1))
            for batch in filter(len, batches):
                augmented = np.column_stack(
                    [_l2_normalize(_to_matrix(batch["vector"])), np.ones(len(batch))]
                )
                total += augmented.T @ augmented
            cells = np.flatnonzero(total)
            yield pa.record_batch({"cell": cells, "value": total.ravel()[cells]})

        vectors = df.select("vector").filter(size("vector") == num_dims)
        cells = (
            vectors.mapInArrow(sum_moments, "cell long, value double")
            .groupBy("cell")
            .sum("value")
            .toArrow()
        )
        sums = np.zeros((num_dims + 1, num_dims + 1))
        sums.flat[cells[0].to_numpy()] = cells[1].to_numpy()
        means = sums / max(sums[-1, -1], 1)
        variances, axes = np.linalg.eigh(
            means[:-1, :-1] - np.outer(means[-1, :-1], means[-1, :-1])
        )
        return cls(axes[:, ::-1].copy(), variances[::-1].clip(min=0))

    def leading(self, variance: float) -> int:
        """Return the number of leading axes needed to explain `variance`."""
        return int(np.searchsorted(self.variances.cumsum(), variance)) + 1

    def rotate(self, vector: Column) -> Column:
        """Normalize `vector` and project it onto these axes. Vectors of other lengths are only normalized."""

        @arrow_udf("array<double>")
        def rotate_vectors(vectors: pa.Array) -> pa.Array:
            lengths = vectors.value_lengths().to_numpy()
            offsets = np.r_[0, lengths.cumsum()]
            values = vectors.flatten().to_numpy().copy()
            for length in np.unique(lengths):
                indices = offsets[:-1][lengths == length, None] + np.arange(length)
                normalized = _l2_normalize(values[indices])
                values[indices] = (
                    normalized @ self.axes if length == len(self.axes) else normalized
                )
            return pa.ListArray.from_arrays(offsets, values)

        return rotate_vectors(vector)


def find_similar_pairs(
    a: np.ndarray, b: np.ndarray, threshold: float, prefix_dims: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs from `a` and `b` whose dot product is at least `threshold`.

    The first pass bounds all pairs using the first `prefix_dims` dimensions, with the residual norm as
    an extra dimension. Each later pass doubles the prefix length for the remaining candidates.
    """

    def residual_norms(matrix: np.ndarray, offset: int) -> np.ndarray:
        return np.sqrt(np.einsum("ij,ij->i", matrix[:, offset:], matrix[:, offset:]))

    norms_a = residual_norms(a, prefix_dims)
    norms_b = residual_norms(b, prefix_dims)
    upper_bounds = (
        np.column_stack([a[:, :prefix_dims], norms_a])
        @ np.column_stack([b[:, :prefix_dims], norms_b]).T
    )
    i, j = np.divmod(np.flatnonzero(upper_bounds >= threshold), len(b))
    partial_dots = upper_bounds[i, j] - norms_a[i] * norms_b[j]
    while len(i) and prefix_dims < a.shape[1]:
        next_a = a[:, prefix_dims : 2 * prefix_dims]
        next_b = b[:, prefix_dims : 2 * prefix_dims]
        if len(i) > _DENSE_FRACTION * upper_bounds.size:
            partial_dots += (next_a @ next_b.T)[i, j]
        else:
            partial_dots += np.einsum("ij,ij->i", next_a[i], next_b[j])
        prefix_dims *= 2
        is_candidate = (
            partial_dots
            + residual_norms(a, prefix_dims)[i] * residual_norms(b, prefix_dims)[j]
            >= threshold
        )
        i = i[is_candidate]
        j = j[is_candidate]
        partial_dots = partial_dots[is_candidate]
    return i, j


def _search_tile_pair(
    table: pa.Table,
    starts: np.ndarray,
    stops: np.ndarray,
    threshold: float,
    prefix_dims: int,
) -> pa.Table:
    """Return each linked row's link count and local component root, without storing the full edge list."""
    copies = table["copies"].to_numpy()
    node_ids = table["place"].to_numpy()
    link_counts = np.zeros(len(table), np.int64)
    labels = np.arange(len(table))
    for end in np.unique(stops[starts < stops]):
        begin = np.searchsorted(stops, end)
        vectors = _to_matrix(table["vector"].chunk(0)[begin:end])
        query_end = begin + np.count_nonzero(starts[begin:end] < end)
        for row_start in range(begin, query_end, _BLOCK_ROWS):
            queries = vectors[row_start - begin : query_end - begin][:_BLOCK_ROWS]
            for col_start in range(starts[row_start], end, _BLOCK_ROWS):
                i, j = find_similar_pairs(
                    queries,
                    vectors[col_start - begin :][:_BLOCK_ROWS],
                    threshold,
                    prefix_dims,
                )
                in_range = col_start + j >= starts[row_start + i]
                i = row_start + i[in_range]
                j = col_start + j[in_range]
                np.add.at(link_counts, np.r_[i, j], copies[np.r_[j, i]])
                labels = merged(labels, i, j)
    return pa.table(
        {"node": node_ids, "root": node_ids[labels], "links": link_counts}
    ).filter(link_counts > 0)


def _with_scope_and_digest(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key `scope` (length and label) and a 128-bit `digest`, which is null for invalid rows."""
    vectors = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id",
        "label",
        "CAST(embedding AS array<double>) AS vector",
    )
    scoped = vectors.withColumn(
        "scope", expr("concat(size(vector), ':', string(label))")
    )
    digest = (
        "struct(xxhash64(0, scope, vector) AS high, xxhash64(1, scope, vector) AS low)"
    )
    return scoped.withColumn("digest", expr(f"if({_IS_VALID_VECTOR}, {digest}, NULL)"))


def _choose_tile_size(vectors: MaterializedFrame) -> int:
    """Return the most rows per tile that fit in a task while still leaving work for every task.

    Large tiles are preferred because each vector is shuffled once per tile of its label.
    """
    max_dims = vectors.rows.selectExpr("coalesce(max(size(vector)), 1)").first()[0]
    rows_per_partition = vectors.count // settings.shuffle_partitions(
        vectors.rows.sparkSession
    )
    return max(
        min(
            max(rows_per_partition, _MIN_TILE_ROWS),
            _MAX_TILE_BYTES // (8 * max_dims + 64),
        ),
        1,
    )


def _bounding_box_filter(threshold: float) -> dict:
    """Build search options that skip tile pairs whose bounding boxes on the leading axes are too far apart to match."""
    axes = range(_BOUNDING_BOX_DIMS)
    bounds = {
        f"{agg}{axis}": f"{agg}(get(vector, {axis}))"
        for agg in ("min", "max")
        for axis in axes
    }
    squared_gaps = [
        f"pow(greatest(b.min{axis} - a.max{axis}, a.min{axis} - b.max{axis}, 0), 2)"
        for axis in axes
    ]
    return {
        "summary": bounds,
        "may_match": f"{row_sum(squared_gaps)} <= {2 - 2 * threshold}D",
    }


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float, tile_rows: int | None = None
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` and `kept` for each (`vec_id`, `embedding`, `label`) row.

    Two vectors are linked if they have the same label and length and a cosine similarity of at least
    `threshold`, up to floating-point error. There are no false negatives. `component_id` is the smallest
    id in the connected component, and `kept` marks the rows with that id.

    Rows with a null label, or with a vector that is null, empty, all zeros or contains a null or
    non-finite value, have no links. Exact duplicates link to each other and are compared with other rows
    only once. A null id is the `component_id` only if the component has no other id. Extra columns are
    ignored regardless of name, and empty input returns no rows.
    """
    keyed = _with_scope_and_digest(embeddings)
    aggregations = {"first": "min(vec_id)", "copies": "count(*)"}
    distinct = save(
        aggregate(
            keyed.filter("digest IS NOT NULL"),
            ["digest", "scope", "vector"],
            aggregations,
        )
    )
    axes = PrincipalAxes.fit(distinct.rows)
    rotated = distinct.rows.withColumn("vector", axes.rotate(col("vector")))
    tiles = SortedTiles.cut(
        rotated, "scope", col("vector")[0], tile_rows or _choose_tile_size(distinct)
    )
    distinct.discard()

    min_similarity = threshold - _ROUNDING_TOLERANCE
    prefix_dims = axes.leading(_FIRST_STEP_MARGIN * (1 - threshold))
    matches = tiles.search(
        lambda table, starts, stops: _search_tile_pair(
            table, starts, stops, min_similarity, prefix_dims
        ),
        "node long, root long, links long",
        **_bounding_box_filter(min_similarity),
    )
    degrees = aggregate(matches.rows, ["node"], {"links": "sum(links)"})
    nodes = tiles.saved.rows.selectExpr("place AS node", "digest", "first", "copies")
    groups = find_duplicate_groups(
        nodes.join(degrees, "node", "left"), matches.rows.select("node", "root")
    )
    tiles.saved.discard()
    matches.discard()

    assignments = groups.rows.selectExpr(
        "digest", "head", "coalesce(links, 0) + copies - 1 AS n_links"
    )
    return lookup_join(
        keyed.select("vec_id", "digest"), assignments, ["digest"], "left", groups.count
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(head, vec_id) AS component_id",
        "coalesce(head, vec_id) <=> vec_id AS kept",
    )
