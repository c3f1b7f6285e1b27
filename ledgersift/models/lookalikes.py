"""Exact k-nearest-neighbour search for the unalerted accounts most similar to each alerted account.

Accounts are sorted along a Z-order curve and partitioned into tiles, so similar accounts share a tile.
Each alerted account first searches its own tile to get a search radius, then probes only the other
tiles whose bounding box is closer than that radius.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgersift.functions.formulas import aggregate, extend, real_number, row_sum
from ledgersift.models.linear import compressed
from ledgersift.scaling.joins import lookup_join
from ledgersift.scaling.ranking import numbered
from ledgersift.sources.scratch import advance, save

# Every task receives all tile bounding boxes, so cap the tile count. Larger inputs use larger tiles.
_MAX_TILES = 100_000
_DISTANCE_BATCH_SIZE = 1 << 18
_Z_ORDER_BITS = 62
_Z_ORDER_STDDEVS = 8


def _standardize_features(labelled: DataFrame, features: Sequence[str]) -> DataFrame:
    """Convert each account's compressed features to z-scores. Constant features become 0."""
    exprs = [compressed(name) for name in features]
    stats = labelled.selectExpr(
        *(f"struct(avg({e}), stddev_pop({e}), min({e}) < max({e}))" for e in exprs)
    )
    z_scores = (
        (
            f"({expr} - {real_number(mean)}) / {real_number(stddev)}"
            if has_variance
            else "0D"
        )
        for expr, (mean, stddev, has_variance) in zip(exprs, stats.first())
    )
    return labelled.selectExpr(
        "acct", "is_alert", f"array({', '.join(z_scores)}) AS point"
    )


def _z_order_sql(dimensions: int) -> str:
    bits = _Z_ORDER_BITS // dimensions
    cells = [
        f"least(greatest(floor((point[{axis}] / {_Z_ORDER_STDDEVS} + 0.5D) * {1 << bits}), 0), {(1 << bits) - 1})"
        for axis in range(dimensions)
    ]
    return row_sum(
        [
            f"shiftleft(bigint(getbit({cell}, {bit})), {bit * dimensions + axis})"
            for axis, cell in enumerate(cells)
            for bit in range(bits)
        ]
    )


def _find_nearest_in_tiles(rows: DataFrame, count: int) -> DataFrame:
    """For each alerted row, find the `count` nearest unalerted rows in the same `tile`."""

    def search_tile(tile: pa.Table) -> pa.Table:
        points = (
            tile["point"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        is_alert = tile["is_alert"].to_numpy() == 1
        queries = np.flatnonzero(is_alert)
        candidates = np.flatnonzero(~is_alert)
        shape = (len(queries), min(count, len(candidates)))
        nearest = np.empty(shape, int)
        distances = np.empty(shape)
        batches = np.array_split(
            np.arange(len(queries)),
            1 + len(queries) * len(candidates) // _DISTANCE_BATCH_SIZE,
        )
        for batch in batches if len(candidates) else ():
            distance_matrix = np.linalg.norm(
                points[candidates] - points[queries[batch], None], axis=2
            )
            nearest[batch] = np.argpartition(distance_matrix, shape[1] - 1)[:, :count]
            distances[batch] = np.take_along_axis(
                distance_matrix, nearest[batch], axis=1
            )
        account_ids = [
            tile["acct"].take(idx)
            for idx in (queries.repeat(shape[1]), candidates[nearest.ravel()])
        ]
        return pa.table(
            [*account_ids, distances.ravel()], names=["acct", "lookalike", "distance"]
        )

    return rows.groupBy("tile").applyInArrow(
        search_tile, "acct string, lookalike string, distance double"
    )


def _visits(
    queries: DataFrame, candidates: DataFrame, dimensions: int, count: int
) -> DataFrame:
    """Replicate each query to every other tile that may contain a candidate within its `radius`.

    The distance to the farthest corner of any tile with at least `count` candidates also bounds the
    radius, which covers queries whose own tile had too few candidates.
    """
    bbox_aggs = {
        f"{agg}{axis}": f"{agg}(point[{axis}])"
        for agg in ("min", "max")
        for axis in range(dimensions)
    }
    bounding_boxes = aggregate(
        candidates, ["tile"], {"size": "count(*)"} | bbox_aggs
    ).toArrow()
    tiles, sizes, *bounds = (column.to_numpy() for column in bounding_boxes.columns)
    lower = np.column_stack(bounds[:dimensions])
    upper = np.column_stack(bounds[dimensions:])
    chunk_size = 1 + _DISTANCE_BATCH_SIZE // max(len(tiles), 1)

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            points = chunk["point"].flatten().to_numpy().reshape(len(chunk), 1, -1)
            min_dist = np.linalg.norm(np.clip(points, lower, upper) - points, axis=2)
            max_dist = np.linalg.norm(
                np.maximum(points - lower, upper - points), axis=2
            )
            radius_bound = max_dist.min(
                axis=1, where=sizes >= count, initial=np.inf, keepdims=True
            )
            query_tile, radius = (
                chunk[name].to_numpy()[:, None] for name in ("tile", "radius")
            )
            row_idx, tile_idx = np.nonzero(
                (min_dist < radius) & (min_dist <= radius_bound) & (tiles != query_tile)
            )
            yield chunk.select(["acct", "point"]).take(row_idx).append_column(
                "tile", pa.array(tiles[tile_idx])
            )

    routed = queries.mapInArrow(
        route_queries, "acct string, point array<double>, tile long"
    )
    return routed.selectExpr("acct", "1 AS is_alert", "point", "tile")


def find_lookalikes(
    labelled: DataFrame,
    features: Sequence[str],
    count: int = 10,
    tile_rows: int = 1_024,
) -> DataFrame:
    """Return the `count` nearest unalerted accounts for each alerted `acct`, with distance and rank.

    Distance is Euclidean over the compressed, standardized features. Among unalerted accounts with identical
    features, only the first `count` by key can appear in a result, so the rest are pruned. Alerted accounts
    with identical features are deduplicated into a single query.
    """
    accounts = save(labelled)
    points = _standardize_features(accounts.rows, features)
    duplicate_rank = {"copy": "row_number() OVER (PARTITION BY point ORDER BY acct)"}
    pruned_candidates = (
        extend(points.filter("is_alert = 0"), duplicate_rank)
        .filter(f"copy <= {count}")
        .drop("copy")
    )
    alerted = save(points.filter("is_alert = 1"))
    distinct_queries = aggregate(
        alerted.rows, ["point", "is_alert"], {"acct": "min(acct)"}
    )
    with_z_order = extend(
        pruned_candidates.unionByName(distinct_queries),
        {"curve": _z_order_sql(len(features))},
    )
    ordered = numbered(with_z_order, "place", "curve", "point", "acct")
    accounts.discard()
    tile_size = max(tile_rows, math.ceil(ordered.count / _MAX_TILES))
    tiled = ordered.rows.selectExpr(
        "acct", "is_alert", "point", f"(place - 1) DIV {tile_size} AS tile"
    )

    same_tile_matches = save(_find_nearest_in_tiles(tiled, count))
    radii = aggregate(
        same_tile_matches.rows,
        ["acct"],
        {"radius": f"IF(count(*) = {count}, max(distance), NULL)"},
    )
    queries = (
        tiled.filter("is_alert = 1")
        .join(radii, "acct", "left")
        .fillna(math.inf, ["radius"])
    )
    candidates = tiled.filter("is_alert = 0")
    cross_tile_matches = _find_nearest_in_tiles(
        candidates.union(_visits(queries, candidates, len(features), count)), count
    )
    rank = {
        "lookalike_rank": "row_number() OVER (PARTITION BY acct ORDER BY distance, lookalike)"
    }
    top_k = advance(
        same_tile_matches,
        extend(same_tile_matches.rows.union(cross_tile_matches), rank).filter(
            col("lookalike_rank") <= count
        ),
    )
    matches_by_point = top_k.rows.join(
        tiled.filter("is_alert = 1").select("acct", "point"), "acct"
    ).drop("acct")
    matches_by_account = lookup_join(
        alerted.rows, matches_by_point, ["point"], "inner", top_k.count
    )
    result = advance(top_k, matches_by_account.select(top_k.rows.columns))
    ordered.discard()
    alerted.discard()
    return result.rows
