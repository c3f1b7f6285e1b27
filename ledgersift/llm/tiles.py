"""Pairwise search within arbitrarily large groups, with a bounded number of rows per call.

Rows are sorted by group and split into fixed-size tiles. Each tile is searched independently, which
covers the many small groups it contains. A group that spans multiple tiles is also searched across each
pair of its tiles, except for pairs whose summary aggregates rule out a match.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ledgersift.functions.formulas import aggregate
from ledgersift.scaling.joins import lookup_join
from ledgersift.scaling.ranking import numbered
from ledgersift.sources.scratch import MaterializedFrame, advance, save

# Takes a sorted table and arrays `starts` and `stops`; compares row i with rows starts[i] to stops[i] - 1.
TileSearchFn = Callable[[pa.Table, np.ndarray, np.ndarray], pa.Table]


@dataclass(frozen=True)
class SortedTiles:
    """Materialized rows with a row number (`place`), ordered by `group` and then by a secondary sort key."""

    saved: MaterializedFrame
    group: str
    size: int

    @classmethod
    def cut(
        cls, df: DataFrame, group_col: str, sort_key: Column, tile_rows: int
    ) -> SortedTiles:
        if tile_rows < 1:
            raise ValueError("A tile must hold at least one row.")
        return cls(numbered(df, "place", group_col, sort_key), group_col, tile_rows)

    @property
    def _rows(self) -> DataFrame:
        return self.saved.rows.withColumn("tile", expr(f"(place - 1) DIV {self.size}"))

    def _visits(self, summary: Mapping[str, str], may_match: str) -> MaterializedFrame:
        """Map each (tile, group) to the candidate tile pairs that need its rows."""
        join_keys = ["tile", self.group]
        boundary_groups_df = (
            self._rows.filter(f"place % {self.size} <= 1").select(*join_keys).distinct()
        )
        max_rows = 2 * (self.saved.count // self.size + 1)
        summaries = save(
            aggregate(
                lookup_join(
                    self._rows, boundary_groups_df, join_keys, "inner", max_rows
                ),
                join_keys,
                summary,
            )
        )
        pairs_df = summaries.rows.alias("a").join(summaries.rows.alias("b"), self.group)
        tile_pairs_df = pairs_df.filter(
            f"a.tile < b.tile AND ({may_match})"
        ).selectExpr(
            self.group,
            "a.tile AS low",
            "b.tile AS high",
            "explode(array(a.tile, b.tile)) AS tile",
        )
        return advance(summaries, tile_pairs_df)

    def search(
        self,
        search_fn: TileSearchFn,
        schema: str,
        summary: Mapping[str, str],
        may_match: str,
    ) -> MaterializedFrame:
        """Apply `search_fn` to each pair of rows in a group at most once, and exactly once if they match.

        `summary` defines named aggregates computed per group and tile. `may_match` is a SQL predicate on
        the summaries of an earlier tile `a` and a later tile `b`.
        """
        group_col = self.group

        def search_tile_pair(key: tuple, table: pa.Table) -> pa.Table:
            table = table.sort_by("place").combine_chunks()
            low_tile, high_tile = (tile.as_py() for tile in key)
            group_ends = pc.run_end_encode(
                table[group_col].chunk(0)
            ).run_ends.to_numpy()
            stops = np.repeat(group_ends, np.diff(group_ends, prepend=0))
            if low_tile == high_tile:
                return search_fn(table, np.arange(1, len(table) + 1), stops)
            in_low_tile = table["tile"].to_numpy() == low_tile
            return search_fn(
                table, np.where(in_low_tile, in_low_tile.sum(), stops), stops
            )

        tile_pairs = self._visits(summary, may_match)
        within_tile_df = self._rows.withColumns(
            {"low": col("tile"), "high": col("tile")}
        )
        cross_tile_df = lookup_join(
            self._rows, tile_pairs.rows, ["tile", group_col], "inner", tile_pairs.count
        )
        return advance(
            tile_pairs,
            within_tile_df.unionByName(cross_tile_df)
            .groupBy("low", "high")
            .applyInArrow(search_tile_pair, schema),
        )
