"""Cumulative sums, minima and maxima per key in time order (prefix scans).

A window function processes all rows of a key in one task, which does not scale to hot keys such as
hub accounts. Hot keys are split into daily blocks: each block is scanned independently, with at most
one row per second, and the block totals are carried forward. `scan_by_key` applies the same logic
with both strategies and unions the results.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import aggregate, extend, named
from ledgersift.scaling.hot_keys import HotKeys, HotKeyLayout, transform_by_key
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save

# An aggregate function name and the SQL expression it is applied to.
Measure = tuple[str, str]

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "min": "least({0}, {1})",
    "max": "greatest({0}, {1})",
}


def _build_aggregate_exprs(
    measures: dict[str, Measure], over_clause: str = ""
) -> dict[str, str]:
    return {
        name: f"{function}({expr}) {over_clause}"
        for name, (function, expr) in measures.items()
    }


def _earlier(keys: Sequence[str], *order_by: str) -> str:
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)} {frame})"
    )


@dataclass(frozen=True)
class Scan:
    """Scans using standard window functions. Rows are ordered by `block`, then by `position` within the block."""

    keys: Sequence[str]
    block: str
    position: str

    def before(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure over the key's preceding rows. Positions must be unique within a key and block."""
        return extend(
            rows,
            _build_aggregate_exprs(
                measures, _earlier(self.keys, self.block, self.position)
            ),
        )

    def through(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure over the key's rows up to and including the current position."""
        over_clause = f"OVER (PARTITION BY {', '.join(self.keys)} ORDER BY {self.block}, {self.position})"
        return extend(rows, _build_aggregate_exprs(measures, over_clause))

    def overall(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        """Add each measure over all rows of the key."""
        return extend(
            rows,
            _build_aggregate_exprs(
                measures, f"OVER (PARTITION BY {', '.join(self.keys)})"
            ),
        )


class BlockwiseScan(Scan):
    """Two-level scans for hot keys. Each window partition holds only one block's positions or one key's block totals."""

    def before(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        rows = save(rows).rows
        block_keys = [*self.keys, self.block]
        block_totals_df = aggregate(rows, block_keys, _build_aggregate_exprs(measures))
        carry_measures = {
            f"_carried_{name}": (function, name)
            for name, (function, _) in measures.items()
        }
        carry_df = block_totals_df.select(
            *block_keys,
            *named(
                _build_aggregate_exprs(carry_measures, _earlier(self.keys, self.block))
            ),
        )
        within_block_exprs = _build_aggregate_exprs(
            measures, _earlier(block_keys, self.position)
        )
        combined_exprs = {
            name: _COMBINE_TEMPLATES[function].format(
                f"_carried_{name}", within_block_exprs[name]
            )
            for name, (function, _) in measures.items()
        }
        return extend(rows.join(carry_df, block_keys), combined_exprs).drop(
            *carry_measures
        )

    def through(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        position_keys = [*self.keys, self.block, self.position]
        current_measures = {
            f"_own_{name}": measure for name, measure in measures.items()
        }
        preceding_measures = {
            f"_before{name}": (function, name)
            for name, (function, _) in current_measures.items()
        }
        combined_exprs = {
            name: _COMBINE_TEMPLATES[function].format(
                f"_before_own_{name}", f"_own_{name}"
            )
            for name, (function, _) in measures.items()
        }
        positions_df = self.before(
            aggregate(rows, position_keys, _build_aggregate_exprs(current_measures)),
            **preceding_measures,
        )
        return lookup_join(
            rows,
            positions_df.select(*position_keys, *named(combined_exprs)),
            position_keys,
        )

    def overall(self, rows: DataFrame, **measures: Measure) -> DataFrame:
        rows = save(rows).rows
        return lookup_join(
            rows,
            aggregate(rows, self.keys, _build_aggregate_exprs(measures)),
            self.keys,
        )


def scan_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame, Scan], DataFrame],
    block: str = "txn_date",
    position: str = "txn_timestamp",
    hot: HotKeys | HotKeyLayout | None = None,
) -> DataFrame:
    """Apply `transform` with a `Scan` for non-hot keys and a `BlockwiseScan` for hot keys.

    `keys`, `block` and `position` must be distinct, non-null columns, and each block must have a
    bounded number of positions.
    """
    return transform_by_key(
        rows,
        keys,
        lambda df: transform(df, Scan(keys, block, position)),
        lambda df: transform(df, BlockwiseScan(keys, block, position)),
        hot,
    )
