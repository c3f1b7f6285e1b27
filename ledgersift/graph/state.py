"""State storage for graph searches in which each account's value decreases monotonically."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgersift.functions.formulas import aggregate
from ledgersift.operators.assembly import union_all
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, save

_COMPACTION_FAN_IN = 4


def min_value_by_id(rows: DataFrame) -> DataFrame:
    """Return the minimum `value` for each `id`."""
    return aggregate(rows, ["id"], {"value": "min(value)"})


class FallingValues:
    """The minimum `value` per `id`, stored as one delta layer per step.

    Layers of similar size are merged (size-tiered compaction), so each row is written a logarithmic
    number of times, and late steps along a single long chain never rewrite the rest of the graph.
    """

    def __init__(self, initial: DataFrame):
        self._layers = [save(initial)]

    @property
    def changed(self) -> MaterializedFrame:
        """The rows updated in the latest step."""
        return self._layers[-1]

    def lower(self, rows: DataFrame) -> None:
        """Append one step's delta. `rows` holds the accounts whose value decreased and may have extra columns."""
        delta = save(rows)
        while (
            len(recent_layers := self._layers[-_COMPACTION_FAN_IN:])
            == _COMPACTION_FAN_IN
        ):
            if 2 * max(layer.count for layer in recent_layers) > sum(
                layer.count for layer in recent_layers
            ):
                break
            self._layers[-_COMPACTION_FAN_IN:] = [
                save(min_value_by_id(self._versions(recent_layers)))
            ]
            for layer in recent_layers:
                layer.discard()
        self._layers.append(delta)

    def all(self) -> DataFrame:
        return min_value_by_id(self._versions(self._layers))

    def of(self, accounts: MaterializedFrame) -> DataFrame:
        """Look up the current values of `accounts`. A small lookup avoids shuffling the other rows."""
        ids = accounts.rows.select("id").distinct()
        return min_value_by_id(
            lookup_join(
                self._versions(self._layers), ids, ["id"], "left_semi", accounts.count
            )
        )

    @staticmethod
    def _versions(layers: list[MaterializedFrame]) -> DataFrame:
        return union_all(layer.rows.select("id", "value") for layer in layers)
