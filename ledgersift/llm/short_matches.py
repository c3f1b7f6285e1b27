"""Distinguish benchmark contamination from matches that are too short to be conclusive.

Benchmarks contain many answers such as "yes" or "42", and in a script without spaces a proper name has as
many characters as a spaced sentence has words. Such matches are reported but never cause a document to be dropped.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ledgersift.functions.formulas import aggregate, extend
from ledgersift.llm.texts import TokenizedTexts, iter_text_chunks
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, save

# Scripts without spaces, keyed by the fraction of a word that one character represents. The first entry covers
# Thai, Lao, Myanmar, Khmer and the Tai scripts; the second covers kana, Bopomofo, Han and Yi.
_UNSPACED_SCRIPT_RANGES = {
    0.25: "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf",
    0.5: "\u3005-\u3007\u3040-\u312f\u31f0-\u31ff\u3400-\ua48f\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff",
}
_UNSPACED_SCRIPT_PATTERN = re.compile(f"[{''.join(_UNSPACED_SCRIPT_RANGES.values())}]+")
_PER_SCRIPT_PATTERN = re.compile(
    "|".join(f"([{characters}]+)" for characters in _UNSPACED_SCRIPT_RANGES.values())
)
_ITEM_STRUCT = {"item": "struct(item_id, item_words)"}


def spaced(text: str) -> str:
    """Insert spaces around each unspaced-script character so that it is aligned as a separate token."""
    return (
        text
        if text.isascii()
        else _UNSPACED_SCRIPT_PATTERN.sub(lambda match: f" {' '.join(match[0])} ", text)
    )


def _cumulative_word_weights(text: str) -> np.ndarray:
    """Return the weighted word count before each token of `spaced(text)`, followed by the total."""
    segments = [spaced(segment or "") for segment in _PER_SCRIPT_PATTERN.split(text)]
    weights = np.repeat(
        np.resize([1, *_UNSPACED_SCRIPT_RANGES], len(segments)),
        np.diff(TokenizedTexts(segments).bounds),
    )
    return np.r_[0, weights.cumsum()]


def compute_item_weights(benchmark_df: DataFrame) -> MaterializedFrame:
    """Compute cumulative word weights (`running`) for each `item` that contains an unspaced-script character."""

    @arrow_udf("array<double>")
    def cumulative_weights_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _cumulative_word_weights(text)
                for _, chunk in iter_text_chunks(texts)
                for text in chunk
            ]
        )

    text = col("text").cast("string")
    unspaced_df = benchmark_df.filter(text.rlike(_UNSPACED_SCRIPT_PATTERN.pattern))
    weighted_df = unspaced_df.select(
        "item_id", cumulative_weights_udf(text).alias("running")
    )
    items_df = extend(
        extend(weighted_df, {"item_words": "size(running) - 1L"}), _ITEM_STRUCT
    )
    return save(aggregate(items_df, ["item"], {"running": "max(running)"}))


@dataclass(frozen=True)
class ShortMatchPolicy:
    """Thresholds for treating a match with fewer weighted words than a full overlap as contamination.

    The match must cover the whole item, which must have at least `least_words` words. An item with fewer
    than `telling_words` words must also be rare: the number of distinct texts containing it must not
    exceed `rare_texts` or `rare_share` of the document count, whichever is larger.
    """

    least_words: int = 5
    telling_words: int = 8
    rare_texts: int = 5
    rare_share: float = 1e-5

    def marked(
        self,
        alignments_df: DataFrame,
        weights: MaterializedFrame,
        overlap_words: int,
        tolerance: int,
        num_docs: int | None,
    ) -> DataFrame:
        """Add an `is_short` column that flags inconclusive matches.

        A full overlap has `overlap_words` words, and a whole-item match may miss up to `tolerance` words.
        If `num_docs` is None, no item is considered rare.
        """
        input_columns = alignments_df.columns
        joined_df = lookup_join(
            extend(alignments_df, _ITEM_STRUCT),
            weights.rows,
            ["item"],
            "left",
            weights.count,
        )
        start_weight, end_weight = (
            f"get(running, int({boundary} - shift))"
            for boundary in ("first_word", "end_word")
        )
        word_count_exprs = {
            "matched": f"coalesce({end_weight} - {start_weight}, end_word - first_word)",
            "whole": "coalesce(get(running, int(item_words)), item_words)",
        }
        weighted_df = extend(joined_df, word_count_exprs)
        is_distinctive = f"whole >= {self.telling_words}"
        if num_docs is not None:
            max_rare_texts = max(self.rare_texts, int(self.rare_share * num_docs))
            borderline_df = weighted_df.filter(
                f"whole >= {self.least_words} AND NOT {is_distinctive}"
            )
            rarity_df = aggregate(
                borderline_df,
                ["item"],
                {"is_rare": f"count(DISTINCT text_hash) <= {max_rare_texts}"},
            )
            weighted_df = lookup_join(weighted_df, rarity_df, ["item"], "left")
            is_distinctive = f"{is_distinctive} OR is_rare IS TRUE"
        is_conclusive = f"matched >= {overlap_words} OR end_word - first_word >= item_words - {tolerance} AND ({is_distinctive})"
        return weighted_df.selectExpr(
            *input_columns, f"NOT ({is_conclusive}) AS is_short"
        )
