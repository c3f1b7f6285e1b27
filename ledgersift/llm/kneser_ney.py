"""Interpolated Kneser-Ney character models, counted and smoothed in Spark and queried with NumPy.

Only letters are modelled. They are lower-cased, and each run of other characters collapses to one space.
An n-gram is packed into 64 bits, 16 per symbol with the oldest in the low bits, so a shift gives its
suffix and a mask gives its context. No symbol is 0, so n-grams of different lengths never collide.

No n-grams are pruned. Models are sharded by a hash of the context, which co-locates each n-gram with its
context's back-off weight. They are stored as a table with one row per shard and language, and are
distributed only through Spark.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from ledgersift.functions.formulas import aggregate
from ledgersift.llm.texts import LETTERS, SPACE, splitmix64, iter_text_chunks
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

ORDER = 4

_SYMBOL_BITS = 16
_PADDING = ORDER - 1
_SHARD_PRIME = 1_000_000_007
_SHARD_ARRAYS = ("grams", "shares", "contexts", "backoffs")


def _extract_ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each symbol (0 for padding) and the start offset of each text."""
    symbols = LETTERS.symbols("".join(f"{' ' * _PADDING}{text} " for text in texts))
    starts = np.cumsum([0, *(len(text) + ORDER for text in texts[:-1])])
    keep_mask = symbols != SPACE
    keep_mask[1:] = keep_mask[1:] | keep_mask[:-1]
    keep_mask[starts[:, None] + np.arange(_PADDING)] = True
    starts -= np.searchsorted(np.flatnonzero(~keep_mask), starts)
    symbols = np.concatenate([symbols[:_PADDING], symbols[keep_mask]])
    ngrams = np.ndarray(
        len(symbols) - _PADDING, "<u8", symbols, strides=symbols.strides
    ).copy()
    ngrams[starts[:, None] + np.arange(_PADDING)] = 0
    return ngrams, starts


def count_ngrams(examples: DataFrame) -> DataFrame:
    """Count each highest-order `gram` in `text` per `lang` and integer `fold`, as column `seen`."""
    keys = ["lang", "fold", "gram"]

    def count_chunks(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for group in (
            pa.table(batch).group_by(["lang", "fold"]).aggregate([]).to_pylist()
        ):
            in_group = pc.and_(
                *(pc.equal(batch[name], value) for name, value in group.items())
            )
            for _, texts in iter_text_chunks(batch["text"].filter(in_group)):
                ngrams, counts = (
                    pa.array(_extract_ngrams(texts)[0].view(np.int64))
                    .value_counts()
                    .flatten()
                )
                key_columns = {
                    name: pa.repeat(value, len(ngrams)) for name, value in group.items()
                }
                yield pa.table({**key_columns, "gram": ngrams, "seen": counts})

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            grouped = pa.concat_tables(count_chunks(batch)).group_by(
                keys, use_threads=False
            )
            yield from grouped.aggregate([("seen", "sum")]).select(
                [*keys, "seen_sum"]
            ).to_batches()

    partial_counts = examples.mapInArrow(
        count_batches, "lang string, fold long, gram long, seen_sum long"
    )
    return aggregate(
        partial_counts.filter("gram <> 0"), keys, {"seen": "sum(seen_sum)"}
    )


@dataclass(frozen=True)
class SortedHashMap:
    """A read-only map from 64-bit keys to floats, stored as parallel arrays sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> SortedHashMap:
        hashes = splitmix64(keys.view(np.uint64))
        order = np.argsort(hashes)
        return cls(hashes[order], values[order].astype(np.float32))

    @classmethod
    def from_cells(cls, hashes: pa.Scalar, values: pa.Scalar) -> SortedHashMap:
        """Deserialize from two binary Arrow scalars. Zero-copy unless the hash buffer is misaligned."""
        keys = np.require(
            np.frombuffer(hashes.as_buffer(), np.uint64), requirements="A"
        )
        return cls(keys, np.frombuffer(values.as_buffer(), np.float32))

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.hashes.tobytes(), self.values.tobytes()

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


def get_shard_id(contexts: np.ndarray, shard_count: int) -> np.ndarray:
    return contexts % _SHARD_PRIME % shard_count


def lookup_ngrams(
    shard: pa.Table, languages: Sequence[str], ngrams: np.ndarray, contexts: np.ndarray
) -> np.ndarray:
    """Return each n-gram's discounted probability (index 0) and back-off weight (index 1) per language.

    A context that a language has not seen gets probability 0 and back-off weight 1.
    """
    values = np.zeros((2, len(languages), len(ngrams)), np.float32)
    values[1] = 1
    ngrams = splitmix64(ngrams)
    contexts = splitmix64(contexts)
    for language, *cells in zip(
        shard["lang"].to_pylist(), *(shard[name] for name in _SHARD_ARRAYS)
    ):
        values[0, languages.index(language)] = SortedHashMap.from_cells(*cells[:2]).get(
            ngrams, 0
        )
        values[1, languages.index(language)] = SortedHashMap.from_cells(*cells[2:]).get(
            contexts, 1
        )
    return values


class NgramBatch:
    """A batch of texts, encoded as the distinct n-grams of every order needed to compute their cross-entropies."""

    def __init__(self, texts: Sequence[str]):
        ngrams, self._starts = _extract_ngrams(texts)
        self.symbols = np.diff(self._starts, append=len(ngrams)) - _PADDING
        encoded = pa.array(ngrams).dictionary_encode()
        self._distinct = encoded.dictionary.to_numpy()
        self._which = encoded.indices.to_numpy().astype(np.intp)
        suffixes = (
            self._distinct >> _SYMBOL_BITS * (_PADDING - n) for n in range(ORDER)
        )
        self._levels = [np.unique(level, return_inverse=True) for level in suffixes]

    @cached_property
    def wanted(self) -> np.ndarray:
        """The lookup keys: n-grams in the first row and their contexts in the second."""
        return np.hstack(
            [
                [ngrams, ngrams & (1 << _SYMBOL_BITS * n) - 1]
                for n, (ngrams, _) in enumerate(self._levels)
            ]
        )

    def cross_entropies(self, values: np.ndarray) -> np.ndarray:
        """Return bits per symbol for each text and language, given the `lookup_ngrams` output for `wanted`."""
        total_bits = np.empty((len(self.symbols), values.shape[1]))
        for language_index, (discounted_probs, backoffs) in enumerate(zip(*values)):
            probabilities = np.full(len(self._distinct), 0.5**_SYMBOL_BITS)
            offset = 0
            for ngrams, inverse in self._levels:
                probabilities *= backoffs[offset:][inverse]
                probabilities += discounted_probs[offset:][inverse]
                offset += len(ngrams)
            bits = np.where(self._distinct == 0, 0, -np.log2(probabilities))
            total_bits[:, language_index] = np.add.reduceat(
                bits[self._which], self._starts
            )
        return total_bits / np.maximum(self.symbols, 1)[:, None]


@dataclass(frozen=True)
class CharacterModels:
    """Sharded models for `languages`, in one or more variants (the `edition` column), with `ngrams` n-grams in total."""

    shards: MaterializedFrame
    shard_count: int
    languages: list[str]
    ngrams: int


def estimate_models(counts: DataFrame, shard_ngrams: int) -> CharacterModels:
    """Estimate variant 0 from all `counts`, in shards of about `shard_ngrams`. Shard size does not affect results."""
    return _estimate_model_variants(
        counts.withColumn("edition", lit(0)), 1, shard_ngrams
    )


def estimate_held_out_models(
    counts: DataFrame, fold_count: int, shard_ngrams: int
) -> CharacterModels:
    """Estimate one model variant per fold, trained on all the other folds."""
    out_of_fold_sums = ", ".join(
        f"sum(if(fold = {fold}, 0, seen))" for fold in range(fold_count)
    )
    totals = aggregate(
        counts, ["lang", "gram"], {"others": f"array({out_of_fold_sums})"}
    )
    variant_counts = totals.selectExpr(
        "lang", "gram", "posexplode(others) AS (edition, seen)"
    )
    return _estimate_model_variants(
        variant_counts.filter("seen > 0"), fold_count, shard_ngrams
    )


def _estimate_model_variants(
    counts: DataFrame, variant_count: int, shard_ngrams: int
) -> CharacterModels:
    ngrams = save(_compute_adjusted_counts(counts))
    shard_count = max(math.ceil(ngrams.count / variant_count / shard_ngrams), 1)
    # Ney's discount estimate from n-grams with adjusted counts 1 and 2, smoothed to stay in (0, 1) if there are none.
    discount = "(count_if(weight = 1) + 1) / (count_if(weight = 1) + 2 * count_if(weight = 2) + 2)"
    discounts = save(
        aggregate(ngrams.rows, ["edition", "lang", "length"], {"discount": discount})
    )
    array_schema = ", ".join(f"{name} binary" for name in _SHARD_ARRAYS)
    shards = (
        lookup_join(
            ngrams.rows,
            discounts.rows,
            ["edition", "lang", "length"],
            "inner",
            discounts.count,
        )
        .withColumn(
            "context",
            expr(f"gram & (shiftleft(1L, {_SYMBOL_BITS} * (length - 1)) - 1)"),
        )
        .withColumn("shard", expr(f"context % {_SHARD_PRIME} % {shard_count}"))
        .groupBy("edition", "shard", "lang")
        .applyInArrow(
            _smooth_shard, f"edition int, shard long, lang string, {array_schema}"
        )
    )
    languages = sorted(
        row.lang for row in discounts.rows.select("lang").distinct().collect()
    )
    models = CharacterModels(
        advance(ngrams, shards), shard_count, languages, ngrams.count
    )
    discounts.discard()
    return models


def _compute_adjusted_counts(counts: DataFrame) -> DataFrame:
    """Compute `weight`: the raw count at the highest order, else the continuation count (distinct preceding symbols)."""
    suffixes = counts.selectExpr(
        "*", f"explode(sequence(0, {ORDER - 1})) AS dropped"
    ).selectExpr(
        "edition",
        "lang",
        "seen",
        f"{ORDER} - dropped AS length",
        f"shiftrightunsigned(gram, {_SYMBOL_BITS} * dropped) AS gram",
        f"shiftrightunsigned(gram, {_SYMBOL_BITS} * greatest(dropped - 1, 0)) AS longer",
    )
    aggregations = {
        "weight": f"if(length = {ORDER}, sum(seen), count(DISTINCT longer))"
    }
    return aggregate(suffixes, ["edition", "lang", "length", "gram"], aggregations)


def _smooth_shard(rows: pa.Table) -> pa.Table:
    """Smooth one language's part of a shard and pack it into one row. Sorting makes the summation order deterministic."""
    rows = rows.sort_by("gram")
    adjusted_counts = rows["weight"].to_numpy()
    contexts, inverse = np.unique(rows["context"].to_numpy(), return_inverse=True)
    discounted_probs = (adjusted_counts - rows["discount"].to_numpy()) / np.bincount(
        inverse, adjusted_counts
    )[inverse]
    prob_map = SortedHashMap.of(rows["gram"].to_numpy(), discounted_probs)
    backoff_map = SortedHashMap.of(contexts, 1 - np.bincount(inverse, discounted_probs))
    arrays = {
        name: [data]
        for name, data in zip(
            _SHARD_ARRAYS, prob_map.to_bytes() + backoff_map.to_bytes()
        )
    }
    return pa.table(
        {name: rows[name][:1] for name in ("edition", "shard", "lang")} | arrays
    )
