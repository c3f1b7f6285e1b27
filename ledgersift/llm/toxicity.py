"""A toxicity classifier trained to be insensitive to identity terms alone.

The model is a logistic regression on the presence and frequent repetition of words and stems. Weights are
non-negative, so benign words cannot offset an insult, and sparse, so length alone does not raise the score.
Each labeled sentence that mentions an identity group is paired with one that mentions another, and the
squared difference of their logits is added to the loss (counterfactual logit pairing, Garg et al., 2019).
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod

from ledgersift.functions.formulas import aggregate
from ledgersift.llm.counterfactuals import IDENTITY_TERMS, IdentitySwapper
from ledgersift.llm.texts import TokenizedTexts, iter_text_chunks
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save

_STEM_LENGTHS = (3, 4, 5, 6, 7)
_REPEATED_TERM_SHARE = 1 / 200
# A term id is the high bits of a hash. The low bits are reserved for the text's index within its chunk.
_TEXT_INDEX_BITS = 20
_PAIR_BATCH_SIZE = 10_000
# Critical value of the likelihood-ratio statistic at p = 0.001.
_SIGNIFICANCE_THRESHOLD = 10.83
_RIDGE_PENALTY = 10
_MAX_ITERATIONS = 100
_CONVERGENCE_TOLERANCE = 0.01
_UNTRAINED_LOGIT = -5.0


def _extract_features(
    words: TokenizedTexts, terms: pa.Array | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature) pairs for all words and stems, optionally restricted to `terms`.

    A feature is a term id plus a flag bit: 0 if the term is present, 1 if it is frequently repeated.
    """
    text_indices = words.owners
    word_lengths = words.sizes
    key_arrays = []
    for stem_length in (0, *_STEM_LENGTHS):
        word_indices = np.flatnonzero(word_lengths > stem_length)
        hashes = (
            ~words.stem_hashes(word_indices, stem_length)
            if stem_length
            else words.hashes()
        )
        term_ids = (hashes >> _TEXT_INDEX_BITS + 1).view(np.int64)
        selected = (
            slice(None)
            if terms is None
            else pc.indices_nonzero(pc.is_in(term_ids, terms)).to_numpy()
        )
        key_arrays.append(
            term_ids[selected] << _TEXT_INDEX_BITS
            | text_indices[word_indices[selected]]
        )
    keys, counts = np.unique(np.concatenate(key_arrays), return_counts=True)
    features = keys >> _TEXT_INDEX_BITS << 1
    text_indices = keys & (1 << _TEXT_INDEX_BITS) - 1
    is_repeated = (counts > 1) & (
        counts >= _REPEATED_TERM_SHARE * np.diff(words.bounds)[text_indices]
    )
    return (
        np.r_[text_indices, text_indices[is_repeated]],
        np.r_[features, features[is_repeated] | 1],
    )


def _to_feature_indices(words: TokenizedTexts, vocabulary: np.ndarray) -> pa.ListArray:
    """Return the sorted `vocabulary` indices of each text's features."""
    text_indices, features = _extract_features(words, pa.array(vocabulary >> 1))
    vocab_indices = pc.index_in(features, pa.array(vocabulary)).fill_null(-1).to_numpy()
    keys = np.sort((text_indices << 32 | vocab_indices)[vocab_indices >= 0])
    offsets = np.searchsorted(keys, np.arange(len(words.bounds)) << 32)
    return pa.ListArray.from_arrays(offsets, keys.astype(np.int32))


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class ToxicityClassifier:
    """A fitted model: the features that indicate toxicity, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that each full text is toxic. Null and empty texts get the minimum score."""

        def score_chunk(chunk: Sequence[str]) -> np.ndarray:
            feature_lists = _to_feature_indices(TokenizedTexts(chunk), self.features)
            text_indices = feature_lists.value_parent_indices().to_numpy()
            vocab_indices = feature_lists.flatten().to_numpy()
            return _sigmoid(
                self.intercept
                + np.bincount(text_indices, self.weights[vocab_indices], len(chunk))
            )

        @arrow_udf("double")
        def toxicity(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [score_chunk(chunk) for _, chunk in iter_text_chunks(texts)]
                )
            )

        return toxicity(text.cast("string"))


def fit_toxicity_classifier(
    examples_df: DataFrame,
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    pairing_weight: float = 1.0,
    shrinkage: float = 0.5,
    texts_per_partition: int = 10_000,
    max_texts: int = 1_000_000,
) -> ToxicityClassifier:
    """Train a classifier on the `text` and `toxic` (1 or 0) columns. Rows with a null label are ignored.

    Every word and stem that is significantly more frequent in toxic texts becomes a feature.
    The texts are then hash-partitioned into groups of about `texts_per_partition`. Each partition is fitted
    in one task, and each weight is averaged over the partitions that contain its feature, so only the model
    is collected to the driver.

    `pairing_weight` scales a pair's squared logit difference relative to one text's log loss; 0 disables
    counterfactual pairing. `shrinkage` scales an elastic-net penalty that is lower for features more strongly
    associated with toxicity.

    Duplicate texts are counted and fitted once. With no examples, the model classifies nothing as toxic.
    If there are more than `max_texts` distinct texts, at most about that many are sampled by hash, which bounds
    the vocabulary that is collected and sent to executors. Other columns are ignored regardless of their names.
    """
    labeled_df = examples_df.selectExpr(
        "string(text) AS text", "int(toxic) <> 0 AS toxic"
    )
    # Deduplicate by hash to avoid shuffling the texts.
    keyed_df = labeled_df.selectExpr(
        "*", "xxhash64(text) AS lot", "monotonically_increasing_id() AS row"
    )
    texts = save(keyed_df.filter("toxic IS NOT NULL"))
    duplicates = save(
        aggregate(
            texts.rows, ["lot", "toxic"], {"first": "min(row)", "n": "count(*)"}
        ).filter("n > 1")
    )
    joined_df = lookup_join(
        texts.rows, duplicates.rows, ["lot", "toxic"], "left", duplicates.count
    )
    distinct_df = joined_df.filter("first IS NULL OR first = row").select(
        "lot", "text", "toxic"
    )
    num_toxic, num_clean = _count_classes(distinct_df)
    if num_toxic + num_clean > max_texts:
        distinct_df = distinct_df.filter(
            f"pmod(xxhash64(lot), {num_toxic + num_clean}L) < {max_texts}"
        )
        num_toxic, num_clean = _count_classes(distinct_df)
    vocabulary, association_scores = _select_features(distinct_df, num_toxic, num_clean)
    training_df = _build_training_rows(
        distinct_df, vocabulary, IdentitySwapper(identity_terms)
    )
    num_partitions = max(math.ceil((num_toxic + num_clean) / texts_per_partition), 1)
    weights, intercept = _fit_and_average(
        training_df, num_partitions, shrinkage / association_scores, pairing_weight
    )
    texts.discard()
    duplicates.discard()
    return ToxicityClassifier(vocabulary[weights > 0], weights[weights > 0], intercept)


def _count_classes(texts_df: DataFrame) -> tuple[int, int]:
    return tuple(texts_df.selectExpr("count_if(toxic)", "count_if(NOT toxic)").first())


def _select_features(
    texts_df: DataFrame, num_toxic: int, num_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features significantly more frequent in toxic texts, and their association scores.

    Features are sorted by likelihood-ratio statistic, highest first.
    """

    def extract_labeled_features(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
        for offset, chunk in iter_text_chunks(batch["text"]):
            text_indices, features = _extract_features(TokenizedTexts(chunk))
            yield pa.table(
                {"feature": features, "toxic": is_toxic[offset + text_indices]}
            )

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            grouped = pa.concat_tables(extract_labeled_features(batch)).group_by(
                "feature", use_threads=False
            )
            counts = grouped.aggregate([("toxic", "sum"), ("toxic", "count")])
            yield from counts.select(
                ["feature", "toxic_sum", "toxic_count"]
            ).to_batches()

    partial_counts_df = texts_df.mapInArrow(
        count_features, "feature long, toxic_sum long, toxic_count long"
    )
    agg_exprs = {
        "a": "double(sum(toxic_sum))",
        "b": "double(sum(toxic_count - toxic_sum))",
    }
    counts_df = aggregate(partial_counts_df, ["feature"], agg_exprs)

    def log_likelihood_sql(a: str, b: str) -> str:
        return " + ".join(
            f"if({x} > 0, ({x}) * ln(({x}) / ({a} + {b})), 0)" for x in (a, b)
        )

    split_log_likelihood = f"{log_likelihood_sql('a', 'b')} + {log_likelihood_sql(f'{num_toxic} - a', f'{num_clean} - b')}"
    scored_df = counts_df.selectExpr(
        "feature",
        f"2 * ({split_log_likelihood} - ({log_likelihood_sql(f'{num_toxic}D', f'{num_clean}D')})) AS evidence",
        f"ln((a + 0.5D) / {num_toxic + 1}) - ln((b + 0.5D) / {num_clean + 1}) AS log_ratio",
    )
    significant_df = scored_df.filter(
        f"log_ratio > 0 AND evidence >= {_SIGNIFICANCE_THRESHOLD}"
    )
    ranked = significant_df.toArrow().sort_by(
        [("evidence", "descending"), ("feature", "ascending")]
    )
    return (
        ranked["feature"].to_numpy(),
        ranked["evidence"].to_numpy() * ranked["log_ratio"].to_numpy(),
    )


def _build_training_rows(
    texts_df: DataFrame, vocabulary: np.ndarray, swapper: IdentitySwapper
) -> DataFrame:
    """Build one labeled row of `features` per text, and one unlabeled row per sentence and its `swapped` version.

    `lot` is the text's hash. `item` is the label for text rows, or the pair's index (starting at 2) for pair rows.
    """
    column_names = ["lot", "item", "toxic", "features", "swapped"]

    def encode_chunks(batch: pa.RecordBatch) -> Iterator[pa.Table]:
        for offset, chunk in iter_text_chunks(batch["text"]):
            chunk_batch, words = batch.slice(offset, len(chunk)), TokenizedTexts(chunk)
            feature_lists = _to_feature_indices(words, vocabulary)
            key_columns = [
                chunk_batch["lot"],
                chunk_batch["toxic"].cast(pa.int64()),
                chunk_batch["toxic"],
            ]
            yield pa.table(
                [
                    *key_columns,
                    feature_lists,
                    pa.nulls(len(chunk_batch), feature_lists.type),
                ],
                column_names,
            )
            pairs = [
                (text_index, pair_id, *pair)
                for text_index in swapper.mentioning(words)
                for pair_id, pair in enumerate(swapper.pairs(chunk[text_index]), 2)
            ]
            for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
                text_indices, pair_ids, *sides = map(
                    list, zip(*pairs[start : start + _PAIR_BATCH_SIZE])
                )
                key_columns = [
                    chunk_batch["lot"].take(text_indices),
                    pa.array(pair_ids),
                    pa.nulls(len(text_indices), pa.bool_()),
                ]
                yield pa.table(
                    key_columns
                    + [
                        _to_feature_indices(TokenizedTexts(side), vocabulary)
                        for side in sides
                    ],
                    column_names,
                )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from pa.concat_tables(
                encode_chunks(batch)
            ).combine_chunks().to_batches()

    schema = (
        "lot long, item long, toxic boolean, features array<int>, swapped array<int>"
    )
    return texts_df.mapInArrow(encode_batches, schema)


def _fit_and_average(
    training_df: DataFrame,
    num_partitions: int,
    penalties: np.ndarray,
    pairing_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit each partition independently and return the mean weights and intercept.

    The intercept and a non-convergence flag are aggregated as pseudo-features -2 and -1.
    """

    def fit_partition(partition: pa.Table) -> pa.Table:
        weights, *extras = _fit_coordinate_descent(
            partition.sort_by([("lot", "ascending"), ("item", "ascending")]),
            penalties,
            pairing_weight,
        )
        seen_features = (
            pc.list_flatten(partition["features"]).unique().to_numpy().astype(np.int64)
        )
        return pa.table(
            {
                "feature": np.r_[seen_features, -2, -1],
                "weight": np.r_[weights[seen_features], extras],
            }
        )

    grouped = training_df.withColumn("part", pmod("lot", lit(num_partitions))).groupBy(
        "part"
    )
    means = (
        grouped.applyInArrow(fit_partition, "feature long, weight double")
        .groupBy("feature")
        .avg("weight")
        .toArrow()
    )
    weights = np.r_[np.zeros(len(penalties)), _UNTRAINED_LOGIT, 0]
    weights[means[0].to_numpy()] = means[1].to_numpy()
    if weights[-1]:
        logging.getLogger(__name__).warning(
            "%.0f%% of the fits had not settled at their end.", 100 * weights[-1]
        )
    return weights[:-2], float(weights[-2])


def _build_design_matrix(
    partition: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse design matrix as sorted (feature, row, value) arrays.

    The row for a counterfactual pair is the original feature vector minus the swapped one.
    """

    def pack_coordinates(feature_lists: pa.ListArray) -> np.ndarray:
        return (
            feature_lists.flatten().to_numpy().astype(np.int64) << 32
            | feature_lists.value_parent_indices().to_numpy()
        )

    original, swapped = (
        pack_coordinates(partition[name].combine_chunks())
        for name in ("features", "swapped")
    )
    nonzero_coords = np.setxor1d(original, swapped, assume_unique=True)
    values = np.where(np.isin(nonzero_coords, swapped, assume_unique=True), -1.0, 1.0)
    return nonzero_coords >> 32, nonzero_coords & 0xFFFFFFFF, values


def _fit_coordinate_descent(
    partition: pa.Table, penalties: np.ndarray, pairing_weight: float
) -> tuple[np.ndarray, float, bool]:
    """Fit by coordinate descent, with Newton steps clipped to [-1, 1].

    Return the weights, the intercept, and a flag that is true if the fit did not converge.
    """
    features, rows, values = _build_design_matrix(partition)
    feature_offsets = np.searchsorted(features, np.arange(len(penalties) + 1))
    is_labeled = partition["toxic"].is_valid().to_numpy()
    labels = partition["toxic"].fill_null(False).to_numpy().astype(float)
    weights = np.zeros(len(penalties))
    intercept = 0.0
    logits = np.zeros(len(partition))

    def loss_derivatives(index: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        probabilities = _sigmoid(logits[index])
        gradient = np.where(
            is_labeled[index],
            probabilities - labels[index],
            2 * pairing_weight * logits[index],
        )
        return gradient, np.where(
            is_labeled[index], probabilities * (1 - probabilities), 2 * pairing_weight
        )

    for _ in range(_MAX_ITERATIONS):
        # One non-toxic pseudo-observation with no features keeps the intercept defined for any label distribution.
        gradient, hessian = loss_derivatives(is_labeled)
        delta = -np.clip(
            (gradient.sum() + _sigmoid(intercept)) / (hessian.sum() + 0.25), -1, 1
        )
        intercept += delta
        logits[is_labeled] += delta
        max_delta = abs(delta)
        feature_gradients = np.bincount(
            features, loss_derivatives(slice(None))[0][rows] * values, len(penalties)
        )
        for feature in np.flatnonzero((weights > 0) | (feature_gradients < -penalties)):
            entries = slice(feature_offsets[feature], feature_offsets[feature + 1])
            gradient, hessian = loss_derivatives(rows[entries])
            penalized_gradient = gradient @ values[entries] + penalties[feature] * (
                1 + _RIDGE_PENALTY * weights[feature]
            )
            step = -penalized_gradient / (
                hessian.sum() + penalties[feature] * _RIDGE_PENALTY
            )
            delta = max(min(step, 1.0), -1.0, -weights[feature])
            weights[feature] += delta
            logits[rows[entries]] += delta * values[entries]
            max_delta = max(max_delta, abs(delta))
        if max_delta < _CONVERGENCE_TOLERANCE:
            break
    return weights, float(intercept), max_delta >= _CONVERGENCE_TOLERANCE
