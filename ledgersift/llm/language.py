"""Language identification by lowest cross-entropy, with rejection of texts that match no known language."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from statistics import median
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    inline,
    lit,
    posexplode,
)

from ledgersift.functions.formulas import aggregate
from ledgersift.llm.entropy_scoring import CrossEntropyScorer, unique_column_name
from ledgersift.llm.kneser_ney import (
    count_ngrams,
    estimate_held_out_models,
    estimate_models,
)
from ledgersift.sources.scratch import save

UNDETERMINED = "und"

_NUM_FOLDS = 3
_MIN_CALIBRATION_TEXTS = 30
_STANDARD_ERRORS = 3
_MIN_STDDEV = 1.0
# An unseen letter costs over 16 bits, and at least every second symbol is a letter.
_UNKNOWN_SCRIPT_BITS = 8.0
# Bits per symbol under a model with no training data.
_UNTRAINED_BITS = 16.0
_PREDICTION_SCHEMA = (
    "lang_pred string, score double, cross_entropy double, rejected boolean"
)


class Calibration(NamedTuple):
    """A language's cross-entropy threshold for long texts (`limit`) and per-symbol standard deviation (`spread`).

    The default is not `measured`: it only rejects unknown scripts and never lowers an accepted text's score.
    """

    limit: float = _UNKNOWN_SCRIPT_BITS
    spread: float = _MIN_STDDEV
    measured: bool = False


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one character model and one cross-entropy rejection threshold per language."""

    scorer: CrossEntropyScorer
    calibrations: Mapping[str, Calibration]

    @property
    def languages(self) -> list[str]:
        return self.scorer.models.languages

    def identify(
        self, documents: DataFrame, output_col: str = "prediction"
    ) -> DataFrame:
        """Add a struct column of `lang_pred`, `score`, `cross_entropy` (bits per symbol) and `rejected`.

        Predicts the language with the lowest cross-entropy over the whole `text`, breaking ties by name.
        A text is rejected if it exceeds that language's threshold by more than three standard errors,
        which gives short texts more tolerance. The score, from 0 to 1, is a softmax confidence against
        the other languages and the threshold.

        Null texts and texts without letters are `und`, score 0 and are rejected. If no language was
        trained, all other texts are also `und` but are not rejected. Duplicate rows get identical results
        and empty input returns no rows. All columns are preserved, but an existing `output_col` is replaced.
        """
        calibrations = [
            self.calibrations.get(language, Calibration())
            for language in self.languages
        ]
        return self.scorer.scored(
            documents,
            lit(0),
            output_col,
            _PREDICTION_SCHEMA,
            partial(_predict_languages, self.languages, calibrations),
        )

    def accepted(self, documents: DataFrame) -> DataFrame:
        """Filter out rejected documents, leaving the columns unchanged."""
        temp_col = unique_column_name(documents, "prediction")
        return (
            self.identify(documents, temp_col)
            .filter(f"NOT {temp_col}.rejected")
            .drop(temp_col)
        )


def _predict_languages(
    languages: Sequence[str],
    known: Sequence[Calibration],
    texts: list[str],
    entropies: np.ndarray,
    lengths: np.ndarray,
) -> pa.StructArray:
    has_no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
    if not languages:
        return _to_prediction_struct(
            [UNDETERMINED] * len(texts),
            np.zeros(len(texts)),
            [None] * len(texts),
            has_no_letters,
        )
    best_index = entropies.argmin(axis=1)
    min_entropy = entropies.min(axis=1)
    threshold, stddev, measured = np.array(known)[best_index].T
    std_error = stddev / np.sqrt(np.maximum(lengths, 1))
    threshold = threshold + _STANDARD_ERRORS * std_error
    reject_class_entropy = np.where(
        (measured > 0) | (min_entropy > threshold), threshold, np.inf
    )
    logits = (
        min_entropy[:, None] - np.column_stack([entropies, reject_class_entropy])
    ) / std_error[:, None]
    return _to_prediction_struct(
        np.where(has_no_letters, UNDETERMINED, np.array(languages, object)[best_index]),
        np.where(has_no_letters, 0, np.exp(-np.logaddexp.reduce(logits, axis=1))),
        np.ma.array(min_entropy, mask=has_no_letters),
        has_no_letters | (min_entropy > threshold),
    )


def _to_prediction_struct(languages, scores, entropies, rejected) -> pa.StructArray:
    columns = [
        pa.array(languages, pa.string()),
        scores,
        pa.array(entropies, pa.float64()),
        rejected,
    ]
    return pa.StructArray.from_arrays(
        columns, ["lang_pred", "score", "cross_entropy", "rejected"]
    )


def fit_language_identifier(
    examples: DataFrame,
    false_rejection_rate: float = 0.001,
    shard_ngrams: int = 1_000_000,
    broadcast_ngrams: int = 4_000_000,
) -> LanguageIdentifier:
    """Train on all rows of `examples` that have a `lang` and a letter in their `text`. Other columns are ignored.

    Rejection is calibrated by three-fold cross-validation, with folds assigned by text hash so that
    duplicates share a fold. At most about `false_rejection_rate` of a language's own texts exceed its
    threshold. A language without an estimate, such as one with a single text, falls back to the median
    threshold of the others.

    No n-grams are pruned. Models with up to `broadcast_ngrams` are broadcast, at about 16 bytes per n-gram;
    larger ones are joined to the texts in shards of about `shard_ngrams`. Neither setting affects results.
    """
    fold_expr = f"pmod(xxhash64(string(text)), {_NUM_FOLDS}) AS fold"
    examples = examples.selectExpr(
        "string(lang) AS lang", "string(text) AS text", fold_expr
    ).dropna()
    counts = save(count_ngrams(examples))
    cv_scorer = CrossEntropyScorer(
        estimate_held_out_models(counts.rows, _NUM_FOLDS, shard_ngrams),
        broadcast_ngrams,
    )
    estimates = (
        _estimate_thresholds(
            _score_held_out_texts(cv_scorer, examples), false_rejection_rate
        )
        if cv_scorer.models.languages
        else []
    )
    cv_scorer.discard()
    models = estimate_models(counts.rows, shard_ngrams)
    counts.discard()
    return LanguageIdentifier(
        CrossEntropyScorer(models, broadcast_ngrams),
        _build_calibrations(models.languages, estimates),
    )


def _score_held_out_texts(
    cv_scorer: CrossEntropyScorer, examples: DataFrame
) -> DataFrame:
    """Return the cross-entropy (`bits`) of each text under every `model` trained without its fold.

    Texts that fit another language's model better than their own are dropped, to guard against label noise.
    """

    def round_entropies(
        texts: list[str], entropies: np.ndarray, lengths: np.ndarray
    ) -> pa.StructArray:
        rounded = np.where(entropies == _UNTRAINED_BITS, np.inf, entropies.round(2))
        return pa.StructArray.from_arrays(
            [rounded.tolist(), lengths], ["entropies", "symbols"]
        )

    languages = lit(cv_scorer.models.languages)
    return (
        cv_scorer.scored(
            examples,
            col("fold"),
            "found",
            "entropies array<double>, symbols long",
            round_entropies,
        )
        .select("lang", inline(array("found")))
        .withColumn(
            "own",
            get("entropies", array_position(languages, col("lang")).cast("int") - 1),
        )
        .filter("symbols > 0 AND own = array_min(entropies)")
        .select("lang", "symbols", posexplode("entropies").alias("place", "bits"))
        .withColumn("model", languages[col("place")])
        .filter("bits < double('inf')")
    )


def _estimate_thresholds(scores: DataFrame, false_rejection_rate: float) -> list[Row]:
    """Estimate each language's threshold from its model's held-out scores on its own and other languages.

    The threshold is the midpoint between the language's median and that of the nearest other language,
    with the latter capped at twice the former. It is raised if it would exceed `false_rejection_rate`.
    A language with few texts gets no estimate if its threshold would accept the nearest language.
    """
    sum_of_squares = (
        "sum(symbols * bits * bits) - pow(sum(symbols * bits), 2) / sum(symbols)"
    )
    pair_aggs = {
        "texts": "count(*)",
        "middle": "median(bits)",
        "high": f"percentile(bits, {1 - false_rejection_rate}D)",
        "spread": f"greatest(round(sqrt(greatest({sum_of_squares}, 0) / count(*)), 3), {_MIN_STDDEV}D)",
    }
    same_lang_aggs = {
        name: f"max(if(lang = model, {name}, NULL))" for name in pair_aggs
    }
    other_lang_aggs = {"nearest": "min(if(lang <> model, middle, NULL))"}
    model_stats = aggregate(
        aggregate(scores, ["model", "lang"], pair_aggs),
        ["model"],
        same_lang_aggs | other_lang_aggs,
    )
    thresholds = model_stats.filter("middle IS NOT NULL").selectExpr(
        "*",
        "greatest(high, (middle + least(nearest, 2 * middle)) / 2) AS bound",
        f"texts >= {_MIN_CALIBRATION_TEXTS} AS reliable",
    )
    return thresholds.filter("reliable OR nearest IS NULL OR bound < nearest").collect()


def _build_calibrations(
    languages: Sequence[str], estimates: Sequence[Row]
) -> dict[str, Calibration]:
    """Give every language a finite threshold. Small-sample `spread` is noisy, so it is capped at the pooled value."""
    reliable_rows = [row for row in estimates if row.reliable]
    pooled = Calibration()
    if reliable_rows:
        pooled = Calibration(
            median(row.bound for row in reliable_rows),
            median(row.spread for row in reliable_rows),
            True,
        )
    return dict.fromkeys(languages, pooled) | {
        row.model: Calibration(
            row.bound,
            row.spread if row.reliable else min(row.spread, pooled.spread),
            True,
        )
        for row in estimates
    }
