"""Document quality classifier using boosted trees over full-text statistics."""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, xxhash64

from ledgersift.functions.formulas import aggregate
from ledgersift.llm.boosting import BoostingParams, TreeEnsemble, fit_forest
from ledgersift.llm.text_statistics import STATISTIC_NAMES, compute_text_statistics
from ledgersift.llm.texts import iter_text_chunks
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.folders import Folder

_MODEL_FILE = "forest.json"


def document_statistics(text: Column) -> Column:
    """Return a struct of the `STATISTIC_NAMES` values for each full text. All are 0 for a null or empty text."""

    @arrow_udf(", ".join(f"{name} float" for name in STATISTIC_NAMES))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        values = np.concatenate(
            [compute_text_statistics(chunk) for _, chunk in iter_text_chunks(texts)]
        )
        return pa.StructArray.from_arrays(list(values.T.copy()), STATISTIC_NAMES)

    return compute_statistics(text.cast("string"))


@dataclass(frozen=True)
class QualityClassifier:
    """A boosted-tree model. Its size depends only on tree count and depth, so it is serialized with the tasks."""

    forest: TreeEnsemble

    def score(self, text: Column) -> Column:
        """Return the probability that each full text is high quality. A null text is scored as an empty one.

        Rows are scored independently: there is no shuffle, duplicate rows get equal scores, other columns are
        ignored, and empty input gives empty output. A task processes a megabyte of text at a time, or its
        longest text if that is larger.
        """

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            scores = [
                self.forest.probabilities(compute_text_statistics(chunk))
                for _, chunk in iter_text_chunks(texts)
            ]
            return pa.array(np.concatenate(scores))

        return predict_quality(text.cast("string"))

    def accepted(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to documents whose `text` scores at least `threshold`, preserving all columns and duplicates."""
        return documents.filter(self.score(documents["text"]) >= threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model so that later crawls are scored consistently. The folder must not already contain one."""
        model_data = {
            "statistics": np.array(STATISTIC_NAMES)[self.forest.features].tolist(),
            "thresholds": np.where(
                np.isinf(self.forest.thresholds), None, self.forest.thresholds
            ).tolist(),
            "leaves": self.forest.leaves.tolist(),
            "prior": self.forest.prior,
        }
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(model_data))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load the classifier saved at `path`. Fails if a tree splits on a statistic that is no longer computed."""
        model_data = json.loads(Folder(spark, path).read_text(_MODEL_FILE))
        features = np.array(
            [
                [STATISTIC_NAMES.index(name) for name in tree]
                for tree in model_data["statistics"]
            ],
            np.intp,
        )
        splits = np.array(model_data["thresholds"], float)
        return cls(
            TreeEnsemble(
                features,
                np.where(np.isnan(splits), np.inf, splits),
                np.array(model_data["leaves"]),
                model_data["prior"],
            )
        )


def fit_quality_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    boosting_params: BoostingParams = BoostingParams(),
) -> QualityClassifier:
    """Train on the `text` of the documents whose `doc_id` has a binary `quality` label (1 or 0) in `labels`.

    At most `max_examples` documents are sampled by id hash, so the fit is independent of row order and
    partitioning. Sampling happens before the documents are read: no text is shuffled, and only the
    statistics are collected to the driver. Labels without a matching document count towards the limit.

    Null ids and null labels are dropped. Duplicate labels resolve to the minimum, and duplicate documents
    count once. Other columns in either table are ignored. With no training examples, every text scores 0.5.
    """
    valid_labels_df = labels.selectExpr(
        "doc_id", "int(int(quality) <> 0) AS quality"
    ).dropna()
    deduped_labels_df = aggregate(
        valid_labels_df, ["doc_id"], {"quality": "min(quality)"}
    )
    sampled_labels_df = deduped_labels_df.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    labeled_df = lookup_join(
        documents.select("doc_id", "text"),
        sampled_labels_df,
        ["doc_id"],
        "inner",
        max_examples,
    )
    features_df = labeled_df.select(
        "doc_id", "quality", document_statistics(col("text")).alias("statistics")
    )
    examples_df = features_df.select("doc_id", "quality", "statistics.*").distinct()
    sample = (
        examples_df.orderBy(xxhash64(*examples_df.columns), "doc_id")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = np.column_stack(
        [sample[name].to_numpy() for name in STATISTIC_NAMES]
    )
    return QualityClassifier(
        fit_forest(feature_matrix, sample["quality"].to_numpy(), boosting_params)
    )
