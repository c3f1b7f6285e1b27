"""Tune the quality classifier's threshold by comparing corpus retention, precision and recall."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from ledgersift.functions.formulas import aggregate, extend
from ledgersift.llm.quality import QualityClassifier

_COUNT_COLUMNS = ("documents", "bytes", "good", "bad")


def build_threshold_table(
    classifier: QualityClassifier,
    documents: DataFrame,
    labels: DataFrame,
    num_steps: int = 100,
) -> DataFrame:
    """Return metrics for `classifier.accepted` at each `threshold` from 0 to 1, in `num_steps` equal steps.

    `kept_documents` and `kept_bytes` cover all accepted rows. `kept_good` and `kept_bad` cover those with a
    `quality` in `labels`, which should be held out from training. `precision`, `recall` and `kept_byte_share`
    are derived from these counts and are null when the denominator is zero.

    Duplicate documents are each counted, and a null text has zero bytes. Null ids and null labels are treated as
    unlabeled, and duplicate labels resolve to the minimum. Other columns are ignored, and empty input gives zero
    counts. Each text is scored once and never shuffled. Rows are aggregated by id and step before the label join.
    """
    if num_steps < 1:
        raise ValueError("There must be at least one step.")
    text = documents["text"].cast("string")
    scored_df = documents.select(
        "doc_id",
        classifier.score(text).alias("score"),
        octet_length(text).alias("size"),
    )
    # Compare against the exact threshold that is returned, so rounding error cannot move a score across it.
    nearest_step = f"floor(score * {num_steps} + 0.5D)"
    binned_df = extend(
        scored_df,
        {"step": f"{nearest_step} - int(score < {nearest_step} / {num_steps}D)"},
    )
    counts_df = aggregate(
        binned_df, ["doc_id", "step"], {"documents": "count(*)", "bytes": "sum(size)"}
    )
    deduped_labels_df = aggregate(
        labels.select("doc_id", "quality"),
        ["doc_id"],
        {"is_good": "bool_and(int(quality) <> 0)"},
    )
    labeled_df = counts_df.join(
        deduped_labels_df.hint("merge"), "doc_id", "left"
    ).selectExpr(
        "step",
        "documents",
        "bytes",
        "IF(is_good, documents, 0) AS good",
        "IF(NOT is_good, documents, 0) AS bad",
    )
    all_steps_df = documents.sparkSession.range(
        num_steps + 1, numPartitions=1
    ).selectExpr("id", *["0L"] * len(_COUNT_COLUMNS))
    histogram_df = aggregate(
        labeled_df.union(all_steps_df),
        ["step"],
        {name: f"sum({name})" for name in _COUNT_COLUMNS},
    )
    cumulative_exprs = (
        f"sum({name}) OVER (ORDER BY step DESC) AS kept_{name}"
        for name in _COUNT_COLUMNS
    )
    metric_exprs = {
        "precision": "try_divide(kept_good, kept_good + kept_bad)",
        "recall": "try_divide(kept_good, max(kept_good) OVER ())",
        "kept_byte_share": "try_divide(kept_bytes, max(kept_bytes) OVER ())",
    }
    return extend(
        histogram_df.selectExpr(f"step / {num_steps}D AS threshold", *cumulative_exprs),
        metric_exprs,
    )


def find_lowest_threshold(metrics: DataFrame, min_precision: float) -> float | None:
    """Return the lowest threshold in a `build_threshold_table` result that reaches `min_precision`, or None."""
    return (
        metrics.filter(col("precision") >= min_precision)
        .agg(F.min("threshold"))
        .first()[0]
    )
