"""Tests for the quality classifier: statistics and trees against reference implementations, and held-out accuracy.

All texts are synthetic, and the low-quality ones are deliberately corrupted.
"""

import math
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from ledgersift.llm import quality, queries
from ledgersift.llm.boosting import BoostingParams, fit_forest
from ledgersift.llm.quality import (
    QualityClassifier,
    document_statistics,
    fit_quality_classifier,
)
from tests.comparing import assert_rows_equal, collect_rows, run_sql
from tests.llm.corpora import make_df, get_executed_plan, random_text

LABELS_SCHEMA = "doc_id long, quality int"


def share(numerator, denominator):
    return numerator / denominator if denominator else 0


def reference_statistics(text):
    categories = Counter(map(unicodedata.category, text))
    major = Counter(category[0] for category in categories.elements())
    upper = categories["Lu"] + categories["Lt"]
    class_counts = [
        upper,
        major["L"] + major["M"] - upper,
        major["N"],
        major["P"],
        major["S"],
        major["Z"] + major["C"],
    ]
    stats = [
        len(text),
        *(
            share(count, len(text))
            for count in [*class_counts, sum(map(text.count, ".!?。"))]
        ),
    ]
    words = re.findall(r"[^\W_]+", text.lower())
    word_lengths = list(map(len, words))
    stats += [
        len(words),
        share(sum(word_lengths), len(words)),
        max(word_lengths, default=0),
    ]
    stats.append(share(sum(length <= 3 for length in word_lengths), len(words)))
    for ngram_size in (1, 2, 3, 5):
        ngram_counts = Counter(zip(*(words[offset:] for offset in range(ngram_size))))
        repeats = [count - 1 for count in ngram_counts.values()]
        stats += [
            share(sum(repeats), ngram_counts.total()),
            share(max(repeats, default=0), ngram_counts.total()),
        ]
    lines = [line.strip() for line in text.split("\n") if line.strip()]
    duplicate_lines = [line for n, line in enumerate(lines) if line in lines[:n]]
    num_chars = len("".join(lines))
    line_totals = [
        num_chars,
        sum(line[-1] in ".!?。" for line in lines),
        len(duplicate_lines),
    ]
    stats += [len(lines), *(share(count, len(lines)) for count in line_totals)]
    return [*stats, share(len("".join(duplicate_lines)), num_chars)]


def test_statistics_match_reference(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n\t",
        "a",
        "a",
        "One two. One two!\n\nMENU | 12 €\n MENU | 12 €",
        "猫。\U0001f600\0",
        "la " * 9,
    ]
    texts += [
        f"{random_text(rng, num_words)}.\n{random_text(rng, 5, 'east').upper()}"
        for num_words in (3, 40, 200_000)
    ]
    actual = dict(
        make_df(spark, enumerate(texts))
        .select("doc_id", document_statistics(col("text")))
        .collect()
    )
    for doc_id, text in enumerate(texts):
        assert list(actual[doc_id]) == pytest.approx(
            reference_statistics(text or ""), rel=1e-6
        )


def reference_boosting(rows, labels, params):
    """Return probabilities from recursively built boosted trees that try every feature value as a split threshold."""

    def grow_tree(indices, depth):
        def gradient_stats(subset):
            return (
                sum(scores[i] - labels[i] for i in subset),
                sum(scores[i] * (1 - scores[i]) for i in subset) + params.ridge,
            )

        def leaf_gain(subset):
            return gradient_stats(subset)[0] ** 2 / gradient_stats(subset)[1] / 2

        splits = [
            (
                [i for i in indices if rows[i][feature] <= threshold],
                [i for i in indices if rows[i][feature] > threshold],
            )
            for feature in range(len(rows[0]))
            for threshold in sorted({rows[i][feature] for i in indices})
        ]
        valid_splits = [
            split
            for split in splits
            if depth and min(map(len, split)) >= params.min_leaf_rows
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(leaf_gain, split)), default=None
        )
        if (
            best_split
            and sum(map(leaf_gain, best_split)) - leaf_gain(indices) > params.min_gain
        ):
            return grow_tree(best_split[0], depth - 1) | grow_tree(
                best_split[1], depth - 1
            )
        return dict.fromkeys(
            indices,
            -params.learning_rate
            * gradient_stats(indices)[0]
            / gradient_stats(indices)[1],
        )

    logits = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        labels
    )
    for _ in range(params.trees):
        scores = [1 / (1 + math.exp(-logit)) for logit in logits]
        updates = grow_tree(range(len(rows)), params.depth)
        logits = [logit + updates[i] for i, logit in enumerate(logits)]
    return [1 / (1 + math.exp(-logit)) for logit in logits]


def test_histogram_trees_match_exact_greedy_reference():
    rng = np.random.default_rng(2)
    features = rng.integers(0, 12, (400, 4)).astype(np.float32)
    params = BoostingParams(trees=6, depth=3, min_leaf_rows=10)
    labels = (
        (features[:, 0] > 4) ^ (features[:, 2] > 7) ^ (rng.random(400) < 0.1)
    ).astype(int)
    expected = reference_boosting(features.tolist(), labels.tolist(), params)
    assert fit_forest(features, labels, params).probabilities(
        features
    ) == pytest.approx(expected)


def test_histogram_trees_learn_nonlinear_decision_boundary():
    features = np.random.default_rng(3).normal(size=(12_000, 3))
    labels = (np.hypot(features[:, 0], features[:, 1]) < 1.2).astype(int)
    scores = fit_forest(features[:6_000], labels[:6_000]).probabilities(
        features[6_000:]
    )
    assert ((scores > 0.5) == labels[6_000:]).mean() > 0.97


def test_classifies_held_out_documents_accurately(spark, medium_dir):
    result = queries.document_quality(spark, medium_dir)
    assert "Exchange" not in get_executed_plan(result)
    rows, labels = result.collect(), dict(
        run_sql(medium_dir, "SELECT doc_id, quality FROM labels")
    )
    assert [(len(rows),)] == run_sql(medium_dir, "SELECT count(*) FROM documents")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.98 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert (
        confusion_matrix[0, 0]
        >= 0.8 * (confusion_matrix[0, 0] + confusion_matrix[0, 1])
        > 0
    )


def make_labelled_corpus(num_docs):
    rng = random.Random(4)
    texts = [random_text(rng, rng.randint(20, 80)) for _ in range(num_docs)]
    documents = [
        (doc_id, text if doc_id % 3 else text.replace(" ", "$$$ "))
        for doc_id, text in enumerate(texts)
    ]
    return documents, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(num_docs)]


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_nulls(
    spark, large_plans, monkeypatch
):
    sample_sizes = []
    monkeypatch.setattr(
        quality,
        "fit_forest",
        lambda *args: sample_sizes.append(len(args[0])) or fit_forest(*args),
    )
    documents, labels = make_labelled_corpus(150)

    def fit_and_score(documents, labels):
        classifier = fit_quality_classifier(
            make_df(spark, documents),
            make_df(spark, labels, LABELS_SCHEMA),
            max_examples=60,
        )
        return collect_rows(
            make_df(spark, eval_rows).select(classifier.score(col("text")))
        )

    eval_rows = [*documents[:2], (None, None), (None, "")]
    low_quality, high_quality, null, empty = expected = fit_and_score(documents, labels)
    assert low_quality[0] < 0.1 < 0.9 < high_quality[0]
    assert null == empty
    assert (
        fit_and_score(
            [(None, "no id"), *documents[::-1] * 2],
            [(None, 0), (1, None), (0, 1), *labels * 2],
        )
        == expected
    )
    assert sample_sizes == [60, 60]


def test_saved_classifier_round_trips_and_accepts_high_quality_documents(
    spark, tmp_path
):
    rows, labels = make_labelled_corpus(60)
    documents = make_df(spark, rows * 2)
    fitted = fit_quality_classifier(documents, make_df(spark, labels, LABELS_SCHEMA))
    fitted.save(spark, str(tmp_path))
    with pytest.raises(Exception, match="already exists"):
        fitted.save(spark, str(tmp_path))
    loaded = QualityClassifier.load(spark, str(tmp_path))
    np.testing.assert_equal(vars(loaded.forest), vars(fitted.forest))
    assert_rows_equal(
        loaded.accepted(documents, 0.5),
        collect_rows(documents.filter("doc_id % 3 > 0")),
    )


@pytest.mark.parametrize(
    "labels, low, high", [([], 0.5, 0.5), ([(1, 1)], 0.6, 1), ([(1, 0)], 0, 0.3)]
)
def test_too_few_labels_give_a_constant_score(spark, labels, low, high):
    documents = make_df(spark, [(1, "some text"), (2, None)])
    classifier = fit_quality_classifier(
        documents, make_df(spark, labels, LABELS_SCHEMA)
    )
    ((score,),) = set(collect_rows(documents.select(classifier.score(col("text")))))
    assert low <= score <= high
