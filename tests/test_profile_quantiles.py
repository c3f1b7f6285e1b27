"""Feature profiling computes exact quantiles while sorting only the values near each quantile."""

import math

import numpy as np

from ledgersift.plans import feature_audits
from tests.comparing import index_by_key

NUM_ACCOUNTS = 5001


def test_exact_quantiles_sort_only_small_fraction_of_values(spark, monkeypatch):
    distributions = [
        "exp(id / 300)",
        "-exp(id / 200)",
        "(id - 2400) / 7",
        "IF(id % 40 = 0, id * 1e290, 0)",
        "id % 3",
        "0",
    ]
    columns = [
        f"{expr} AS x{i}"
        for i, expr in enumerate([*distributions * 5, "1 + id * 1e-12"])
    ]
    features_df = spark.range(NUM_ACCOUNTS).selectExpr("string(id) AS acct", *columns)
    row_counts = []
    original = feature_audits.ordered_ids
    monkeypatch.setattr(
        feature_audits,
        "ordered_ids",
        lambda df, *args: row_counts.append(df.count()) or original(df, *args),
    )
    profile = index_by_key(feature_audits.profile_features(features_df), "feature")
    arrow_table = features_df.drop("acct").toArrow()
    assert sum(row_counts) < 1.2 * NUM_ACCOUNTS
    for name in arrow_table.column_names:
        values = np.sort(arrow_table[name].to_numpy())
        expected = [
            values[math.ceil(percentile * NUM_ACCOUNTS / 100) - 1]
            for percentile in (50, 99)
        ]
        assert [profile[name].p50, profile[name].p99] == expected, name


def test_empty_table_returns_empty_profile(spark):
    assert (
        feature_audits.profile_features(
            spark.createDataFrame([], "acct string, x double")
        ).collect()
        == []
    )
